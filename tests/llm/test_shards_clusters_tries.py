"""Token shards, centroid clusters and the conversation trie against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordersight.llm import centroid_clusters, conversation_trie, token_shards
from ordersight.llm.queries import WORD_TOKENIZER_FILE
from ordersight.llm.vantage_point_tree import VantagePointTree
from ordersight.llm.wavelet_matrix import WaveletMatrix

TURNS = "conv_id bigint, turn bigint, role string, text string, place string, a string, conv string"


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 4000])
@pytest.mark.parametrize("below", [1, 2, 300, 70_000])
def test_wavelet_matrix(size, below):
    rng = np.random.default_rng(size + below)
    ids = rng.integers(0, below, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert len(matrix) == size and (matrix.all_ids() == ids).all()
    places = rng.integers(0, size, 40) if size else np.empty(0, np.int64)
    assert (matrix.ids_at(places) == ids[places]).all()
    start, end = sorted(rng.integers(0, size + 1, 2).tolist())
    for token in {0, below - 1, below * 3, *ids[:3].tolist()}:
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()
        assert (matrix.places_of(token) == np.flatnonzero(ids == token)).all()
    with pytest.raises(IndexError):
        matrix.ids_at(np.array([size]))


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_token_shards(spark, scratch, tokenizer_json):
    rng = random.Random(4)
    words = "It's river! !! Étude étude 12,5 \U0001f600 <|endoftext|> a b \t\x0b \n\n don't".split(" ")
    texts = [None, "", " ", "!", "!!", "x ! y"] + [
        rng.choice(" \n").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)
    ]
    texts.append(" ".join(texts[-20:]) * 30)
    keys = [None, *range(len(texts) - 2), 3]  # one key twice
    docs = spark.createDataFrame(
        [(k, t, "other") for k, t in zip(keys, texts)], "doc_id bigint, text string, ids string"
    )
    token_shards.write_shards(docs, "doc_id", "text", tokenizer_json, f"{scratch}/s", 1, shard_tokens=500)
    shards = token_shards.read_shards(spark, f"{scratch}/s")
    assert shards.count() > 3

    plain = Tokenizer.from_str(tokenizer_json)
    plain.encode_special_tokens = True
    ids = {t: plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts}
    found = sorted(token_shards.read_documents(shards).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert found[0].start == 0
    for row, after in zip(found, found[1:]):
        assert after.start == row.start + len(row.ids) // 4
    read = Counter((r.key, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found)
    assert read == Counter((k, tuple(ids[t])) for k, t in zip(keys, texts))

    token = ids["x ! y"][1]
    places = Counter((k, i) for k, t in zip(keys, texts) for i, x in enumerate(ids[t]) if x == token)
    assert Counter(map(tuple, token_shards.find_token(shards, token).collect())) == places
    counted = token_shards.count_tokens(shards, [1, token, 49_000]).collect()
    total = Counter(x for t in texts for x in ids[t])
    assert dict(map(tuple, counted)) == {1: len(texts), token: total[token], 49_000: total[49_000]}

    token_shards.write_shards(docs.limit(0), "doc_id", "text", tokenizer_json, f"{scratch}/none", 1)
    assert token_shards.read_documents(token_shards.read_shards(spark, f"{scratch}/none")).count() == 0


@pytest.mark.parametrize("points", [1, 4, 5, 60])
def test_vantage_point_tree_with_ties(points):
    rng = np.random.default_rng(points)
    centroids = rng.integers(-3, 3, (points, 4))
    vectors = np.concatenate([rng.integers(-4, 4, (2000, 4)), centroids])
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    number, distance = VantagePointTree(centroids).nearest(vectors)
    assert (number == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def test_centroid_clusters(spark):
    rng = random.Random(2)
    usable = [[rng.uniform(-2, 2) for _ in range(3)] for _ in range(200)] + [[0.5, 0.5, 0.5]] * 100
    odd = [None, [], [1.0], [1.0, None, 1.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1e30, 0.0, 0.0]]
    rows = [(i, v, None) for i, v in enumerate(usable + odd)]
    table = spark.createDataFrame(rows, "id bigint, embedding array<double>, place string")
    vectors = table.select("id", "place", centroid_clusters.whole_numbers("embedding", size=3).alias("vector"))
    vectors = vectors.where("vector is not null")
    start = np.array([[0, 0, 0], [64, 64, 64], [-64, 0, 0], [9999, 9999, 9999]])
    found, centroids = centroid_clusters.clusters(vectors, "vector", start, rounds=3)

    whole, expected = np.floor(np.array(usable) * 64).astype(int), start
    for _ in range(3):
        nearest = ((whole[:, None] - expected[None]) ** 2).sum(2).argmin(1)
        groups = [whole[nearest == c] for c in range(4)]
        expected = np.array([g.sum(0) // len(g) if len(g) else old for g, old in zip(groups, expected)])
    assert (centroids == expected).all() and (centroids[3] == 9999).all()
    squares = ((whole[:, None] - expected[None]) ** 2).sum(2)
    assert {(r.id, r.cluster, r.distance) for r in found.collect()} == {
        (i, int(s.argmin()), int(s.min())) for i, s in enumerate(squares)
    }
    nothing, _ = centroid_clusters.clusters(vectors.limit(0), "vector", start[:0], rounds=3)
    assert nothing.collect() == [] and {"cluster", "distance"} < set(nothing.columns)


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ids = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(ids(n).encode()).hexdigest() if ids(n) else None)
        for n, m in members.items()
    }


# Made-up chats: many that share starts, one far longer than the rest, copies, and odd rows.
def made_up_turns() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        turns = rng.randint(1, 6) if conv % 9 else 2
        rows += [(conv, t, "user" if t % 2 else "bot", "same" if conv % 9 == 0 else rng.choice("abc") * t) for t in range(turns)]
    rows += [(200, t, "bot", str(t % 3)) for t in range(150)] + [(201, t, "bot", str(t % 3)) for t in range(90)]
    rows += [(5, None, None, None), (6, 1, "user", "b"), (6, 1, "user", "b"), (None, 1, "user", "b")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("piece_nodes", [6, 10_000])
def test_conversation_trie(spark, piece_nodes):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, None, None, None) for r in rows], TURNS)
    turns = conversation_trie.read_turns(table, "conv_id", "turn", "role", "text")
    convs = turns.select("conv").distinct().union(spark.range(900, 902))  # two without a turn
    trie = conversation_trie.build_trie(turns, convs, piece_nodes)
    digests = conversation_trie.digest_ends(trie.ends)
    found = trie.nodes.join(digests, ["a", "b"], "left").drop("a", "b").collect()

    expected = {900: [], 901: []} | {c: [] for c, *_ in rows if c is not None}
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (
        r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""
    )):
        expected[conv].append((role or "", text or ""))
    assert Counter(map(tuple, found)) == Counter(brute_trie(expected))


def test_conversation_trie_of_nothing(spark):
    table = spark.createDataFrame([], TURNS)
    turns = conversation_trie.read_turns(table, "conv_id", "turn", "role", "text")
    trie = conversation_trie.build_trie(turns, turns.select("conv").distinct())
    assert trie.nodes.count() == 0 and conversation_trie.digest_ends(trie.ends).count() == 0
