"""Log probabilities of texts under a smoothed word-pair model of a whole corpus.

All words and pairs of words are counted. The model is cut into shards by hash, more of them the
larger the corpus is: each has the exact counts of its words, and a log-frequency Bloom filter
with its pairs' quantised counts (:mod:`.frequency_filter`). To score texts, blocks of them send
each shard the words and pairs that they ask for, and get the counts back.

A word's probability behind another is their pair count plus ``STRENGTH`` times the word's own
probability, over the earlier word's count plus ``STRENGTH``. Each text ends with an end token,
which is also what its first word stands behind. A null or empty text has the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frequency_filter import BLOCK_BYTES, FrequencyFilter, count_of, fill, mix
from ordersight.llm.word_hashes import END, hash_words, joined
from ordersight.session import materialize

# Bytes of text that a shard of the model stands for, and that are scored together.
SHARD_BYTES = 16_000_000
SCORED_BYTES = 4_000_000
# Tokens that are counted together before they are sent to the shards.
COUNTED_TOKENS = 1_500_000
# So many that false answers for all words that could come next add up to next to nothing.
HASHES = 20
STRENGTH = 200.0
# Within a shard, a pair is known by this many bytes of its hash.
PAIR_BYTES = 5
COUNTS = {"shard": "long", "words": "binary", "word_counts": "binary", "pairs": "binary", "pair_counts": "binary"}
SHARDS = {"shard": "long", "distinct": "long", "total": "long", "words": "binary", "counts": "binary", "bits": "binary"}


class LanguageModel(NamedTuple):
    """``shards`` has a row per shard; ``total`` and ``distinct`` count the tokens."""

    shards: DataFrame
    n_shards: int
    total: int
    distinct: int


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ascending with the hashes."""
    return (hashes >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)


def pair_codes(tokens: np.ndarray, shards: int) -> np.ndarray:
    """Shard and key, in one number, of each token together with the one before it.

    ``tokens`` are whole texts, so that what stands before a first word is an end token.
    """
    before = np.r_[END, tokens[:-1]]
    hashes = mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
    bits = np.uint64(8 * PAIR_BYTES)
    return _shard_of(hashes, shards) << bits | hashes & ((np.uint64(1) << bits) - np.uint64(1))


def _packed(numbers: np.ndarray, size: int = 8) -> bytes:
    """The lowest ``size`` bytes of all numbers: first the lowest of each, then the next ones.

    The high bytes of sorted or small numbers hardly change and are compressed.
    """
    data = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()
    return zstandard.compress(data)


def _unpacked(column: pa.ChunkedArray, size: int = 8) -> np.ndarray:
    """The numbers of all values of a column with results of :func:`_packed`."""
    values = map(zstandard.decompress, column.to_pylist())
    parts = [np.frombuffer(value, np.uint8).reshape(size, -1).T for value in values]
    found = np.zeros((sum(map(len, parts)), 8), np.uint8)
    if parts:
        found[:, :size] = np.concatenate(parts)
    return found.reshape(-1).view("<u8")


def _pair_keys(column: pa.ChunkedArray) -> np.ndarray:
    """Pairs' keys moved up to the highest of 64 bits, as the filter wants them."""
    return _unpacked(column, PAIR_BYTES) << np.uint64(64 - 8 * PAIR_BYTES)


def _by_shard(words: np.ndarray, pairs: np.ndarray, shards: int) -> Iterator[tuple[int, slice, slice]]:
    """Where each shard's part of the sorted words and pairs is."""
    numbers = np.arange(shards + 1, dtype=np.uint64)
    of_words = np.searchsorted(_shard_of(words, shards), numbers)
    of_pairs = np.searchsorted(pairs >> np.uint64(8 * PAIR_BYTES), numbers)
    for shard in range(shards):
        own = slice(*of_words[shard : shard + 2]), slice(*of_pairs[shard : shard + 2])
        if any(part.start < part.stop for part in own):
            yield shard, *own


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their counts added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    if not len(keys):
        return keys, counts
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a text packed together, compressed, under a hash of what they hold."""

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7))
        table = pa.Table.from_batches(parts).combine_chunks()
        with pa.ipc.new_stream(sink, table.schema, options=options) as out:
            out.write_table(table)
        rows = sink.getvalue().to_pybytes()
        block = xxhash.xxh64_intdigest(rows) >> 1
        return pa.record_batch([pa.array([block]), pa.array([rows])], ["block", "rows"])

    parts, size, current = [], 0, 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers = (size + np.cumsum(sizes) - sizes) // SCORED_BYTES
        size += int(sizes.sum())
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(numbers)) + 1):
            if len(part):
                if parts and numbers[part[0]] != current:
                    yield packed(parts)
                    parts = []
                current = numbers[part[0]]
                parts.append(batch.slice(part[0], len(part)))
    if parts:
        yield packed(parts)


def _rows(group: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(rows).read_all() for rows in group["rows"].to_pylist())


def _size(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def train(docs: DataFrame, text: str) -> LanguageModel:
    """Count words and pairs of all rows' texts."""
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    shards = 1 + _size(texts) // SHARD_BYTES

    def counted(blocks: list) -> Iterator[pa.RecordBatch]:
        tokens, _ = joined(blocks)
        words, word_counts = np.unique(tokens, return_counts=True)
        pairs, pair_counts = np.unique(pair_codes(tokens, shards), return_counts=True)
        for shard, w, p in _by_shard(words, pairs, shards):
            of_words = _packed(words[w]), _packed(word_counts[w])
            row = shard, *of_words, _packed(pairs[p], PAIR_BYTES), _packed(pair_counts[p])
            yield pa.record_batch([pa.array([value]) for value in row], list(COUNTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = [], 0
        for batch in batches:
            for block in hash_words(batch.column(0)):
                blocks.append(block)
                size += len(block[0])
                if size >= COUNTED_TOKENS:
                    yield from counted(blocks)
                    blocks, size = [], 0
        if blocks:
            yield from counted(blocks)

    def build(rows: pa.Table) -> pa.Table:
        words, counts = _merged(_unpacked(rows["words"]), _unpacked(rows["word_counts"]))
        pairs, seen = _merged(_pair_keys(rows["pairs"]), _unpacked(rows["pair_counts"]))
        bits = fill(pairs, seen, HASHES).blocks
        shard = rows["shard"][0].as_py()
        row = shard, len(words), int(counts.sum()), _packed(words), _packed(counts), bits.tobytes()
        return pa.table([pa.array([value]) for value in row], list(SHARDS))

    counts = texts.mapInArrow(count, _schema(COUNTS))
    model = materialize(counts.groupBy("shard").applyInArrow(build, _schema(SHARDS)))
    total, distinct = model.agg(F.sum("total"), F.sum("distinct")).first()
    return LanguageModel(model, shards, total or 0, distinct or 0)


def chance(pairs: np.ndarray, before: np.ndarray, own: np.ndarray, strength: float = STRENGTH) -> np.ndarray:
    """Probability of words by the counts of the pairs and of the earlier words."""
    return (np.minimum(pairs, before) + strength * own) / (before + strength)


def _answers(words: np.ndarray, pairs: np.ndarray, known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the words and levels of the pairs in one shard; zeros if there is none."""
    seen, levels = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.int64)
    if not len(known):
        return seen, levels
    keys, counts = _unpacked(known["words"]), _unpacked(known["counts"])
    if len(keys):
        at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
        seen = np.where(keys[at] == words, counts[at], 0)
    stored = FrequencyFilter(np.frombuffer(known["bits"][0].as_py(), np.uint8).reshape(-1, BLOCK_BYTES), HASHES)
    asked, which = np.unique(pairs, return_inverse=True)
    return seen, stored.levels(asked)[which]


def score(docs: DataFrame, key: str, text: str, model: LanguageModel, strength: float = STRENGTH) -> DataFrame:
    """Rows ``key, n_tokens, n_known, word_score, score``, one for every row of ``docs``.

    Rows that share a key, or have none, are scored each by itself.

    ``word_score`` is the log10 probability by word counts alone, ``score`` the model's.
    """
    shards, bottom = model.n_shards, model.total + 0.5 * (model.distinct + 1)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = _size(rows)
    # A small model may have to answer for many texts: each shard then has several copies.
    copies = 1 + size // (2 * SHARD_BYTES * shards)
    blocks = rows.mapInArrow(_blocks, "block long, rows binary")

    def ask(group: pa.Table) -> pa.Table:
        tokens, _ = joined(hash_words(_rows(group)["text"]))
        words, pairs = np.unique(tokens), np.unique(pair_codes(tokens, shards))
        block = group["block"][0].as_py()
        asked = [
            (block, block % copies, shard, _packed(words[w]), _packed(pairs[p], PAIR_BYTES))
            for shard, w, p in _by_shard(words, pairs, shards)
        ]
        return pa.table([pa.array(column) for column in zip(*asked)], ["block", "copy", "shard", "words", "pairs"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        seen, levels = _answers(_unpacked(asked["words"]), _pair_keys(asked["pairs"]), known)

        def parts(found: np.ndarray, name: str, size: int) -> list[bytes]:
            sizes = [zstandard.frame_content_size(value) // size for value in asked[name].to_pylist()]
            ends = np.cumsum(sizes, dtype=np.int64)
            return [_packed(found[start:end]) for start, end in zip(np.r_[0, ends], ends)]

        counts, levels = parts(seen, "words", 8), parts(levels, "pairs", PAIR_BYTES)
        columns = [asked["block"], asked["shard"], pa.array(counts, pa.binary()), pa.array(levels, pa.binary())]
        return pa.table(columns, ["block", "shard", "counts", "levels"])

    def add_up(group: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _rows(group)
        tokens, starts = joined(hash_words(rows["text"]))
        answers = answers.sort_by("shard")
        seen = _unpacked(answers["counts"])[np.unique(tokens, return_inverse=True)[1]]
        which = np.unique(pair_codes(tokens, shards), return_inverse=True)[1]
        pairs = count_of(_unpacked(answers["levels"]).astype(np.int64))[which]
        own = (seen + 0.5) / bottom
        before = np.r_[seen[-1:], seen[:-1]]  # the last token is an end token, like what comes first
        columns = [
            rows["key"],
            np.diff(np.r_[starts, len(tokens)]),
            np.add.reduceat((seen > 0).astype(np.int64), starts),
            np.add.reduceat(np.log10(own), starts),
            np.add.reduceat(np.log10(chance(pairs, before, own, strength)), starts),
        ]
        return pa.table(columns, ["key", "n_tokens", "n_known", "word_score", "score"])

    asked = blocks.groupBy("block").applyInArrow(
        ask, "block long, copy long, shard long, words binary, pairs binary"
    )
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy")
    known = model.shards.select("shard", copy, "words", "counts", "bits")
    answers = asked.groupBy("shard", "copy").cogroup(known.groupBy("shard", "copy")).applyInArrow(
        answer, "block long, shard long, counts binary, levels binary"
    )
    kind = docs.schema[key].dataType.simpleString()
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"key {kind}, n_tokens long, n_known long, word_score double, score double"
    )
    return found.withColumnRenamed("key", key)
