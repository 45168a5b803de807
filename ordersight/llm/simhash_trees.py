"""Near-duplicate documents by SimHash fingerprints in BK-trees.

A document's fingerprint has a bit set where over half of its word shingles' 64-bit hashes
have it. Documents link when their fingerprints differ in at most ``radius`` bits.

Equal fingerprints are joined first. The distinct ones are dealt to shards so that any two
within the radius meet in at least one of them: the 64 bits are cut into ``radius + 2`` blocks,
two of which must then be equal. Each shard has a BK-tree, whose children are keyed by their
distance to the parent; a search follows the edges within the radius of its own distance.
All trees together grow with the data, so a shard's tree is built in the task that also holds
its queries instead of being broadcast.

A null text, or one without words, has the fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.runs import whole_runs
from ordersight.session import materialize

HASH_SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The unsigned fingerprint of one text; words are split at ASCII white space."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little"), "little")


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (simhash(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


class BKTree:
    """Integers by Hamming distance."""

    def __init__(self, radius: int):
        self.radius, self.root = radius, None

    def add(self, value: int) -> list[int]:
        """Put in ``value`` and return the earlier values within the radius."""
        near: list[int] = []
        if self.root is None:
            self.root = (value, {})
            return near
        todo = [self.root]
        while todo:
            other, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= self.radius:
                near.append(other)
            if children:
                for edge in range(max(0, distance - self.radius), distance + self.radius + 1):
                    if edge in children:
                        todo.append(children[edge])
        node = self.root
        while (edge := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][edge]
        node[1][edge] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the values of a shard as all pairs within the radius would."""
    tree, group = BKTree(radius), {}

    def find(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for value in values:
        group[value] = value
        for other in tree.add(value):
            group[find(other)] = find(value)
    return [(v, top) for v in values if (top := find(v)) != v]


def _shards(fingerprint: Column, radius: int) -> Column:
    """The shards of a fingerprint: every pair of its blocks, with the pair's number."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    mask = lambda i: sum(1 << b for b in range(cuts[i], cuts[i + 1]))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = combinations(range(radius + 2), 2)
    return F.array(
        *(
            F.xxhash64(F.lit(n), fingerprint.bitwiseAND(F.lit(signed(mask(i) | mask(j)))))
            for n, (i, j) in enumerate(pairs)
        )
    )


def near_duplicates(
    docs: DataFrame, key: str, text: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` and ``component``.

    ``component`` is the smallest key that can be reached over links, the row's own included.
    """
    rows = docs.select(F.col(key), fingerprint(text, shingle_words).alias("fingerprint"))
    rows = materialize(rows)
    first = rows.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    first = materialize(first)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, values), starts in whole_runs(batches):
            ends = np.r_[starts[1:], len(values)]
            for run in np.flatnonzero(ends - starts > 1):
                shard = values[starts[run] : ends[run]].view(np.uint64).tolist()
                if links := np.array(shard_links(shard, radius), np.uint64).view(np.int64).tolist():
                    a, b = zip(*links)
                    yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    shards = first.select(F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"), "fingerprint")
    shards = shards.repartition("shard").sortWithinPartitions("shard")
    links = shards.mapInArrow(search, "a long, b long")
    groups = connected_components(links)
    named = (
        first.join(groups, first["fingerprint"] == groups["node"], "left")
        .withColumn("group", F.coalesce("component", "fingerprint"))
        .select("fingerprint", "first_key", "group")
    )
    smallest = named.groupBy("group").agg(F.min("first_key").alias("component"))
    named = named.join(smallest, "group").select("fingerprint", "component")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "component")
