"""Exact duplicates, found with counting quotient filters and verified byte by byte.

Each text has a 64-bit fingerprint: its high bits, the quotient, name a slot range and the
rest is kept as a remainder. Every partition builds a counting quotient filter, the sorted
remainders of each slot range with their counts. Filters merge without loss by merging sorted
remainders. A fingerprint counted once has no copy; only texts whose fingerprint was counted
more often are compared with each other, as whole texts.

Null texts count as empty ones. Rows with the same key count as separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_TYPE = "slots int, remainders binary, counts binary"


def merge(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders with their counts added up."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]])
    return remainders[starts], np.add.reduceat(counts, starts)


def build_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """One row per partition and slot range: the filter of the partition's fingerprints."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            if len(new):
                ones = np.ones(len(new), np.int64)
                known, counts = merge(np.r_[known, new], np.r_[counts, ones])
        slots = (known >> shift).astype(np.int32)
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]]) if len(slots) else []
        ends = np.r_[starts[1:], len(slots)] if len(slots) else []
        remainders = known & np.uint64((1 << int(shift)) - 1)
        yield pa.record_batch(
            [
                pa.array([slots[s] for s in starts], pa.int32()),
                pa.array([remainders[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                pa.array([counts[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
            ],
            ["slots", "remainders", "counts"],
        )

    return fingerprints.mapInArrow(build, FILTER_TYPE)


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the filters of each slot range; the fingerprints counted more than once."""
    shift = np.uint64(64 - quotient_bits)

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge(
            np.frombuffer(b"".join(rows["remainders"]), np.uint64),
            np.frombuffer(b"".join(rows["counts"]), np.int64),
        )
        high = np.uint64(int(key[0])) << shift
        return pd.DataFrame({"fingerprint": (remainders[counts > 1] | high).view(np.int64)})

    return filters.groupBy("slots").applyInPandas(merged, "fingerprint long")


def exact_duplicates(docs: DataFrame, key: str, text: str, quotient_bits: int = 10) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text``, ``keep_key`` and ``group_size``.

    ``keep_key`` is the largest key among the rows with the same text. ``2 ** quotient_bits``
    is the number of slot ranges, the units of merging; more of them make smaller units.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", F.xxhash64("text"))
    filters = build_filters(rows.select("fingerprint"), quotient_bits)
    repeated = repeated_fingerprints(filters, quotient_bits)
    copies = rows.join(repeated, "fingerprint", "left_semi")
    groups = copies.groupBy("fingerprint", "text").agg(
        F.max("key").alias("keep_key"), F.count(F.lit(1)).alias("group_size")
    )
    alone = rows.join(repeated, "fingerprint", "left_anti").select(
        "key", "text", F.col("key").alias("keep_key"), F.lit(1).cast("long").alias("group_size")
    )
    verified = copies.join(groups, ["fingerprint", "text"]).select(*alone.columns)
    return alone.union(verified).withColumnRenamed("key", key)
