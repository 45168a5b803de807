"""A small table of marks that tells which rows may have one of many keys.

Most keys of a large table may need no work at all, such as order ids that occur once.
:func:`split_repeated` tells their rows from the others, so that only the others are moved.

A join that keeps a few rows of a large table still moves all of its rows. :func:`marked_rows` drops
most of the others first, without moving any: each wanted key sets one of ``MARKS`` bits, and rows
whose bit is not set cannot match. The table of bits has a fixed largest size, so it can always be
broadcast. No matching row is lost; some rows of other keys stay, more of them the more keys are
wanted, so an exact join has to follow where they matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 2**27


def _mark(key_hash: Column) -> tuple[Column, Column]:
    """Word and bit of a key's mark, from the key's hash."""
    mark = F.pmod(key_hash, F.lit(MARKS))
    return F.floor(mark / 64), (mark % 64).cast("int")


def _with_marks(rows: DataFrame, key: Column | str, wanted: DataFrame, key_hash: Column, how: str) -> DataFrame:
    """``rows`` with ``_marked``: 1 if ``key`` may be in ``wanted``, whose keys have ``key_hash``."""
    word, bit = _mark(key_hash)
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(set_bit).alias("_bits"))
    word, bit = _mark(F.xxhash64(key))
    marked = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", how)
    return marked.withColumn("_marked", F.coalesce(F.getbit("_bits", F.col("_bit")), F.lit(0)))


def marked_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be in ``wanted`` (one column, ``key``; null is a key too)."""
    marked = _with_marks(rows, key, wanted, F.xxhash64(key), "inner")
    return marked.where("_marked = 1").select(*rows.columns)


def split_repeated(
    raw: DataFrame, raw_key: Column, prepare: Callable[[DataFrame], DataFrame], key: str, usable: str
) -> tuple[DataFrame, DataFrame]:
    """The ``usable`` rows whose key no other row has, and the rows of all other keys.

    Both are returned as ``prepare`` makes them from ``raw``, row by row; ``raw_key`` becomes their
    column ``key``, and ``usable`` is a boolean column without nulls. A few keys that occur once are
    among the others too. ``raw`` is read three times, and only hashes of its keys are moved.
    """
    hashes = raw.select(F.xxhash64(raw_key).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = hashes.where("_rows > 1")
    others = _with_marks(raw, raw_key, repeated, F.col("_hash"), "inner").where("_marked = 1")
    # One comparison for both conditions: a filter on ``usable`` alone would be moved below the
    # join, and what it is computed from would be computed twice.
    rows = prepare(raw)
    alone = _with_marks(rows, F.col(key), repeated, F.col("_hash"), "left").where(
        F.col("_marked") < F.col(usable).cast("int")
    )
    return alone.select(*rows.columns), prepare(others.select(*raw.columns))
