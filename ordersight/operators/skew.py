"""Joins that stay balanced when one key holds a large share of the rows.

A shared account (a guest checkout, a test customer) can own a third of all orders. In a
plain shuffle join every row of that key lands in one task. :func:`salted_join` spreads
such keys over several tasks: rows of a hot key on the large side get a salt derived from
their own columns, and the matching row on the small side is repeated once per salt.

Every key gets one bucket per ``rows_per_task`` rows, from counts that the caller already has
(per-customer stats are computed for the report anyway). Only keys with more than one bucket
need an entry, so the list has at most total rows / ``rows_per_task`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that go to one task.
ROWS_PER_TASK = 2_000_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(
    counts: DataFrame,
    key: str | Sequence[str],
    count_col: str,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Keys with more than one salt bucket, and how many they have.

    Columns: the key columns, _buckets int.
    """
    buckets = F.ceil(F.col(count_col) / (rows_per_task or ROWS_PER_TASK)).cast("int")
    return counts.select(*_keys(key), buckets.alias("_buckets")).where("_buckets > 1")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    hot: DataFrame,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key`` with hot keys spread over several tasks.

    ``small`` must have at most one row per key. ``hot`` comes from :func:`hot_keys`.
    ``salt_cols`` are columns of ``big`` that vary within a key (an order id, say); their
    hash picks the bucket, and is only computed for rows of hot keys. Supports inner,
    left, left_semi and left_anti joins with ``big`` on the left: every bucket of a hot
    key finds the key's single ``small`` row, so matches are the same as without salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join supports inner, left, semi and anti joins, not {how!r}")
    keys = _keys(key)
    hot_b = F.broadcast(hot)
    salted_big = big.join(hot_b, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.col("_buckets")).cast("int")
        ),
    )
    salted_small = small.join(hot_b, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))
    )
    return salted_big.drop("_buckets").join(
        salted_small.drop("_buckets"), [*keys, "_salt"], how
    ).drop("_salt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    salt_cols: Sequence[str] | None = None,
    rows_per_task: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key, salting the fact's hot keys.

    ``hot`` (from :func:`hot_keys`) may come from counts the caller has anyway, or from a
    cheaper source than the fact (raw rows per key bound its rows per key). Without it the
    hot keys come from the fact's own key counts, a partial aggregate over the key columns
    alone; that reads the fact a second time, so pass ``hot`` when the fact is expensive.
    ``salt_cols`` default to all non-key columns of the fact.
    """
    keys = _keys(key)
    if hot is None:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        counts = fact.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        hot = hot_keys(counts, keys, "_rows", rows_per_task)
    cols = list(salt_cols) if salt_cols else [c for c in fact.columns if c not in keys]
    return salted_join(fact, dim, keys, hot, cols, how)
