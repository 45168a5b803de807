"""Running numbers within groups, also for a group that holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.session import materialize


def number_rows(
    rows: DataFrame, group: str, order: list[Column], into: str, mixed: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``into``, the row's number in its group from 1, in the given order.

    Each column in ``mixed`` (bigint) becomes the exclusive or of its values up to the row.

    Rows are dealt to tasks by ranges of group and order, so a large group is spread over
    several tasks. What a group has in earlier tasks is added to its rows: at most one small row
    per task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, F.col(group), *order)
    dealt = materialize(dealt.withColumn("_part", F.spark_partition_id()))

    sums = [F.count(F.lit(1)).alias("_rows"), *(F.bit_xor(c).alias(f"_{c}") for c in mixed)]
    per_task = dealt.groupBy(group, "_part").agg(*sums)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        group,
        "_part",
        F.sum("_rows").over(earlier).alias("_rows"),
        *(F.bit_xor(f"_{c}").over(earlier).alias(f"_{c}") for c in mixed),
    ).where("_rows > 0")

    within = Window.partitionBy("_part", group).orderBy(*order)
    counted = dealt.select(
        *(c for c in rows.columns if c not in mixed),
        "_part",
        F.row_number().over(within).alias(into),
        *(F.bit_xor(c).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in mixed),
    )
    joined = counted.join(F.broadcast(before), [group, "_part"], "left")
    return joined.select(
        *(c for c in rows.columns if c not in mixed),
        (F.col(into) + F.coalesce("_rows", F.lit(0))).alias(into),
        *(F.col(c).bitwiseXOR(F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in mixed),
    )
