"""Global row numbers (1..n in a sort order) without funnelling rows into one task.

``row_number()`` over a window with no partition key moves every row to a single task.
:func:`with_position` instead range-partitions and sorts the rows, checkpoints them so the
partition layout is fixed, counts rows per partition (one small number per partition) and
adds each partition's offset to the row's index within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def _parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, shuffle)


def with_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` numbering the rows 1..n in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column) for the numbering to
    be deterministic. Runs three jobs: the range-partition sample, the checkpoint and the
    per-partition counts (one number per partition reaches the driver). The checkpoint
    goes to the session's reliable checkpoint directory.
    """
    # Range partitioning samples its input and the checkpoint then computes it: keep the
    # input for the second pass instead of computing it twice.
    checkpoint_dir(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = source.repartitionByRange(_parallelism(df), *order_by).sortWithinPartitions(
            *order_by
        )
        fixed = ordered.checkpoint(eager=True)
    finally:
        source.unpersist()
    counts = (
        fixed.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    sizes = {r["pid"]: r["n"] for r in counts}
    offsets, running = [], 0
    for pid in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += sizes.get(pid, 0)
    mono = F.monotonically_increasing_id()
    local_index = mono - F.shiftleft(F.shiftright(mono, _INDEX_BITS), _INDEX_BITS)
    if offsets:
        offset = F.element_at(
            F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.spark_partition_id() + 1
        )
    else:
        offset = F.lit(0).cast("bigint")
    return fixed.withColumn(name, (offset + local_index + 1).cast("bigint"))
