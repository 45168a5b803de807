"""Sums over the subtrees of a forest, by centroid decomposition.

Adding up a tree level by level takes as many steps as its longest path has nodes. Here every
piece that is too large for one task is split at its centroid, a node that leaves no part with
more than half of the weight: the sum of everything under the centroid is added to the nodes on
the path from the centroid to the piece's top, and the parts go on as pieces of their own. So
the number of steps grows with the logarithm of the total weight, whatever the shape. A piece of
at most ``piece_nodes`` nodes is added up in one task, from its deepest nodes up.

The weight of a node's subtree must be known beforehand; so must the way from each node up. Both
are cheap where the forest comes from sequences, as in :mod:`ordersight.llm.conversation_trie`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.skew import hot_keys, join_dimension
from ordersight.session import work_path

PIECE_NODES = 10_000
_PIECE = ["top_a", "top_b"]


def _store(rows: DataFrame) -> DataFrame:
    """``rows`` written to the checkpoint folder and read again.

    Unlike a checkpoint, a file has a true size. An estimate would multiply with every join of
    every step, until the planner has to handle numbers of millions of digits.
    """
    path = work_path(rows.sparkSession, "rollup")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def subtree_sums(
    nodes: DataFrame, steps: DataFrame, values: list[str], piece_nodes: int = PIECE_NODES
) -> DataFrame:
    """``a, b`` and the sum of each of ``values`` over the node's subtree, itself included.

    ``nodes`` has one row per node: its key ``a, b`` and its parent's ``parent_a, parent_b``
    (null for the only top), its ``depth`` (0 for the top), the ``weight`` of its subtree, in
    which each node has at least 1 of its own, and ``conv``, a sequence through it. ``steps``
    has, for each such sequence and depth from 1, the node there: ``conv, depth, a, b, parent_a,
    parent_b``.
    """
    keep = ["a", "b", "parent_a", "parent_b", "conv", "depth", "weight", *values]
    rest = nodes.select(*keep, F.lit(0).cast("bigint").alias("top_a"), F.lit(0).cast("bigint").alias("top_b"))
    small, added = [], []
    while True:
        pieces = rest.groupBy(*_PIECE).agg(
            F.count(F.lit(1)).alias("_nodes"), F.max("weight").alias("_weight")
        )
        pieces = _store(pieces)
        hot = hot_keys(pieces, _PIECE, "_nodes")
        large = pieces.where(F.col("_nodes") > piece_nodes)
        whole = pieces.where(F.col("_nodes") <= piece_nodes).select(*_PIECE)
        if large.isEmpty():
            small.append(rest)
            break
        small.append(join_dimension(rest, whole, _PIECE, "left_semi", ["a", "b"], hot=hot))
        split = _store(_split(rest, large, steps, hot))
        under = split.where("_under or _centroid").groupBy(*_PIECE)
        totals = under.agg(*(F.sum(v).alias(f"_{v}") for v in values))
        path = join_dimension(split.where("_path"), totals, _PIECE, "inner", ["a", "b"], hot=hot)
        added.append(path.select("a", "b", *(F.col(f"_{v}").alias(v) for v in values)))
        rest = split.where("not _centroid").select(
            *(c for c in keep if c != "weight"),
            F.when(F.col("_path"), F.col("weight") - F.col("_c.weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("_under"), F.col("_a")).otherwise(F.col("top_a")).alias("top_a"),
            F.when(F.col("_under"), F.col("_b")).otherwise(F.col("top_b")).alias("top_b"),
        )
    sums = [_within_pieces(reduce(DataFrame.unionByName, small), values), *added]
    together = reduce(DataFrame.unionByName, sums).groupBy("a", "b")
    return together.agg(*(F.sum(v).cast("bigint").alias(v) for v in values))


def _split(rest: DataFrame, large: DataFrame, steps: DataFrame, hot: DataFrame) -> DataFrame:
    """The nodes of the large pieces, and where each lies as seen from its piece's centroid.

    ``_c`` is the centroid; ``_centroid`` marks it, ``_under`` the nodes below it, with the
    child above them in ``_a, _b``, and ``_path`` those from it up to the top, itself included.
    """
    inside = join_dimension(rest, large, _PIECE, "inner", ["a", "b"], hot=hot)
    heavy = inside.where(F.col("weight") * 2 >= F.col("_weight")).groupBy(*_PIECE)
    centroid = heavy.agg(F.max_by(F.struct("a", "b", "conv", "depth", "weight"), "depth").alias("_c"))
    rows = join_dimension(rest, centroid, _PIECE, "inner", ["a", "b"], hot=hot)
    # Under the centroid: whose child is above the node? Elsewhere: is the node above the centroid?
    deeper = F.col("depth") > F.col("_c.depth")
    rows = rows.select(
        "*",
        deeper.alias("_deeper"),
        F.when(deeper, F.col("conv")).otherwise(F.col("_c.conv")).alias("_conv"),
        F.when(deeper, F.col("_c.depth") + 1).otherwise(F.col("depth")).alias("_depth"),
    )
    seen = steps.select(
        F.col("conv").alias("_conv"),
        F.col("depth").alias("_depth"),
        F.col("a").alias("_a"),
        F.col("b").alias("_b"),
        F.struct("parent_a", "parent_b").alias("_above"),
    )
    found = join_dimension(rows, seen, ["_conv", "_depth"], "left", ["a", "b"])
    is_centroid = (F.col("a") == F.col("_c.a")) & (F.col("b") == F.col("_c.b"))
    under = F.col("_deeper") & (F.col("_above.parent_a") == F.col("_c.a")) & (F.col("_above.parent_b") == F.col("_c.b"))
    same = (F.col("depth") == 0) | ((F.col("_a") == F.col("a")) & (F.col("_b") == F.col("b")))
    return found.select(
        "*",
        is_centroid.alias("_centroid"),
        F.coalesce(under, F.lit(False)).alias("_under"),
        F.coalesce(~F.col("_deeper") & same, F.lit(False)).alias("_path"),
    ).drop("_conv", "_depth", "_deeper", "_above")


def _within_pieces(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums over subtrees that end where the piece ends."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, below, none = None, {}, [0] * len(values)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            found = []
            for top_a, top_b, _, a, b, parent_a, parent_b, *own in rows:
                if piece != (top_a, top_b):
                    piece, below = (top_a, top_b), {}
                total = [x + y for x, y in zip(own, below.pop((a, b), none))]
                above = below.get((parent_a, parent_b), none)
                below[parent_a, parent_b] = [x + y for x, y in zip(above, total)]
                found.append((a, b, *total))
            arrays = [pa.array(c, pa.int64()) for c in zip(*found)] if found else []
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, ["a", "b", *values])

    columns = [*_PIECE, "depth", "a", "b", "parent_a", "parent_b", *values]
    sorted_ = nodes.select(*columns).repartition(*_PIECE).sortWithinPartitions(*_PIECE, F.desc("depth"))
    schema = ", ".join(f"{c} bigint" for c in ["a", "b", *values])
    return sorted_.mapInArrow(sums, schema)
