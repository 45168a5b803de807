"""Clusters of vectors around centroids, in exact integer arithmetic.

Each round builds a vantage-point tree over the centroids (a few, whatever the number of vectors),
sends it to the workers, assigns every vector to its nearest centroid and moves the centroids.
Sums per centroid are formed in each task first, so a centroid that holds a third of all
vectors costs no more than another.

Vectors are columns of type ``array<int>`` with equal lengths and components below 2^27; make
them with :func:`whole_numbers`. Repeated vectors count as often as they occur. Without any vector
there are no centroids, and the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.vantage_point_tree import VantagePointTree

LARGEST = 1 << 21  # times 64 it is 2^27


def whole_numbers(vector: str, size: int, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that cannot be used.

    That is one of another length, or with a component that is null, not a number, infinite or
    beyond ``LARGEST * 64 / scale`` (its squared distances would not fit into 64 bits).
    """
    limit = LARGEST * 64 / scale
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit)
    rounded = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when((F.size(vector) == size) & F.forall(vector, usable), rounded)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def assign(vectors: DataFrame, vector: str, centroids: np.ndarray, into: str) -> DataFrame:
    """``vectors`` with the column ``into``: struct of ``cluster`` and squared ``distance``."""
    sent = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    @F.arrow_udf("cluster int, distance bigint")
    def nearest(column: pa.Array) -> pa.Array:
        number, distance = sent.value.nearest(_matrix(column))
        arrays = [pa.array(number, pa.int32()), pa.array(distance, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["cluster", "distance"])

    return vectors.withColumn(into, nearest(vector))


def move_centroids(vectors: DataFrame, vector: str, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean vector, rounded down; one without vectors stays where it is."""
    sent = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))
    count, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0))
            number, _ = sent.value.nearest(rows)
            order = np.argsort(number, kind="stable")
            present, starts, sizes = np.unique(number[order], return_index=True, return_counts=True)
            if len(present):
                totals[present, :size] += np.add.reduceat(rows[order], starts)
                totals[present, size] += sizes
        cluster, place = np.nonzero(totals)
        found = [pa.array(a, pa.int64()) for a in (cluster, place, totals[cluster, place])]
        yield pa.RecordBatch.from_arrays(found, ["cluster", "place", "total"])

    parts = vectors.select(vector).mapInArrow(sums, "cluster bigint, place bigint, total bigint")
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    # At most one number per centroid and component.
    found = {(row.cluster, row.place): int(row.total) for row in totals.collect()}
    moved = centroids.copy()
    for cluster in range(count):
        if rows := found.get((cluster, size)):
            moved[cluster] = [found.get((cluster, place), 0) // rows for place in range(size)]
    return moved


def find_centroids(vectors: DataFrame, vector: str, start: np.ndarray, rounds: int) -> np.ndarray:
    """The centroids after so many rounds from the given ones."""
    centroids = start
    for _ in range(rounds):
        centroids = move_centroids(vectors, vector, centroids)
    return centroids


def clusters(
    vectors: DataFrame, vector: str, start: np.ndarray, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``cluster`` and ``distance`` after the last round, and the centroids."""
    if not len(start):
        none = {"cluster": F.lit(0), "distance": F.lit(0).cast("bigint")}
        return vectors.where("false").withColumns(none), start
    centroids = find_centroids(vectors, vector, start, rounds)
    found = assign(vectors, vector, centroids, "_found")
    return found.select("*", "_found.cluster", "_found.distance").drop("_found"), centroids
