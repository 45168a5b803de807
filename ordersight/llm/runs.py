"""Rows that belong together in a sorted partition, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns, and where in them each run of equal values of the first column starts.

    Rows must be sorted by the first column. No run is spread over two results.
    """
    left: list[np.ndarray] = []
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = [np.concatenate(pair) for pair in zip(left, new)] if left else new
        starts = np.flatnonzero(rows[0][1:] != rows[0][:-1]) + 1
        if len(starts):
            yield [c[: starts[-1]] for c in rows], np.r_[0, starts[:-1]]
            rows = [c[starts[-1] :] for c in rows]
        left = rows
    if left and len(left[0]):
        yield left, np.zeros(1, np.int64)
