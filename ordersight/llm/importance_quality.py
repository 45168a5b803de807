"""Quality selection by importance resampling over hashed n-grams.

Two generative models count hashed words and word pairs: one over texts of the wanted kind,
one over the raw corpus. A text's log importance weight is the sum of the log ratios of its
n-grams' probabilities in the two. Documents are then drawn without replacement in proportion
to their weights, by adding Gumbel noise to the log weights and keeping the ``k`` largest sums.

Log weights are given in units of their sampling noise, the square root of the number of
n-grams, so that long and short texts compare. A text without words has the weight 0, that of a
text that tells nothing; without labelled texts every weight is 0 and every document stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.ordering import with_position
from ordersight.session import materialize

BUCKETS = 1 << 18
# Labelled rows used at most, those with the smallest key hashes; their keys are broadcast.
LABELLED_ROWS = 20_000
# Gumbel noise is divided by this much, so that it decides only between texts near the border.
SHARPNESS = 10.0
# Losing a share of the wanted texts is this much worse than keeping that share of the others.
LOST_COST = 10.0
# Expected occurrences in the wanted texts at which an n-gram's ratio is half believed.
PRIOR = 8.0
WORD = re.compile(r"[^\W\d_]+|[^\w\s]+|\d+")
MEMO_WORDS = 300_000

_known: dict[str, int] = {}


def buckets(text: str) -> np.ndarray:
    """The buckets of a text's words and word pairs."""
    known = _known
    if len(known) > MEMO_WORDS:
        known.clear()
    hashes = []
    for word in WORD.findall(text.lower()):
        value = known.get(word)
        if value is None:
            value = known[word] = xxhash.xxh32_intdigest(word)
        hashes.append(value)
    single = np.array(hashes, np.uint64)
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) >> np.uint64(7)
    return (np.concatenate([single, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def count_buckets(rows: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts; the driver gets one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = buckets(value.as_py())
                total += np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS // 8 else 0
                if len(found) <= BUCKETS // 8:
                    np.add.at(total, found, 1)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = rows.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "bucket long, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    return total


def log_ratios(wanted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of probabilities, drawn to 0 where little is expected."""
    expected = raw * (wanted.sum() / max(1.0, raw.sum()))
    return np.log((wanted + PRIOR) / (expected + PRIOR))


def log_weight(text: str | Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text column."""
    sent = ratios.astype(np.float32)

    @F.arrow_udf("double")
    def weights(texts: pa.Array) -> pa.Array:
        found = (sent[buckets(t.as_py())] for t in texts)
        return pa.array([float(r.sum()) / max(1, len(r)) ** 0.5 for r in found], pa.float64())

    return weights(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


class QualityModel(NamedTuple):
    """Log ratios by bucket, and the log weight from which on a text is wanted."""

    ratios: np.ndarray
    border: float


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from all ``docs`` what is usual, and from ``labels`` what is wanted.

    ``labels`` has ``key`` and a boolean ``wanted``. Half of the labelled texts make the model
    of wanted text; the border between the classes is set on the other half.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col("wanted").isNotNull())
    labels = labels.select(F.col(key).alias("label_key"), "wanted").dropDuplicates(["label_key"])
    labels = labels.orderBy(F.xxhash64("label_key"), "label_key").limit(LABELLED_ROWS)
    rows = docs.select(F.col(key).alias("label_key"), F.col(text).alias("text"))
    known = rows.join(F.broadcast(labels), "label_key")
    learning = F.xxhash64(F.lit("half"), "label_key") % 2 == 0
    ratios = log_ratios(
        count_buckets(known.where(learning & F.col("wanted")), "text"), count_buckets(rows, "text")
    )
    scored = known.where(~learning).select("wanted", log_weight("text", ratios).alias("weight"))
    return QualityModel(ratios, _border(scored.toPandas()))


def _border(scored) -> float:
    """The weight that parts the classes best, when losing wanted texts costs the most."""
    wanted = np.sort(scored.loc[scored["wanted"].astype(bool), "weight"].to_numpy(float))
    other = np.sort(scored.loc[~scored["wanted"].astype(bool), "weight"].to_numpy(float))
    if not len(wanted) or not len(other):
        return -np.inf
    tries = np.concatenate([wanted, other + 1e-9])
    lost = LOST_COST * np.searchsorted(wanted, tries) / len(wanted)
    passed = 1 - np.searchsorted(other, tries) / len(other)
    lowest = tries[lost + passed == (lost + passed).min()].min()
    # Halfway to the next wanted text, so that neither class has to repeat its extremes.
    above = wanted[np.searchsorted(wanted, lowest) :]
    return float((lowest + above[0]) / 2 if len(above) else lowest)


def resample(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``log_weight`` and whether it is ``drawn``.

    As many documents are drawn as have a weight on the wanted side of the border.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(key, log_weight(text, model.ratios).alias("log_weight"))
    rows = rows.withColumn("sum", F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform)))
    rows = materialize(rows)
    size = rows.where(F.col("log_weight") >= model.border).count()
    ranked = with_position(rows, [F.desc("sum"), F.asc(key)], name="rank")
    return ranked.select(key, "log_weight", (F.col("rank") <= size).alias("drawn"))
