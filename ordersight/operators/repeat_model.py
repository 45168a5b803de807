"""Repeat-customer model: features, split, scaling, logistic fit, scoring and metrics.

The label ``is_repeat`` is ``total_orders > 1`` while ``total_orders`` is also a feature,
so near-perfect scores show the leak, not predictive skill. The feature list is a
parameter; ``("total_revenue",)`` removes the leak.

Model definition (the objective the fit minimises):

* split: a customer is a test row when the first 8 hex digits of
  ``md5('42:' || customer_id)`` sort below ``'33333333'`` (0.2 of 2^32). It depends on the
  id alone, needs no shuffle and is the same under any partitioning;
* scaling: z = (x - mean) / sd with the training rows' mean and population deviation,
  0 replaced by 1;
* fit: weights w and intercept b minimise sum(log-loss) + |w|^2 / 2 over training rows,
  intercept not penalised. MLlib's ``LogisticRegression`` minimises
  mean(log-loss) + regParam * |w|^2 / 2, so ``regParam = 1 / n_train`` gives the same
  minimiser; ``standardization=False`` keeps the penalty on the given z features;
* scoring: score = w . z + b, predicted = score > 0, probability = 1 / (1 + e^-score),
  written as column expressions so scoring any table is a projection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 42
# Test rows: hash prefix below 0.2 * 2^32, written as 8 hex digits.
TEST_HASH_LIMIT = "33333333"
MIN_CUSTOMERS = 50
FEATURES = ("total_orders", "total_revenue")
SAMPLE_SIZE = 10


class TrainingRefused(RuntimeError):
    """Raised when the model may not be trained (too few customers or a single class)."""


def customer_features(orders: DataFrame) -> DataFrame:
    """Per-customer order count and exact revenue over the given orders, with the label.

    Customers without orders are absent. Columns: customer_id, total_orders bigint,
    total_revenue decimal(20,2), is_repeat int.
    """
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        )
        .withColumn("is_repeat", (F.col("total_orders") > 1).cast("int"))
    )


def merged_features(*parts: DataFrame) -> DataFrame:
    """The features over several sets of orders, from the features over each of them."""
    every = reduce(DataFrame.unionByName, parts).groupBy("customer_id")
    totals = every.agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
    )
    return totals.withColumn("is_repeat", (F.col("total_orders") > 1).cast("int"))


def return_features(orders: DataFrame, cutoff: _dt.date, end: _dt.date) -> DataFrame:
    """Per-customer features before ``cutoff``, labelled by what happened afterwards.

    The label, in ``is_repeat`` as the other steps expect it, is 1 for customers who order
    again from ``cutoff`` up to and without ``end``. Later orders never change a feature, and
    customers without an earlier order are absent. Columns as in :func:`customer_features`.
    """
    before = F.col("order_date") < F.lit(cutoff)
    after = ~before & (F.col("order_date") < F.lit(end))
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count_if(before).alias("total_orders"),
            F.sum(F.when(before, F.col("total_amount"))).cast("decimal(20,2)").alias("total_revenue"),
            F.max(after.cast("int")).alias("is_repeat"),
        )
        .where("total_orders > 0")
    )


def split_hash(customer_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    cid = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), cid.cast("string"))), 1, 8)


def with_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add split_hash and is_test (about 20% of customers are test rows)."""
    return features.withColumn("split_hash", split_hash("customer_id", seed)).withColumn(
        "is_test", F.col("split_hash") < F.lit(TEST_HASH_LIMIT)
    )


def guard_row(split: DataFrame) -> DataFrame:
    """customers, repeat_customers, train_rows, train_repeat and can_train, in one row.

    can_train needs at least 50 customers (counted before the split) and both classes
    among the training rows.
    """
    train = ~F.col("is_test")
    counts = split.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_repeat") == 1).alias("repeat_customers"),
        F.count_if(train).alias("train_rows"),
        F.count_if(train & (F.col("is_repeat") == 1)).alias("train_repeat"),
    )
    return counts.withColumn(
        "can_train",
        (F.col("customers") >= MIN_CUSTOMERS)
        & (F.col("train_repeat") > 0)
        & (F.col("train_repeat") < F.col("train_rows")),
    )


def require_trainable(guard) -> None:
    """Raise :class:`TrainingRefused` with the reason when ``guard`` says no."""
    if guard["can_train"]:
        return
    if guard["customers"] < MIN_CUSTOMERS:
        raise TrainingRefused(
            f"not enough data to train the repeat-customer model: {guard['customers']} "
            f"customers, at least {MIN_CUSTOMERS} needed"
        )
    raise TrainingRefused(
        "cannot train the repeat-customer model: the training rows hold a single class "
        f"({guard['train_repeat']} repeat of {guard['train_rows']})"
    )


@dataclass(frozen=True)
class RepeatModel:
    """A fitted model: feature names, training means and deviations, weights, intercept."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    train_rows: int

    def z(self, name: str) -> Column:
        i = self.features.index(name)
        return (F.col(name).cast("double") - F.lit(self.means[i])) / F.lit(self.deviations[i])

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            total = total + F.lit(w) * self.z(name)
        return total


def scaling_stats(split: DataFrame, features: Sequence[str] = FEATURES) -> tuple[tuple, tuple]:
    """Training means and population deviations (0 replaced by 1), from one aggregate row.

    Without training rows the means are None, and scaled values are null.
    """
    train = split.where(~F.col("is_test"))
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = tuple(row[f"m_{f}"] for f in features)
    devs = tuple(
        1.0 if row[f"s_{f}"] is None or row[f"s_{f}"] == 0 else float(row[f"s_{f}"])
        for f in features
    )
    return means, devs


def scaled(split: DataFrame, means, devs, features: Sequence[str] = FEATURES) -> DataFrame:
    """z columns (z_orders, z_revenue for the default features) for every row."""
    out = split
    for f, m, s in zip(features, means, devs):
        out = out.withColumn(_z_name(f), (F.col(f).cast("double") - F.lit(m).cast("double")) / F.lit(s))
    return out


def _z_name(feature: str) -> str:
    return {"total_orders": "z_orders", "total_revenue": "z_revenue"}.get(feature, f"z_{feature}")


def fit(
    split: DataFrame,
    features: Sequence[str] = FEATURES,
    tol: float = 1e-12,
    train_rows: int | None = None,
) -> RepeatModel:
    """Fit the penalised logistic regression on the training rows of ``split``.

    ``split`` has the feature columns, is_repeat and is_test. The caller checks the
    guard first and may pass its training row count. MLlib's distributed L-BFGS does the
    optimisation.
    """
    features = tuple(features)
    means, devs = scaling_stats(split, features)
    train = scaled(split.where(~F.col("is_test")), means, devs, features)
    n_train = train_rows if train_rows is not None else train.count()
    assembler = VectorAssembler(inputCols=[_z_name(f) for f in features], outputCol="z")
    data = assembler.transform(train).select(
        "z", F.col("is_repeat").cast("double").alias("label")
    )
    lr = LogisticRegression(
        featuresCol="z",
        labelCol="label",
        regParam=1.0 / n_train,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=tol,
    )
    fitted = lr.fit(data)
    return RepeatModel(
        features=features,
        means=means,
        deviations=devs,
        weights=tuple(float(w) for w in fitted.coefficients.toArray()),
        intercept=float(fitted.intercept),
        train_rows=n_train,
    )


def predictions(model: RepeatModel, df: DataFrame) -> DataFrame:
    """Add score, predicted (score > 0) and probability; null inputs give nulls."""
    score = model.score()
    return (
        df.withColumn("score", score)
        .withColumn("predicted", (F.col("score") > 0).cast("int"))
        .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score"))))
    )


def metrics(preds: DataFrame) -> DataFrame:
    """accuracy, precision and recall of class 1 (0 for an undefined ratio), test_rows,
    and the four confusion cells, from one aggregate."""
    a, p = F.col("actual"), F.col("predicted")
    cells = preds.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, tn, fp, fn = F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")
    return cells.select(
        ratio(tp + tn, F.col("test_rows")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        "test_rows",
        "tn",
        "fp",
        "fn",
        "tp",
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, rows), non-repeat first; empty cells hold 0."""
    m = metrics(preds)
    return m.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, rows)"
    ).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("bigint")
    )


def sample_predictions(test_preds: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The k test rows with the smallest (split_hash, customer_id), numbered 1..k."""
    top = test_preds.orderBy("split_hash", "customer_id").limit(k)
    w = Window.orderBy("split_hash", "customer_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "customer_id",
        "total_orders",
        "total_revenue",
        F.col("is_repeat").cast("int").alias("actual"),
        "predicted",
    )
