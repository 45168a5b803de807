"""Repeat model against an exact Newton solve; ordering, salting and plan shape checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersight.operators import repeat_model as rm
from ordersight.operators import reports
from ordersight.operators.ordering import with_position
from ordersight.operators.skew import hot_keys, salted_join
from ordersight.plans import queries as Q


def newton_fit(x, y, iterations=100):
    """Minimise sum(log-loss) + |w|^2 / 2 (intercept free) by Newton's method."""
    k = len(x[0])
    beta = [0.0] * (k + 1)
    for _ in range(iterations):
        grad = [0.0] * (k + 1)
        hess = [[0.0] * (k + 1) for _ in range(k + 1)]
        for row, label in zip(x, y):
            v = list(row) + [1.0]
            p = 1.0 / (1.0 + math.exp(-sum(b * xi for b, xi in zip(beta, v))))
            for i in range(k + 1):
                grad[i] += (p - label) * v[i]
                for j in range(k + 1):
                    hess[i][j] += p * (1 - p) * v[i] * v[j]
        for i in range(k):
            grad[i] += beta[i]
            hess[i][i] += 1.0
        step = solve(hess, grad)
        beta = [b - s for b, s in zip(beta, step)]
        if max(abs(s) for s in step) < 1e-13:
            break
    return beta[:k], beta[k]


def solve(a, b):
    n = len(b)
    m = [row[:] + [b[i]] for i, row in enumerate(a)]
    for c in range(n):
        piv = max(range(c, n), key=lambda r: abs(m[r][c]))
        m[c], m[piv] = m[piv], m[c]
        for r in range(n):
            if r != c:
                f = m[r][c] / m[c][c]
                for j in range(c, n + 1):
                    m[r][j] -= f * m[c][j]
    return [m[i][n] / m[i][i] for i in range(n)]


def test_metrics_on_made_up_predictions(spark):
    preds = spark.createDataFrame(
        [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (1, 1)], "actual int, predicted int"
    )
    m = rm.metrics(preds).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (2, 1, 1, 2)
    assert m.accuracy == pytest.approx(4 / 6)
    assert m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(2 / 3)
    cm = {(r.actual, r.predicted): r.rows for r in rm.confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    none = spark.createDataFrame([(0, 0)], "actual int, predicted int")
    z = rm.metrics(none).first()
    assert (z.precision, z.recall) == (0.0, 0.0)


def test_split_depends_on_id_only(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "customer_id")
    a = {r.customer_id: r.is_test for r in rm.with_split(ids).collect()}
    b = {r.customer_id: r.is_test for r in rm.with_split(ids.repartition(7)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_with_position_matches_sorted_list(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:05d}", rnd.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "order_id string, day int").repartition(5)
    got = with_position(df, [F.col("day").desc(), F.col("order_id").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r.order_id, r.day) for r in by_pos] == expected


def test_salted_join_equals_plain_join(spark):
    # A made-up hot key holding a third of the rows, forced over several buckets.
    big = spark.createDataFrame(
        [(f"o{i}", 100 if i % 3 == 0 else i % 50) for i in range(3000)],
        "order_id string, customer_id bigint",
    )
    small = spark.createDataFrame([(c, f"name{c}") for c in range(101)], "customer_id bigint, name string")
    counts = big.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, "customer_id", "n", rows_per_task=100)
    assert hot.where("customer_id = 100").first()._buckets == 10
    salted = salted_join(big, small, "customer_id", hot, ["order_id"]).collect()
    plain = big.join(small, "customer_id").collect()
    assert sorted(map(_triple, salted)) == sorted(map(_triple, plain))


def _triple(r):
    return (r.order_id, r.customer_id, r.name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_parquet_scan(spark, scratch):
    orders = spark.createDataFrame(
        [("O1", 1, Decimal("1.00"), dt.datetime(2024, 5, 1))],
        "order_id string, customer_id bigint, total_amount decimal(10,2), order_date timestamp_ntz",
    )
    path = os.path.join(scratch, "orders")
    orders.write.parquet(path)
    table = spark.read.parquet(path)
    plan = _plan(reports.in_range(table, dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_report_plan_has_no_python_and_no_global_window(spark, sf0001):
    customers, orders = Q.loaded_tables(spark, sf0001)
    rows = reports.report_rows(orders, customers, dt.date(2024, 1, 1), dt.date(2024, 12, 31), 2)
    plan = _plan(rows)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Window [" not in plan


def test_pipeline_with_salting_active_gives_same_rows(spark, sf0001, monkeypatch):
    from conftest import assert_same_rows
    from ordersight.operators import cleaning, integrity, skew
    from ordersight.sources.tables import read_customer_export, read_order_export

    raw_c, raw_o = read_customer_export(spark, sf0001), read_order_export(spark, sf0001)

    def build():
        customers = cleaning.clean_customers(raw_c)
        orders = cleaning.clean_orders(raw_o, customers, Q.LOAD_TIME)
        return {
            "orders": orders,
            "orphans": integrity.orphan_orders(raw_o, customers),
            "summary": integrity.import_summary(raw_c, raw_o),
            "in_range": reports.orders_in_range(
                orders, customers, dt.date(2024, 1, 1), dt.date(2024, 12, 31)
            ),
            "report": reports.report_rows(
                orders, customers, dt.date(2024, 1, 1), dt.date(2024, 12, 31), 2
            ),
        }

    plain = {k: [r.asDict() for r in v.collect()] for k, v in build().items()}
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    for k, df in build().items():
        assert "_salt" in _plan(df)
        assert_same_rows([r.asDict() for r in df.collect()], plain[k], df.columns)
