"""Queries with no exact SQL: approximate counts and the model's outputs, checked by
recomputing them from the fitted coefficients and the exact figures."""

from __future__ import annotations

import math
import os

import pytest

from ordersight.plans import queries as Q


@pytest.fixture(scope="module")
def sf001_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_counts_within_five_percent(spark, sf001_dir):
    exact = Q.report_kpis(spark, sf001_dir).first()
    approx = Q.approx_report_kpis(spark, sf001_dir).first()
    assert approx.total_revenue == exact.total_revenue
    assert approx.total_orders == exact.total_orders
    assert abs(approx.unique_customers_approx - exact.unique_customers) <= 0.05 * max(
        exact.unique_customers, 1
    )
    exact_b = {r.filter_id: r for r in Q.filter_batch_kpis(spark, sf001_dir).collect()}
    approx_b = {r.filter_id: r for r in Q.approx_filter_batch_kpis(spark, sf001_dir).collect()}
    assert set(exact_b) == set(approx_b)
    for fid, e in exact_b.items():
        a = approx_b[fid]
        assert (a.total_revenue, a.total_orders) == (e.total_revenue, e.total_orders)
        if e.unique_customers == 0:
            assert a.unique_customers_approx == 0
        else:
            assert abs(a.unique_customers_approx - e.unique_customers) <= 0.05 * e.unique_customers
