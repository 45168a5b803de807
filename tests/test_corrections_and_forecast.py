"""Order corrections and the return forecast on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordersight.operators.corrections import order_corrections
from ordersight.operators.repeat_model import return_features
from ordersight.plans import queries


def test_corrections_compare_the_first_and_last_complete_copy(spark):
    copies = [
        ("a", 2, "O1", "1", "12.5"),
        ("b", 2, "O1", "1", "12.50"),  # the same amount
        ("a", 3, "O2", "1", "5"),
        ("b", 3, "O2", "2", "5"),  # moved to an unknown customer
        ("a", 4, "O3", "1", "7"),
        ("b", 4, "O3", "1", "8"),
        ("c", 4, "O3", "1", None),  # incomplete, so no version
        ("a", 5, "O4", "2", "7"),  # never loaded
        ("b", 5, "O4", "1", "9"),
        ("a", 6, "O5", "1", "1"),
        ("b", 6, "O5", "1", "2"),
        ("c", 6, "O5", "1", "1"),  # back to the first amount
    ]
    schema = "source_file string, line_no bigint, display_order_id string, customer_id string, total_amount string"
    raw = spark.createDataFrame(copies, schema).selectExpr("*", "string(null) AS created_at")
    known = spark.createDataFrame([(1,)], "customer_id bigint")
    found = {r.order_id: tuple(r)[1:] for r in order_corrections(raw, known).collect()}
    assert found == {
        "O2": (1, Decimal("5.00"), 2, Decimal("5.00")),
        "O3": (1, Decimal("7.00"), 1, Decimal("8.00")),
    }
    assert order_corrections(raw.where("false"), known).count() == 0


def test_return_features_ignore_later_orders(spark):
    orders = [
        (1, "10", dt.datetime(2024, 12, 31, 23, 59)),
        (1, "99", dt.datetime(2025, 1, 1)),
        (2, "3", dt.datetime(2024, 5, 1)),
        (2, "4", dt.datetime(2024, 6, 1)),
        (2, "5", dt.datetime(2025, 7, 1)),
        (3, "6", dt.datetime(2025, 2, 1)),
    ]
    rows = spark.createDataFrame(orders, "customer_id bigint, amount string, at timestamp_ntz")
    rows = rows.selectExpr("customer_id", "decimal(amount) AS total_amount", "at AS order_date")
    found = return_features(rows, dt.date(2025, 1, 1), dt.date(2025, 7, 1)).collect()
    assert {tuple(r) for r in found} == {(1, 1, Decimal("10.00"), 1), (2, 2, Decimal("7.00"), 0)}
