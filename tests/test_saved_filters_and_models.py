"""Saved filters with stray dates, models that outlive the session, and CSV files by header."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from conftest import assert_same_rows

from ordersight.functions.parsing import parse_amount, parse_customer_id, parse_order_time
from ordersight.operators import filter_batch, repeat_model
from ordersight.plans import catalog
from ordersight.session import checkpoint_dir
from ordersight.sources.shared import orders_from_star


def test_far_order_date_adds_one_day(spark):
    orders = spark.createDataFrame(
        [("A", 1, Decimal("5.00"), dt.datetime(2024, 3, 1)), ("B", 1, Decimal("7.00"), dt.datetime(9999, 12, 31))],
        "order_id string, customer_id bigint, total_amount decimal(10,2), order_date timestamp_ntz",
    )
    customers = spark.createDataFrame([(1, "Ann")], "customer_id bigint, customer_name string")
    filters = spark.createDataFrame(
        [(1, None, None, None, None), (2, dt.date(2024, 1, 1), dt.date(2024, 12, 31), 1, None)],
        "filter_id bigint, start_date date, end_date date, min_orders bigint, total_spent decimal(12,2)",
    )
    batch = filter_batch.prepare_batch(filters, orders, customers)
    assert batch.days.count() == 3
    kpis = {r.filter_id: (r.total_revenue, r.total_orders) for r in filter_batch.batch_kpis(batch).collect()}
    assert kpis == {1: (Decimal("12.00"), 2), 2: (Decimal("5.00"), 1)}
    found = filter_batch.batch_report_rows(batch).collect()
    assert sorted((r.filter_id, r.order_id) for r in found) == [(1, "A"), (1, "B"), (2, "A")]


def test_orders_are_moved_once_for_all_filters(spark, capsys):
    orders = spark.createDataFrame(
        [("A", 1, Decimal("5.00"), dt.datetime(2024, 3, 1)), ("B", 2, Decimal("7.00"), dt.datetime(2024, 3, 2))],
        "order_id string, customer_id bigint, total_amount decimal(10,2), order_date timestamp_ntz",
    )
    customers = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "customer_id bigint, customer_name string")
    filters = spark.createDataFrame(
        [(1, None, None, None, None), (2, dt.date(2024, 3, 2), None, 1, None)],
        "filter_id bigint, start_date date, end_date date, min_orders bigint, total_spent decimal(12,2)",
    )
    batch = filter_batch.prepare_batch(filters, orders, customers)
    found = filter_batch.batch_report_rows(batch)
    assert sorted((r.filter_id, r.order_id) for r in found.collect()) == [(1, "A"), (1, "B"), (2, "B")]
    revenue = {(r.filter_id, r.date.day): r.total_amount for r in filter_batch.batch_daily_revenue(batch).collect()}
    assert revenue == {(1, 1): Decimal("5.00"), (1, 2): Decimal("7.00"), (2, 2): Decimal("7.00")}
    found.explain("formatted")
    moved = re.findall(r"\) \w*Exchange\s+Input \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert moved and not any("order_id" in columns and "filter_id" in columns for columns in moved)


def test_saved_filters_store_sums_and_no_orders(spark):
    orders = spark.createDataFrame(
        [(f"O{i}", 1, Decimal("2.00"), dt.datetime(2024, 3, 1 + i % 2, 9)) for i in range(6)],
        "order_id string, customer_id bigint, total_amount decimal(10,2), order_date timestamp_ntz",
    )
    customers = spark.createDataFrame([(1, "Ann")], "customer_id bigint, customer_name string")
    filters = spark.createDataFrame(
        [(1, None, None, None, None)],
        "filter_id bigint, start_date date, end_date date, min_orders bigint, total_spent decimal(12,2)",
    )
    folder = os.path.join(re.sub("^file:/*", "/", checkpoint_dir(spark)), "ordersight")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    batch = filter_batch.prepare_batch(filters, orders, customers)
    (new,) = set(os.listdir(folder)) - before
    assert "order_id" not in spark.read.parquet(os.path.join(folder, new)).columns
    found = filter_batch.batch_daily_revenue(batch).collect()
    assert sorted((r.date.day, r.total_amount) for r in found) == [(1, Decimal("6.00")), (2, Decimal("6.00"))]


def test_scaling_without_training_rows_gives_nulls(spark):
    split = spark.createDataFrame(
        [(1, 2, 5.0, True)], "customer_id bigint, total_orders bigint, total_revenue double, is_test boolean"
    )
    row = repeat_model.scaled(split, *repeat_model.scaling_stats(split)).first()
    assert (row.customer_id, row.z_orders, row.z_revenue) == (1, None, None)


def test_tables_can_be_queried_before_the_first_import(spark, scratch):
    assert catalog.register_loaded_tables(spark, scratch, "before_import") == []
    for table in ("customers", "orders"):
        assert spark.sql(f"SELECT count(*) FROM before_import.{table}").first()[0] == 0


def test_text_ending_in_a_line_break_is_no_value(spark):
    rows = spark.createDataFrame([("1234\n", "12.5\n", "2024-01-05\n")], "i string, a string, t string")
    load = dt.datetime(2025, 1, 1)
    row = rows.select(
        parse_customer_id("i").alias("i"), parse_amount("a").alias("a"), parse_order_time("t", load).alias("t")
    )
    assert_same_rows(
        [r.asDict() for r in row.collect()], [{"i": None, "a": Decimal("0.00"), "t": load}], ["i", "a", "t"]
    )


def test_price_beyond_the_column_is_null(spark):
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    orders = spark.createDataFrame(
        [(7, 1, 1e9, dt.date(1996, 1, 2))],
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate date",
    )
    assert [r.total_amount for r in orders_from_star(orders, customers).collect()] == [None]
