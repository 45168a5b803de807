"""Import job (validate, write, publish, resume), CSV round trips and the incremental import."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ordersight.operators import reports
from ordersight.plans import dashboard
from ordersight.plans import queries as Q
from ordersight.sources.tables import  read_table

LOAD = Q.LOAD_TIME


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_dashboard_defaults_and_outputs(spark, sf0001, scratch):
    customers, orders = Q.loaded_tables(spark, sf0001)
    out = os.path.join(scratch, "dash")
    row = dashboard.refresh(spark, orders, customers, out).first()
    bounds = Q.filter_bounds(spark, sf0001).first()
    assert row.start_date == bounds.min_date.date()
    assert row.end_date == bounds.max_date.date()
    in_range, qualifying = dashboard.report_parts(
        spark, orders, customers, dashboard.FilterValues(row.start_date, row.end_date)
    )
    report = dashboard.report_rows(in_range, qualifying)
    direct = reports.report_rows(orders, customers, row.start_date, row.end_date)
    assert_same_rows(rows(report), rows(direct), direct.columns)
    newest = spark.read.parquet(f"{out}/filtered_orders").orderBy("position")
    assert_same_rows(rows(newest), rows(direct), direct.columns)
    times = [r.order_date for r in newest.collect()]
    assert times == sorted(times, reverse=True)
    k = reports.report_kpis(qualifying).first()
    assert (row.total_revenue, row.unique_customers, row.total_orders) == tuple(k)
    daily = spark.read.parquet(f"{out}/daily_revenue")
    assert daily.agg(F.sum("total_amount")).first()[0] == row.total_revenue
    assert spark.read.parquet(f"{out}/top_customers").count() <= 10


def test_empty_dashboard_gives_zero_figures(spark, scratch):
    customers = spark.createDataFrame([], "customer_id bigint, customer_name string")
    orders = spark.createDataFrame(
        [],
        "order_id string, customer_id bigint, total_amount decimal(10,2), order_date timestamp_ntz",
    )
    row = dashboard.refresh(spark, orders, customers, os.path.join(scratch, "d")).first()
    assert row.start_date is None and row.end_date is None
    assert (str(row.total_revenue), row.unique_customers, row.total_orders) == ("0.00", 0, 0)


def _stage(spark, data_dir, landing, reverse):
    """Write each export file as its own folder; optionally newest files first."""
    paths = {}
    for name in ("customer_export", "order_export"):
        table = read_table(spark, data_dir, name)
        files = sorted(r.source_file for r in table.select("source_file").distinct().collect())
        if reverse:
            files = files[::-1]
        path = os.path.join(landing, name)
        # Several write jobs, so later files really arrive later.
        for chunk in range(0, len(files), max(1, len(files) // 4)):
            part = files[chunk : chunk + max(1, len(files) // 4)]
            table.where(F.col("source_file").isin(part)).write.mode("append").partitionBy(
                "source_file"
            ).parquet(path)
        paths[name] = path
    return paths["customer_export"], paths["order_export"]


def test_date_literal_types(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 59, 59),)], "order_date timestamp_ntz")
    assert reports.in_range(df, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).count() == 1
    assert reports.in_range(df, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).count() == 0
