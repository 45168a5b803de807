"""Cleaning, audit and report rules on small hand-built exports.

The rows are made up for these tests; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersight.functions.parsing import (
    clean_name,
    parse_amount,
    parse_customer_id,
    parse_order_time,
)
from ordersight.operators import cleaning, integrity, reports
from ordersight.operators.key_marks import split_repeated

LOAD = "2025-01-01 00:00:00"

CUSTOMER_ROWS = [
    ("1", "  Ann Lee  "),
    ("2", "José O'Neil"),
    ("2", "Second Copy"),
    (None, "No Id"),
    ("3", None),
    ("4", "!!!"),
    ("5", "Bob !"),
    ("6", "Ann Lee"),
    ("7", "NA"),
    ("8.0", "Mary-Jo_2"),
]

ORDER_ROWS = [
    ("A1", "1", "100.00", "2024-01-01 09:00:00"),
    ("A2", "1", "50.50", "2024-01-02 23:59:59"),
    ("A2", "2", "999.00", "2024-01-02 10:00:00"),
    ("A3", "6", "200.00", "2024-01-02 12:00:00"),
    ("A4", "2", None, "2024-01-03 08:00:00"),
    ("A4", "2", "30.00", "2024-01-03 09:00:00"),
    ("A5", "99", "70.00", "2024-01-03 10:00:00"),
    ("A5", "1", "10.00", "2024-01-03 11:00:00"),
    ("A6", None, "20.00", "2024-01-04 10:00:00"),
    (None, "1", "5.00", "2024-01-04 11:00:00"),
    ("A7", "3", "40.00", "not a date"),
    ("A8", "1", "25.00", "2024-01-03 00:00:00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    customers = spark.createDataFrame(
        [("customers.csv", i + 2, c, n) for i, (c, n) in enumerate(CUSTOMER_ROWS)],
        "source_file string, line_no bigint, customer_id string, name string",
    ).repartition(3)
    orders = spark.createDataFrame(
        [("order.csv", i + 2, *r, "web", None) for i, r in enumerate(ORDER_ROWS)],
        "source_file string, line_no bigint, display_order_id string, customer_id string, "
        "total_amount string, created_at string, channel string, note string",
    ).repartition(4)
    return customers, orders


def test_clean_customers(raw):
    got = {r.customer_id: r.customer_name for r in cleaning.clean_customers(raw[0]).collect()}
    assert got == {
        1: "Ann Lee",
        2: "José ONeil",
        3: "Unknown Customer",
        4: "",
        5: "Bob ",
        6: "Ann Lee",
        7: "Unknown Customer",
        8: "Mary-Jo_2",
    }


def test_clean_customers_fallback(raw):
    got = {
        r.customer_id: r.customer_name
        for r in cleaning.clean_customers(raw[0], fallback=True).collect()
    }
    assert got[4] == "Unknown Customer"
    assert got[5] == "Bob "


def test_clean_orders_step_order(raw):
    customers = cleaning.clean_customers(raw[0])
    rows = cleaning.clean_orders(raw[1], customers, LOAD).collect()
    got = {r.order_id: (r.customer_id, r.total_amount, r.order_date) for r in rows}
    assert set(got) == {"A1", "A2", "A3", "A4", "A7", "A8"}
    assert got["A2"] == (1, Decimal("50.50"), dt.datetime(2024, 1, 2, 23, 59, 59))
    assert got["A4"][1] == Decimal("30.00")
    assert got["A7"][2] == dt.datetime(2025, 1, 1)


def test_reconciliation_and_audit(raw):
    customers = cleaning.clean_customers(raw[0])
    s = integrity.import_summary(raw[0], raw[1]).first().asDict()
    assert s["orders_read"] == 12
    assert s["orders_incomplete"] == 3
    assert s["orders_duplicate"] == 2
    assert s["orders_unknown_customer"] == 1
    assert s["orders_loaded"] == 6
    assert s["orphaned_orders"] == 2
    assert s["rejected_orders"] == 6
    assert s["customers_read"] == 10
    assert s["customers_no_id"] == 1
    assert s["customers_duplicate"] == 1
    assert s["customers_loaded"] == 8
    stats = integrity.orphan_stats(integrity.orphan_orders(raw[1], customers)).first()
    assert stats.orphaned_orders == 2
    assert stats.total_amount == Decimal("90.00")
    assert stats.first_date == "2024-01-03 10:00:00"
    assert stats.last_date == "2024-01-04 10:00:00"
    assert stats.missing_ids == 2
    missing = {r.customer_id for r in integrity.missing_customer_ids(raw[1], customers).collect()}
    assert missing == {99, None}


@pytest.mark.parametrize(
    "end, min_orders, spent, ids, revenue, names",
    [
        ("2024-01-03", 1, "0", ["A4", "A8", "A2", "A3", "A1"], "405.50", 2),
        ("2024-01-02", 2, "0", ["A2", "A1"], "150.50", 1),
        ("2024-01-03", 1, "175.50", ["A8", "A2", "A3", "A1"], "375.50", 1),
        ("2024-01-03", 1, "175.51", ["A3"], "200.00", 1),
        ("2024-01-03", 4, "0", [], "0.00", 0),
    ],
)
def test_filtered_orders_table(raw, end, min_orders, spent, ids, revenue, names):
    customers = cleaning.clean_customers(raw[0])
    orders = cleaning.clean_orders(raw[1], customers, LOAD)
    start = dt.date(2024, 1, 1)
    end_d = dt.date.fromisoformat(end)
    report = reports.filtered_orders(orders, customers, start, end_d, min_orders, Decimal(spent))
    got = [r.order_id for r in report.orderBy("position").collect()]
    assert got == ids
    k = reports.report_kpis(
        reports.qualifying_customers(orders, customers, start, end_d, min_orders, Decimal(spent))
    ).first()
    assert k.total_revenue == Decimal(revenue)
    assert k.unique_customers == names
    assert k.total_orders == len(ids)


def test_top_and_daily(raw):
    customers = cleaning.clean_customers(raw[0])
    orders = cleaning.clean_orders(raw[1], customers, LOAD)
    span = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    found = reports.qualifying_customers(orders, customers, *span)
    top = [(r.rank, r.customer_name, r.total_amount) for r in reports.top_customers(found).collect()]
    assert top == [(1, "Ann Lee", Decimal("375.50")), (2, "José ONeil", Decimal("30.00"))]
    days = reports.customer_days(reports.in_range(orders, *span))
    revenue = reports.daily_revenue(days, found).collect()
    daily = {r.date.isoformat(): r.total_amount for r in revenue}
    assert daily == {
        "2024-01-01": Decimal("100.00"),
        "2024-01-02": Decimal("250.50"),
        "2024-01-03": Decimal("55.00"),
    }


def test_single_value_rules(spark):
    # Made-up odd values: unparseable, half-way and oversized amounts, rounding times.
    df = spark.createDataFrame(
        [
            ("abc", "2024-01-05 23:59:59.7", "1234.0"),
            ("1,200.50", "2024-01-05T10:00:00+02:00", " 12"),
            ("10.005", "2024-02-30 10:00:00", "-3.9"),
            ("-10.005", "2024-01-05", "C-1029"),
            ("123456789.00", "2024-01-05 10:00:00.4999", "NaN"),
            (" 7 ", "31/12/2024 10:00", ".5"),
        ],
        "amount string, ts string, cid string",
    )
    rows = df.select(
        parse_amount("amount").alias("a"),
        parse_order_time("ts", LOAD).alias("t"),
        parse_customer_id("cid").alias("c"),
    ).collect()
    assert [r.a for r in rows] == [
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("10.01"),
        Decimal("-10.01"),
        Decimal("123456789.00"),
        Decimal("7.00"),
    ]
    assert [r.t for r in rows] == [
        dt.datetime(2024, 1, 6, 0, 0, 0),
        dt.datetime(2024, 1, 5, 10, 0, 0),
        dt.datetime(2025, 1, 1),
        dt.datetime(2024, 1, 5),
        dt.datetime(2024, 1, 5, 10, 0, 0),
        dt.datetime(2025, 1, 1),
    ]
    assert [r.c for r in rows] == [1234, 12, -3, None, None, 0]


def test_name_rules(spark):
    # Made-up names: Unicode spaces, long text, punctuation only, decomposed accents.
    long_name = "x" * 300
    df = spark.createDataFrame(
        [("\u3000\tZo\u00eb ",), (long_name,), ("!!!",), ("Cafe\u0301",), ("\u03a3\u03bf\u03c6\u03af\u03b1_2-b",)],
        "n string",
    )
    got = [r.c for r in df.select(clean_name("n").alias("c")).collect()]
    assert got == ["Zo\u00eb", "x" * 255, "", "Cafe", "\u03a3\u03bf\u03c6\u03af\u03b1_2-b"]


def test_constraint_report_flags(spark):
    customers = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (3_000_000_000, "d" * 256)],
        "customer_id bigint, customer_name string",
    )
    orders = spark.createDataFrame(
        [
            ("O1", 1, Decimal("123456789.00"), dt.datetime(2024, 1, 1)),
            ("O1", 5, Decimal("1.00"), dt.datetime(2024, 1, 1)),
            ("O12345678901", 1, None, None),
        ],
        "order_id string, customer_id bigint, amount decimal(38,2), order_date timestamp_ntz",
    )
    got = {
        (r.table_name, r.rule): r.violations
        for r in integrity.constraint_report(customers, orders).collect()
    }
    assert len(got) == 12
    assert got[("customers", "primary_key_null")] == 1
    assert got[("customers", "primary_key_unique")] == 1
    assert got[("customers", "id_range")] == 1
    assert got[("customers", "name_length")] == 1
    assert got[("orders", "order_id_unique")] == 1
    assert got[("orders", "order_id_length")] == 1
    assert got[("orders", "amount_null")] == 1
    assert got[("orders", "amount_range")] == 1
    assert got[("orders", "order_date_null")] == 1
    assert got[("orders", "foreign_key")] == 1


def test_first_copy_across_files(spark):
    raw = spark.createDataFrame(
        [
            ("b.csv", 2, "O1", "1", "9.00", "2024-01-01"),
            ("a.csv", 9, "O1", "1", "5.00", "2024-01-01"),
            ("a.csv", 3, "O2", "1", "6.00", "2024-01-01"),
            ("a.csv", 3, "O2", "1", "6.00", "2024-01-01"),
        ],
        "source_file string, line_no bigint, display_order_id string, customer_id string, "
        "total_amount string, created_at string",
    )
    rows = {r.order_id: r.total_amount for r in cleaning.clean_orders(raw, None, LOAD).collect()}
    assert rows == {"O1": Decimal("5.00"), "O2": Decimal("6.00")}


def test_case_collisions(spark):
    from ordersight.operators.integrity import case_collisions

    orders = spark.createDataFrame(
        [("O1",), ("o1",), ("Ö1",), (" O1",), ("STRASSE",), ("straße",), ("X9",)], "order_id string"
    )
    got = {(r.order_id, r.folded_id, r.group_size) for r in case_collisions(orders).collect()}
    assert got == {
        ("O1", "o1", 3),
        ("o1", "o1", 3),
        ("Ö1", "o1", 3),
        ("STRASSE", "strasse", 2),
        ("straße", "strasse", 2),
    }


def test_null_token_is_exact(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",)], "v string")
    got = [r.v for r in df.select(F.coalesce(parse_amount("v").cast("string"), F.lit("-")).alias("v")).collect()]
    assert got == ["-", "0.00", "0.00"]


def test_orders_with_one_copy_stay_where_they_are_read(spark, capsys):
    lines = [(f"O{i}", i, i % 5 > 0) for i in range(40)] + [("O3", 50, True), ("O3", 51, False), (None, 52, True)]
    rows = spark.createDataFrame(lines, "order_id string, line_no bigint, complete boolean")
    rows = rows.withColumn("complete", F.coalesce("complete", F.lit(False)))
    alone, others = split_repeated(rows, F.col("order_id"), lambda r: r, "order_id", "complete")
    kept = {r.line_no for r in alone.collect()}
    assert kept == {n for o, n, complete in lines if complete and o != "O3"}
    assert {r.line_no for r in others.collect()} == {3, 50, 51}
    alone.explain("formatted")
    moved = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert moved and not any("order_id" in columns or "line_no" in columns for columns in moved)


def test_first_complete_copy_with_and_without_others(spark):
    raw = spark.createDataFrame(
        [("o.csv", 2, "A", "1", None, "x"), ("o.csv", 3, "A", "1", "2.00", "x"), ("o.csv", 4, "A", "2", "3.00", "x"),
         ("o.csv", 5, "B", "1", "4.00", "x"), ("o.csv", 6, "C", None, "5.00", "x"), ("o.csv", 7, None, "1", "6.00", "x")],
        "source_file string, line_no bigint, display_order_id string, customer_id string, total_amount string, "
        "created_at string",
    )
    found = cleaning.first_complete_orders(raw)
    rows = sorted((r.order_id, r.customer_id, r.amount_text, r.copies) for r in found.collect())
    assert rows == [("A", 1, "2.00", 2), ("B", 1, "4.00", 1)]


def test_quarantine_drops_rows_of_known_customers_before_the_join(spark, capsys):
    ids = {i: str(i % 9) if i % 7 else None for i in range(60)}
    raw = spark.createDataFrame([(i, c, "a note") for i, c in ids.items()], "line_no bigint, customer_id string, note string")
    found = integrity.orphan_orders(raw, spark.range(6).withColumnRenamed("id", "customer_id"))
    assert {r.line_no for r in found.collect()} == {i for i, c in ids.items() if c is None or int(c) > 5}
    found.explain("formatted")
    assert capsys.readouterr().out.count("getbit(") >= 2


def test_orphans_without_an_id_are_spread_and_need_no_second_pass(spark, monkeypatch, capsys):
    # Made-up orders: customers 1 to 3 are known, 7 and rows without an id are not.
    ids = ["1", "2.0", " 3", "7", "7", "7", None, None, "NA", "", "abc", "0"]
    orders = spark.createDataFrame([(f"O{i}", c) for i, c in enumerate(ids)], "display_order_id string, customer_id string")
    monkeypatch.setattr("ordersight.operators.skew.ROWS_PER_TASK", 2)
    known = spark.range(1, 4).withColumnRenamed("id", "customer_id")
    found = integrity.orphan_orders(orders, known)
    assert sorted(int(r.display_order_id[1:]) for r in found.collect()) == list(range(3, 12))
    found.explain()
    assert "Union" not in capsys.readouterr().out
