"""Cleaning of raw customer and order exports into the curated tables.

Keep-first deduplication is written as ``groupBy(key).agg(min(struct(order..., payload)))``
rather than a ``row_number`` window: the minimum is a partial aggregate, so repeated keys
and hot copy groups are collapsed map-side before the shuffle, and no single task ever has
to hold all copies of one key. Most orders have one copy only; they are neither sorted nor moved.

The order columns that define "first" are a parameter: ``("source_file", "line_no")`` for
the exports, or any other ascending sequence a caller has.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.nulls import nullify
from ordersight.functions.parsing import (
    clean_name,
    parse_amount,
    parse_customer_id,
    parse_order_time,
)
from ordersight.operators.key_marks import split_repeated
from ordersight.operators.skew import hot_keys, join_dimension
from ordersight.sources.tables import FILE_ORDER

CUSTOMER_COLUMNS = ("customer_id", "customer_name")
ORDER_COLUMNS = ("order_id", "customer_id", "total_amount", "order_date")


def first_customer_rows(raw: DataFrame, order_cols: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per parsed customer id: its first raw row's name, plus its row count.

    Rows whose id is null, a null token or not a number are dropped here.
    Columns: customer_id bigint, name string (raw), rows bigint.
    """
    parsed = raw.select(
        parse_customer_id("customer_id").alias("customer_id"),
        F.struct(*[F.col(c) for c in order_cols]).alias("_seq"),
        F.col("name"),
    )
    return (
        parsed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by("name", "_seq").alias("name"), F.count(F.lit(1)).alias("rows"))
    )


def clean_customers(
    raw: DataFrame, order_cols: Sequence[str] = FILE_ORDER, fallback: bool = False
) -> DataFrame:
    """Customers table from a raw customer export.

    Drops rows without a usable id, keeps the first row in file order per id and cleans
    its name (see :func:`ordersight.functions.parsing.clean_name`). With ``fallback`` a
    name cleaned to nothing becomes 'Unknown Customer'.
    Columns: customer_id bigint, customer_name string. Key: customer_id.
    """
    return first_customer_rows(raw, order_cols).select(
        "customer_id", clean_name("name", fallback).alias("customer_name")
    )


def order_rows(raw: DataFrame, order_cols: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Raw order rows with null tokens removed, the customer id parsed and a completeness flag.

    A row is complete when its order id, customer id and amount are all present; a
    non-numeric customer id counts as missing.
    Columns: _seq struct, order_id, customer_id bigint, amount_text, created_at, complete.
    """
    rows = raw.select(
        F.struct(*[F.col(c) for c in order_cols]).alias("_seq"),
        nullify("display_order_id").alias("order_id"),
        parse_customer_id("customer_id").alias("customer_id"),
        nullify("total_amount").alias("amount_text"),
        F.col("created_at"),
    )
    return rows.withColumn(
        "complete",
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("amount_text").isNotNull(),
    )


def first_complete_orders(raw: DataFrame, order_cols: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per order id: its first complete copy in file order, plus the copy count.

    Order ids are compared exactly ('o1' and 'O1' differ). Incomplete rows never win, so
    an incomplete first copy lets a later complete copy through. The completeness test
    sits inside the aggregate (``min`` skips nulls) rather than in a filter, so the id
    parsing it needs is evaluated once per row. Rows whose order id occurs once stay where
    they are read. ``raw`` is read several times, so store it if it is costly to compute.
    Columns: order_id, customer_id bigint, amount_text, created_at, copies bigint.
    """
    order_id = nullify("display_order_id")
    alone, others = split_repeated(
        raw.where(order_id.isNotNull()), order_id, lambda r: order_rows(r, order_cols), "order_id", "complete"
    )
    complete = F.col("complete")
    firsts = others.groupBy("order_id").agg(
        F.min(
            F.when(complete, F.struct("_seq", "customer_id", "amount_text", "created_at"))
        ).alias("w"),
        F.count_if(complete).alias("copies"),
    )
    firsts = firsts.where(F.col("copies") > 0).select(
        "order_id", "w.customer_id", "w.amount_text", "w.created_at", "copies"
    )
    single = F.lit(1).cast("bigint").alias("copies")
    return firsts.unionByName(
        alone.select("order_id", "customer_id", "amount_text", "created_at", single)
    )


def typed_orders(
    firsts: DataFrame, load_time: _dt.datetime | str | None = None
) -> DataFrame:
    """Parse amounts and times of first copies.

    ``amount`` keeps the decimal(38,2) value for constraint checks; ``total_amount`` is
    its decimal(10,2) form, null when out of range (a constraint violation, never 0).
    """
    amount = parse_amount("amount_text")
    return firsts.select(
        "order_id",
        "customer_id",
        amount.alias("amount"),
        amount.try_cast("decimal(10,2)").alias("total_amount"),
        parse_order_time("created_at", load_time).alias("order_date"),
    )


def customer_hot_keys(raw_orders: DataFrame) -> DataFrame:
    """Customers with more raw order rows than one task should take, for salted joins.

    Counting raw rows per parsed customer id reads one column and aggregates map-side;
    it bounds the number of first copies per customer, so it can stand in for counts of
    the (far more expensive) deduplicated orders.
    """
    counts = (
        raw_orders.select(parse_customer_id("customer_id").alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return hot_keys(counts, "customer_id", "_rows")


def clean_orders(
    raw_orders: DataFrame,
    customers: DataFrame | None,
    load_time: _dt.datetime | str | None = None,
    order_cols: Sequence[str] = FILE_ORDER,
    keep_amount: bool = False,
) -> DataFrame:
    """Orders table from a raw order export.

    Steps, in this order: drop incomplete rows, keep the first copy per order id, drop
    orders whose customer is not in ``customers`` (skipped when ``customers`` is None),
    then parse amounts (unparseable text is 0.00) and times (bad text is ``load_time``).
    An unknown first copy loses the order even if a later copy names a known customer.
    Columns: order_id, customer_id bigint, total_amount decimal(10,2),
    order_date timestamp_ntz (plus ``amount`` decimal(38,2) with ``keep_amount``).
    """
    firsts = first_complete_orders(raw_orders, order_cols)
    if customers is not None:
        firsts = join_dimension(
            firsts,
            customers.select("customer_id"),
            "customer_id",
            "left_semi",
            ["order_id"],
            hot=customer_hot_keys(raw_orders),
        )
    typed = typed_orders(firsts, load_time)
    cols = list(ORDER_COLUMNS) + (["amount"] if keep_amount else [])
    return typed.select(*cols)
