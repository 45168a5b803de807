"""How customers and figures changed over time, from the dated export files.

The date of an export file is the eight digits at the end of its name. It tells since when a
name, an order or a correction was known.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.parsing import (
    clean_name,
    parse_amount,
    parse_customer_id,
    parse_order_time,
)
from ordersight.operators.cleaning import customer_hot_keys, order_rows
from ordersight.operators.skew import join_dimension
from ordersight.sources.tables import FILE_ORDER

# Stands for the date of files that carry none.
NO_DATE = _dt.date(1970, 1, 1)


def file_digits(source_file: Column | str) -> Column:
    """The eight digits that end the name of an export file, or an empty text."""
    return F.regexp_extract(source_file, r"_([0-9]{8})\.csv\z", 1)


def _revenue(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def cohort_retention(orders: DataFrame, before: _dt.date) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in later months.

    Counts orders dated before ``before``. Orders are summed up per customer and month first,
    so a customer has one row a month however many orders there are.
    Columns: cohort_month date, months_since int, cohort_customers, active_customers, revenue.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    dated = orders.where(F.col("order_date") < F.lit(before).cast("timestamp_ntz"))
    months = dated.groupBy("customer_id", month).agg(F.sum("total_amount").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", since)
    active = cohorts.agg(F.count(F.lit(1)).alias("active_customers"), _revenue("spent").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return active.select(
        "cohort_month",
        "months_since",
        size.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers",
        "revenue",
    )


def name_versions(raw: DataFrame, order_cols: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Every name a customer has had, and from when until before when it held.

    Of several rows of one date the first in file order gives the name.
    Columns: customer_id, customer_name, valid_from date, valid_to date (null for the last).
    """
    digits = file_digits("source_file")
    parts = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    rows = raw.select(
        parse_customer_id("customer_id").alias("customer_id"),
        F.coalesce(parts.try_cast("date"), F.lit(NO_DATE)).alias("valid_from"),
        F.struct(*order_cols).alias("_seq"),
        "name",
    )
    dates = rows.where("customer_id IS NOT NULL").groupBy("customer_id", "valid_from")
    names = dates.agg(F.min_by("name", "_seq").alias("name"))
    names = names.select("customer_id", "valid_from", clean_name("name").alias("customer_name"))
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = ~F.lag("customer_name").over(by_date).eqNullSafe(F.col("customer_name"))
    versions = names.withColumn("changed", changed).where("changed")
    ends = F.lead("valid_from").over(by_date).alias("valid_to")
    return versions.select("customer_id", "customer_name", "valid_from", ends)


def customer_history(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """:func:`name_versions` with the number and sum of the orders dated while each one held.

    Orders from before the first version count for it. They are summed up per customer and
    day before they meet the versions, which keeps a busy customer's share small.
    Columns: those of the versions, orders bigint, revenue decimal(20,2).
    """
    day = F.col("order_date").cast("date").alias("day")
    days = orders.groupBy("customer_id", day).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent")
    )
    versions = name_versions(raw_customers)
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    held = (F.col("day") >= F.col("valid_from")) | F.col("is_first")
    held &= F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))
    met = versions.withColumn("is_first", F.col("valid_from") == first).alias("v").join(
        days.alias("d"), (F.col("v.customer_id") == F.col("d.customer_id")) & held, "left"
    )
    columns = ["customer_id", "customer_name", "valid_from", "valid_to"]
    return met.groupBy(*[F.col(f"v.{c}") for c in columns]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), _revenue("spent").alias("revenue")
    )


def revenue_as_reported(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    closes: Sequence[_dt.date],
    load_time: _dt.datetime | str | None = None,
    order_cols: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Revenue per order month as the files known at each close give it.

    ``closes`` are ascending dates; a file counts from the first one that its date isn't after,
    and the last close knows every file. An import at a close would keep the first copy of an
    order among the known files, so each order is followed through the closes at which its
    first copy changes, instead of cleaning all rows once per close.
    Columns: close_date date, order_month date, orders bigint, revenue decimal(20,2).
    """
    last = len(closes) - 1
    numbers = F.array(*[F.lit(int(f"{c:%Y%m%d}")) for c in closes])

    def known_from(source_file: str) -> Column:
        digits = file_digits(source_file)
        earlier = F.size(F.filter(numbers, lambda close: close < digits.cast("int")))
        return F.when(digits == "", last).otherwise(F.least(earlier, F.lit(last)))

    rows = order_rows(raw_orders, order_cols).where("complete")
    rows = rows.withColumn("since", known_from("_seq.source_file"))
    copy = F.struct("_seq", "customer_id", "amount_text", "created_at")
    firsts = rows.groupBy("order_id", "since").agg(F.min(copy).alias("copy"))
    by_close = Window.partitionBy("order_id").orderBy("since")
    firsts = firsts.withColumn("best", F.min("copy").over(by_close)).where("best = copy")
    until = F.lead("since", 1, last + 1).over(by_close).alias("until")
    kept = firsts.select("order_id", "since", until, "copy.customer_id", "copy.amount_text", "copy.created_at")

    customers = raw_customers.select(
        parse_customer_id("customer_id").alias("customer_id"), known_from("source_file").alias("known")
    )
    customers = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("known").alias("known"))
    hot = customer_hot_keys(raw_orders)
    kept = join_dimension(kept, customers, "customer_id", "inner", ["order_id"], hot=hot)
    kept = kept.withColumn("since", F.greatest("since", "known")).where("since < until")
    month = F.trunc(parse_order_time("created_at", load_time).cast("date"), "month")
    spans = kept.select(
        month.alias("order_month"),
        "since",
        "until",
        parse_amount("amount_text").try_cast("decimal(10,2)").alias("amount"),
    )
    spans = spans.groupBy("order_month", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")
    )
    dates = F.array(*[F.lit(c) for c in closes])
    spans = spans.withColumn("close_date", F.explode(F.slice(dates, F.col("since") + 1, F.col("until") - F.col("since"))))
    return spans.groupBy("close_date", "order_month").agg(
        F.sum("n").alias("orders"), _revenue("spent").alias("revenue")
    )
