"""The filtered-orders report evaluated for many saved filters in one pass.

Orders are first added up per customer and day. These sums are brought together by customer, and
only then repeated for each filter that has the day in its range, so that what is moved does not
grow with the number of filters. Thresholds are applied to one row per filter and customer.
Headline figures and top customers follow from these totals. Daily revenue and the report join the
sums and the orders with the list of filters that each customer qualifies for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.reports import (
    DEFAULT_MIN_ORDERS,
    DEFAULT_TOTAL_SPENT,
    TOP_K,
    customer_days,
    kpi_columns,
)
from ordersight.operators.skew import hot_keys, salted_join
from ordersight.session import store

BATCH_COLUMNS = (
    "filter_id",
    "order_id",
    "order_date",
    "total_amount",
    "customer_name",
    "total_spent",
    "order_count",
)


def order_day_bounds(sums: DataFrame) -> tuple:
    """(first, last) calendar day of the sums per customer and day, read as one aggregate row;
    (None, None) when there are none."""
    row = sums.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return row["lo"], row["hi"]


def resolve_filters(filters: DataFrame, first_day, last_day) -> DataFrame:
    """Saved filters with nulls replaced by defaults.

    start_date and end_date default to the first and last order day, min_orders to 1 and
    total_spent to 0.00.
    Columns: filter_id, start_date, end_date, min_orders bigint, total_spent decimal(20,2).
    """
    return filters.select(
        "filter_id",
        F.coalesce(F.col("start_date"), F.lit(first_day).cast("date")).alias("start_date"),
        F.coalesce(F.col("end_date"), F.lit(last_day).cast("date")).alias("end_date"),
        F.coalesce(F.col("min_orders"), F.lit(DEFAULT_MIN_ORDERS)).cast("bigint").alias(
            "min_orders"
        ),
        F.coalesce(F.col("total_spent"), F.lit(DEFAULT_TOTAL_SPENT))
        .cast("decimal(20,2)")
        .alias("total_spent"),
    )


def filter_days(resolved: DataFrame, days: DataFrame) -> DataFrame:
    """One row per filter and day in its range that has orders.

    Filters and days (column ``day``) meet by year, so a stray order in a far year adds one
    day and not the calendar up to it. A reversed range gives no rows.
    Columns: filter_id, day date.
    """
    # Years without orders, before the first or after the last one, need no row either.
    span = days.agg(F.min(F.year("day")).alias("lo"), F.max(F.year("day")).alias("hi")).first()
    first = F.greatest(F.year("start_date"), F.lit(span["lo"]))
    last = F.least(F.year("end_date"), F.lit(span["hi"]))
    years = resolved.where((F.col("start_date") <= F.col("end_date")) & (first <= last)).select(
        "filter_id", "start_date", "end_date", F.explode(F.sequence(first, last)).alias("year")
    )
    return (
        years.join(days.select("day", F.year("day").alias("year")), "year")
        .where(F.col("day").between(F.col("start_date"), F.col("end_date")))
        .select("filter_id", "day")
    )


@dataclass(frozen=True)
class FilterBatch:
    """What the reports of all saved filters share.

    ``sums`` has the totals per customer and day; ``qualifying`` the totals of each filter's
    customers that meet its thresholds, with their names and the filter's range.
    """

    filters: DataFrame
    orders: DataFrame
    days: DataFrame
    sums: DataFrame
    qualifying: DataFrame


def prepare_batch(filters: DataFrame, orders: DataFrame, customers: DataFrame) -> FilterBatch:
    """Match every saved filter to sums per customer and day, not to single orders.

    Runs jobs: the sums are stored and their day bounds read. ``orders`` are read once for the
    sums; only :func:`batch_report_rows` reads them again, so store them before it if they are costly.
    """
    sums = store(customer_days(orders))
    resolved = resolve_filters(filters, *order_day_bounds(sums))
    days = filter_days(resolved, sums.select("day").distinct())
    filters_of_day = days.groupBy("day").agg(F.collect_list("filter_id").alias("_filters"))
    matched = sums.repartition("customer_id").join(F.broadcast(filters_of_day), "day")
    totals = matched.withColumn("filter_id", F.explode("_filters")).groupBy("filter_id", "customer_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_spent").cast("decimal(20,2)").alias("total_spent"),
    )
    thresholds = resolved.select(
        "filter_id",
        "start_date",
        "end_date",
        "min_orders",
        F.col("total_spent").alias("_min_spent"),
    )
    qualifying = (
        totals.join(thresholds, "filter_id")
        .where("order_count >= min_orders and total_spent >= _min_spent")
        .drop("min_orders", "_min_spent")
        .join(customers.select("customer_id", "customer_name"), "customer_id")
    )
    return FilterBatch(filters, orders, days, sums, qualifying)


def _with_filters(batch: FilterBatch, rows: DataFrame) -> DataFrame:
    """``rows`` (customer_id, day and others) once per filter that selects them.

    Each customer has one list of filters, so rows are moved once and repeated afterwards.
    Adds filter_id, customer_name and the customer's total_spent and order_count in its range.
    """
    figures = ["filter_id", "start_date", "end_date", "total_spent", "order_count"]
    chosen = batch.qualifying.groupBy("customer_id").agg(
        F.first("customer_name").alias("customer_name"),
        F.collect_list(F.struct(*figures)).alias("_filters"),
    )
    counts = batch.sums.groupBy("customer_id").agg(F.sum("order_count").alias("_rows"))
    hot = hot_keys(counts, "customer_id", "_rows")
    salt = [c for c in rows.columns if c != "customer_id"]
    joined = salted_join(rows, chosen, "customer_id", hot, salt, "inner")
    return (
        joined.withColumn("_filter", F.explode("_filters"))
        .where(F.col("day").between(F.col("_filter.start_date"), F.col("_filter.end_date")))
        .select(*rows.columns, "customer_name", *(f"_filter.{c}" for c in figures))
    )


def batch_report_rows(batch: FilterBatch) -> DataFrame:
    """Rows of the filtered-orders report for every saved filter.

    One row per filter_id and qualifying order, with that filter's in-range totals of the
    order's customer. Filters without rows contribute none.
    """
    orders = batch.orders.withColumn("day", F.to_date("order_date"))
    return _with_filters(batch, orders).select(*BATCH_COLUMNS)


def batch_kpis(batch: FilterBatch, approx: bool = False) -> DataFrame:
    """Headline figures per saved filter, including filters whose report is empty.

    With ``approx`` the distinct-name count is a HyperLogLog++ estimate named
    unique_customers_approx (double, 0 for an empty report).
    """
    per_filter = batch.qualifying.groupBy("filter_id").agg(*kpi_columns(approx))
    figures = [c for c in per_filter.columns if c != "filter_id"]
    found = batch.filters.select("filter_id").join(per_filter, "filter_id", "left")
    return found.select(
        "filter_id",
        *(F.coalesce(c, F.lit(0)).cast(per_filter.schema[c].dataType).alias(c) for c in figures),
    )


def batch_top_customers(batch: FilterBatch, k: int = TOP_K) -> DataFrame:
    """Top k customer names by revenue per filter, ties by name; null names left out.

    ``row_number() <= k`` over a per-filter window lets Spark keep only the top k per
    filter in each task before the shuffle.
    """
    per_name = (
        batch.qualifying.where(F.col("customer_name").isNotNull())
        .groupBy("filter_id", "customer_name")
        .agg(F.sum("total_spent").cast("decimal(20,2)").alias("total_amount"))
    )
    w = Window.partitionBy("filter_id").orderBy(F.desc("total_amount"), F.asc("customer_name"))
    return (
        per_name.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("filter_id", F.col("_rn").cast("int").alias("rank"), "customer_name", "total_amount")
    )


def batch_daily_revenue(batch: FilterBatch) -> DataFrame:
    """Revenue per filter and calendar day; days without rows are absent."""
    sums = batch.sums.select("customer_id", "day", F.col("total_spent").alias("revenue"))
    return _with_filters(batch, sums).groupBy("filter_id", F.col("day").alias("date")).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("total_amount")
    )
