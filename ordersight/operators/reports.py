"""The filtered-orders report and its summaries, on the curated tables.

Inputs are the curated ``customers`` (customer_id, customer_name) and ``orders``
(order_id, customer_id, total_amount decimal(10,2), order_date timestamp_ntz) tables.

The flagship report keeps the in-range orders of customers who meet both thresholds
within the range. It is planned as aggregate-then-join-back: per-customer counts and sums
are partial aggregates (map-side combine), the thresholds are applied to one row per
customer, and the qualifying customers are joined back to the in-range orders with hot
customers salted over several tasks. The date range is a half-open interval on the order
time, so it reaches the Parquet scan as a pushed filter when orders come from a table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.ordering import with_position
from ordersight.operators.skew import hot_keys, join_dimension, salted_join

DEFAULT_MIN_ORDERS = 1
DEFAULT_TOTAL_SPENT = Decimal("0.00")
TOP_K = 10
# Relative standard deviation of the approximate distinct count (well inside a 5% bound).
APPROX_RSD = 0.01

DateLike = _dt.date | str | Column
NumberLike = int | Decimal | float | str | Column


@dataclass(frozen=True)
class ReportFilter:
    """Parameters of the filtered-orders report.

    Dates are whole days, both inclusive. ``None`` dates mean the earliest and latest
    order day (see :func:`filter_bounds`). Thresholds apply per customer id to the
    customer's in-range order count and spend, both inclusive.
    """

    start_date: _dt.date | None
    end_date: _dt.date | None
    min_orders: int = DEFAULT_MIN_ORDERS
    total_spent: Decimal = DEFAULT_TOTAL_SPENT


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value).cast("date")


def range_condition(start_date: DateLike, end_date: DateLike, col: str = "order_date") -> Column:
    """order_date at or after start 00:00:00 and before the midnight after end."""
    start = _date(start_date).cast("timestamp_ntz")
    end_exclusive = F.date_add(_date(end_date), 1).cast("timestamp_ntz")
    return (F.col(col) >= start) & (F.col(col) < end_exclusive)


def in_range(orders: DataFrame, start_date: DateLike, end_date: DateLike) -> DataFrame:
    return orders.where(range_condition(start_date, end_date))


def orders_in_range(
    orders: DataFrame, customers: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Loaded orders within the range with their customer's name (namesakes stay apart).

    Columns: order_id, order_date, total_amount, customer_id, customer_name.
    """
    joined = join_dimension(
        in_range(orders, start_date, end_date),
        customers.select("customer_id", "customer_name"),
        "customer_id",
        "inner",
        ["order_id"],
    )
    return joined.select("order_id", "order_date", "total_amount", "customer_id", "customer_name")


def _stats(orders_in: DataFrame, keys: list[str]) -> DataFrame:
    return orders_in.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"),
    )


def customer_range_stats(
    orders: DataFrame, customers: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Per customer id with in-range orders: their count and exact total (refunds included).

    Columns: customer_id, customer_name, order_count bigint, total_spent decimal(20,2).
    """
    stats = _stats(in_range(orders, start_date, end_date), ["customer_id"])
    return stats.join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "order_count", "total_spent"
    )


def threshold_condition(min_orders: NumberLike, total_spent: NumberLike) -> Column:
    def lit(v, t):
        return v.cast(t) if isinstance(v, Column) else F.lit(v).cast(t)

    return (F.col("order_count") >= lit(min_orders, "bigint")) & (
        F.col("total_spent") >= lit(total_spent, "decimal(20,2)")
    )


def qualifying_customers(
    orders: DataFrame,
    customers: DataFrame,
    start_date: DateLike,
    end_date: DateLike,
    min_orders: NumberLike = DEFAULT_MIN_ORDERS,
    total_spent: NumberLike = DEFAULT_TOTAL_SPENT,
) -> DataFrame:
    """customer_range_stats rows meeting both thresholds (inclusive, in-range totals).

    A spend threshold of 0.00 still removes customers with negative net spend.
    """
    return customer_range_stats(orders, customers, start_date, end_date).where(
        threshold_condition(min_orders, total_spent)
    )


REPORT_COLUMNS = (
    "order_id",
    "order_date",
    "total_amount",
    "customer_name",
    "total_spent",
    "order_count",
)


def report_rows(
    orders: DataFrame,
    customers: DataFrame,
    start_date: DateLike,
    end_date: DateLike,
    min_orders: NumberLike = DEFAULT_MIN_ORDERS,
    total_spent: NumberLike = DEFAULT_TOTAL_SPENT,
) -> DataFrame:
    """The flagship report's rows, unordered.

    In-range orders of customers meeting both thresholds per customer id, each with the
    customer's name and in-range totals. Columns: order_id, order_date, total_amount,
    customer_name, total_spent, order_count.
    """
    orders_in = in_range(orders, start_date, end_date).select(
        "order_id", "order_date", "total_amount", "customer_id"
    )
    stats = _stats(orders_in, ["customer_id"])
    qualifying = stats.where(threshold_condition(min_orders, total_spent)).join(
        customers.select("customer_id", "customer_name"), "customer_id"
    )
    hot = hot_keys(qualifying, "customer_id", "order_count")
    joined = salted_join(orders_in, qualifying, "customer_id", hot, ["order_id"], "inner")
    return joined.select(*REPORT_COLUMNS)


def newest_first() -> list[Column]:
    """order_date descending, ties by order_id ascending."""
    return [F.col("order_date").desc(), F.col("order_id").asc()]


def filtered_orders(
    orders: DataFrame,
    customers: DataFrame,
    start_date: DateLike,
    end_date: DateLike,
    min_orders: NumberLike = DEFAULT_MIN_ORDERS,
    total_spent: NumberLike = DEFAULT_TOTAL_SPENT,
) -> DataFrame:
    """The flagship report with ``position`` 1..n, newest first, ties by order id.

    Runs a checkpoint job to number the rows (see :func:`with_position`).
    """
    rows = report_rows(orders, customers, start_date, end_date, min_orders, total_spent)
    return with_position(rows, newest_first())


def report_kpis(qualifying: DataFrame) -> DataFrame:
    """Revenue, distinct customer names and orders of a report; 0.00, 0, 0 when empty.

    ``qualifying`` are the report's customers with their totals, which add up to the report's
    orders. Names are compared exactly; namesakes count once and a null name would count once.
    """
    return qualifying.agg(*kpi_columns())


def kpi_columns(approx: bool = False, rsd: float = APPROX_RSD) -> list[Column]:
    """Headline figures over customer totals; ``approx`` estimates the distinct names."""
    names = F.struct("customer_name")
    return [
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.approx_count_distinct(names, rsd).cast("double").alias("unique_customers_approx")
        if approx
        else F.count_distinct(names).alias("unique_customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
    ]


def approx_report_kpis(qualifying: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """report_kpis with the distinct-name count estimated by HyperLogLog++ (0 when empty)."""
    return qualifying.agg(*kpi_columns(approx=True, rsd=rsd))


def top_customers(qualifying: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k customer names with the largest revenue in a report (null names left out).

    ``qualifying`` are the report's customers with their totals. Ties are broken by name in
    code-point order. Columns: rank int, customer_name, total_amount decimal(20,2).
    """
    per_name = (
        qualifying.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.sum("total_spent").cast("decimal(20,2)").alias("total_amount"))
    )
    top = per_name.orderBy(F.desc("total_amount"), F.asc("customer_name")).limit(k)
    # The window runs over at most k rows, after the top-k.
    ranked = top.withColumn(
        "rank",
        F.row_number()
        .over(Window.orderBy(F.desc("total_amount"), F.asc("customer_name")))
        .cast("int"),
    )
    return ranked.select("rank", "customer_name", "total_amount")


def customer_days(orders: DataFrame) -> DataFrame:
    """Count and total of each customer's orders per calendar day.

    Columns: customer_id, day date, order_count bigint, total_spent decimal(20,2).
    """
    days = orders.select("customer_id", "total_amount", F.to_date("order_date").alias("day"))
    return _stats(days, ["customer_id", "day"])


def daily_revenue(days: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Revenue per calendar day; days without rows are absent.

    ``days`` are :func:`customer_days` of the in-range orders and ``qualifying`` the report's
    customers, so that no single order takes part in the join.
    """
    kept = days.join(qualifying.select("customer_id"), "customer_id", "left_semi")
    return kept.groupBy(F.col("day").alias("date")).agg(
        F.sum("total_spent").cast("decimal(20,2)").alias("total_amount")
    )


def order_count_first() -> list[Column]:
    """order_count ascending, then newest first, then order_id."""
    return [F.col("order_count").asc(), F.col("order_date").desc(), F.col("order_id").asc()]


def order_detail(report: DataFrame) -> DataFrame:
    """The report's rows plus their calendar ``date``, numbered by ascending order count,
    then newest first, then order id."""
    rows = report.select(*REPORT_COLUMNS).withColumn("date", F.to_date("order_date"))
    return with_position(rows, order_count_first())


def filter_bounds(orders: DataFrame) -> DataFrame:
    """Default filter bounds over all loaded orders; all null when there are none.

    Columns: min_date, max_date (timestamp_ntz), max_amount decimal(10,2), max_orders bigint.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.max("total_amount").alias("max_amount"),
        F.count(F.lit(1)).alias("orders"),
    )
    return per_customer.agg(
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("max_amount").cast("decimal(10,2)").alias("max_amount"),
        F.max("orders").cast("bigint").alias("max_orders"),
    )
