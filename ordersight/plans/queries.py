"""Named queries over a data directory: one function per query, taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``{name}.parquet``: the raw ``customer_export`` and
``order_export``, ``report_filters``, ``score_requests`` and, for the star-schema
variants, ``customer`` and ``orders``. Each function builds its result from those tables
with the operators of :mod:`ordersight.operators` and returns a DataFrame.

The report queries use a standard report (calendar year 2024, two or more orders and
250.00 spent) and the star-schema variants the calendar year 1996; the constants below
hold these parameters and the fixed load time that makes runs reproducible.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import (
    cleaning,
    corrections,
    filter_batch,
    history,
    integrity,
    repeat_model,
    reports,
)
from ordersight.session import materialize, store, work_path
from ordersight.sources.shared import read_star_tables
from ordersight.sources.tables import (
    read_customer_export,
    read_order_export,
    read_report_filters,
    read_score_requests,
)

# Time stamped on orders whose time is missing or unreadable, for reproducible runs.
LOAD_TIME = _dt.datetime(2025, 7, 1, 0, 0, 0)
# The standard report: calendar year 2024, customers with two or more orders and 250.00 spent.
REPORT_START = _dt.date(2024, 1, 1)
REPORT_END = _dt.date(2024, 12, 31)
REPORT_MIN_ORDERS = 2
REPORT_TOTAL_SPENT = Decimal("250.00")
# The return forecast learns from orders before the first day whether customers order again
# before the second.
FORECAST_START = _dt.date(2025, 1, 1)
FORECAST_END = _dt.date(2025, 7, 1)
# Month-end closes from January 2023 to December 2025.
CLOSES = [
    _dt.date(y + m // 12, m % 12 + 1, 1) - _dt.timedelta(days=1)
    for y in (2023, 2024, 2025)
    for m in range(1, 13)
]


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_customer_export(spark, data_dir), read_order_export(spark, data_dir)


def loaded_tables(
    spark: SparkSession, data_dir: str, materialized: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(customers, orders) as the import would load them from the raw exports.

    By default both are materialised once, as loaded tables would be: the reports built
    on them branch several times (aggregate and join back, hot-key lists), and each
    branch then scans the stored rows instead of cleaning the raw exports again. A
    caller that reads the orders once passes ``materialized=False``.
    """
    raw_customers, raw_orders = _raw(spark, data_dir)
    customers = cleaning.clean_customers(raw_customers)
    if materialized:
        customers = materialize(customers)
    orders = cleaning.clean_orders(raw_orders, customers, LOAD_TIME)
    if materialized:
        orders = materialize(orders)
    return customers, orders


# --- cleaning -------------------------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(read_customer_export(spark, data_dir))


def clean_customers_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(read_customer_export(spark, data_dir), fallback=True)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_tables(spark, data_dir, materialized=False)[1]


def clean_orders_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(read_order_export(spark, data_dir), None, LOAD_TIME)


# --- integrity ------------------------------------------------------------------------


def missing_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_customers, raw_orders = _raw(spark, data_dir)
    return integrity.missing_customer_ids(raw_orders, cleaning.clean_customers(raw_customers))


def _orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_customers, raw_orders = _raw(spark, data_dir)
    return integrity.orphan_orders(raw_orders, cleaning.clean_customers(raw_customers))


def orphan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.orphan_stats(_orphans(spark, data_dir))


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_customers, raw_orders = _raw(spark, data_dir)
    return integrity.import_summary(raw_customers, raw_orders)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_customers, raw_orders = _raw(spark, data_dir)
    customers, orders = integrity.clean_for_load(raw_customers, raw_orders, LOAD_TIME)
    return integrity.constraint_report(customers, orders)


def case_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.case_collisions(loaded_tables(spark, data_dir)[1])


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded orders that a later copy corrects, with both versions."""
    raw_customers, raw_orders = _raw(spark, data_dir)
    customers = cleaning.clean_customers(raw_customers)
    return corrections.order_corrections(raw_orders, customers)


# --- reports --------------------------------------------------------------------------


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_bounds(loaded_tables(spark, data_dir, materialized=False)[1])


def orders_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir)
    return reports.orders_in_range(orders, customers, REPORT_START, REPORT_END)


def customer_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir, materialized=False)
    return reports.customer_range_stats(orders, customers, REPORT_START, REPORT_END)


def qualifying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir, materialized=False)
    return reports.qualifying_customers(
        orders, customers, REPORT_START, REPORT_END, REPORT_MIN_ORDERS, REPORT_TOTAL_SPENT
    )


def _standard_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir)
    return reports.report_rows(
        orders, customers, REPORT_START, REPORT_END, REPORT_MIN_ORDERS, REPORT_TOTAL_SPENT
    )


def filtered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir)
    return reports.filtered_orders(
        orders, customers, REPORT_START, REPORT_END, REPORT_MIN_ORDERS, REPORT_TOTAL_SPENT
    )


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_kpis(qualifying_customers(spark, data_dir))


def approx_report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_report_kpis(qualifying_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(qualifying_customers(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = loaded_tables(spark, data_dir)
    return _daily_revenue(
        orders, customers, REPORT_START, REPORT_END, REPORT_MIN_ORDERS, REPORT_TOTAL_SPENT
    )


def _daily_revenue(orders, customers, start, end, min_orders, total_spent) -> DataFrame:
    qualifying = reports.qualifying_customers(
        orders, customers, start, end, min_orders, total_spent
    )
    days = reports.customer_days(reports.in_range(orders, start, end))
    return reports.daily_revenue(days, qualifying)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_detail(_standard_report_rows(spark, data_dir))


# --- saved-filter batches -------------------------------------------------------------


def _batch(spark: SparkSession, data_dir: str, stored: bool = False) -> filter_batch.FilterBatch:
    """The saved filters over the loaded orders, which are ``stored`` if their rows are needed too."""
    customers, orders = loaded_tables(spark, data_dir, materialized=False)
    orders = store(orders) if stored else orders
    return filter_batch.prepare_batch(read_report_filters(spark, data_dir), orders, customers)


def filter_batch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_batch.batch_report_rows(_batch(spark, data_dir, stored=True))


def filter_batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_batch.batch_kpis(_batch(spark, data_dir))


def approx_filter_batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_batch.batch_kpis(_batch(spark, data_dir), approx=True)


def filter_batch_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_batch.batch_top_customers(_batch(spark, data_dir))


def filter_batch_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_batch.batch_daily_revenue(_batch(spark, data_dir))


# --- star-schema variants (customer / orders tables, calendar year 1996) ---------------

STAR_START = _dt.date(1996, 1, 1)
STAR_END = _dt.date(1996, 12, 31)
STAR_MIN_ORDERS = 2
STAR_TOTAL_SPENT = Decimal("500000.00")


def _star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = read_star_tables(spark, data_dir)
    return reports.qualifying_customers(
        orders, customers, STAR_START, STAR_END, STAR_MIN_ORDERS, STAR_TOTAL_SPENT
    )


def flagship_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = read_star_tables(spark, data_dir)
    return reports.filtered_orders(
        orders, customers, STAR_START, STAR_END, STAR_MIN_ORDERS, STAR_TOTAL_SPENT
    )


def kpis_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_kpis(_star_customers(spark, data_dir))


def top_customers_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_star_customers(spark, data_dir))


def daily_revenue_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, orders = read_star_tables(spark, data_dir)
    return _daily_revenue(
        orders, customers, STAR_START, STAR_END, STAR_MIN_ORDERS, STAR_TOTAL_SPENT
    )


def filter_bounds_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_bounds(read_star_tables(spark, data_dir)[1])


# --- repeat-customer model ------------------------------------------------------------


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = loaded_tables(spark, data_dir, materialized=False)[1]
    return repeat_model.customer_features(orders)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_model.with_split(customer_features(spark, data_dir)).select(
        "customer_id", "split_hash", "is_test"
    )


def training_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_model.guard_row(repeat_model.with_split(customer_features(spark, data_dir)))


# --- changes over time ----------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without a readable time carry the load time and are left out."""
    orders = loaded_tables(spark, data_dir, materialized=False)[1]
    return history.cohort_retention(orders, LOAD_TIME.date())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = loaded_tables(spark, data_dir, materialized=False)[1]
    return history.customer_history(read_customer_export(spark, data_dir), orders)


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_as_reported(*_raw(spark, data_dir), CLOSES, LOAD_TIME)


# --- star-schema model variants (orders of 1996) --------------------------------------


def customer_features_shared_1996(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders = read_star_tables(spark, data_dir)
    return repeat_model.customer_features(reports.in_range(orders, STAR_START, STAR_END))
