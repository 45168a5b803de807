"""Readers for the raw exports and the other input tables.

Every table lives as ``{data_dir}/{name}.parquet``. Readers only select columns; filters
applied later by the operators reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw export columns, in export order. Every data column is text exactly as written.
CUSTOMER_EXPORT_COLUMNS = ("source_file", "line_no", "customer_id", "name", "email", "city")
ORDER_EXPORT_COLUMNS = (
    "source_file",
    "line_no",
    "display_order_id",
    "customer_id",
    "total_amount",
    "created_at",
    "channel",
    "note",
)
# File order: ascending (source_file, line_no). "First" always means first in this order.
FILE_ORDER = ("source_file", "line_no")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_export").select(*CUSTOMER_EXPORT_COLUMNS)


def read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_export").select(*ORDER_EXPORT_COLUMNS)


def read_report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_filters").select(
        "filter_id", "label", "start_date", "end_date", "min_orders", "total_spent"
    )


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").select(
        "request_id", "requested_at", "total_orders", "total_revenue", "source"
    )
