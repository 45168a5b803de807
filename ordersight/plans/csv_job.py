"""The whole import in one call: from folders of CSV export files to loaded tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.parsing import parse_customer_id
from ordersight.operators.cleaning import customer_hot_keys, order_rows
from ordersight.operators.skew import join_dimension
from ordersight.plans import catalog
from ordersight.plans import import_job as ij
from ordersight.session import store
from ordersight.sources.csv_files import read_export_csv
from ordersight.sources.tables import CUSTOMER_EXPORT_COLUMNS, FILE_ORDER, ORDER_EXPORT_COLUMNS


def import_csv(
    spark: SparkSession,
    customer_files: str,
    order_files: str,
    root: str,
    database: str = "ordersight",
    load_time: _dt.datetime | str | None = None,
) -> DataFrame:
    """Import all CSV files of two folders; returns how many rows of each file were loaded.

    The catalog database and its ``customers`` and ``orders`` tables are created if they are
    absent, and show the loaded rows afterwards. Rules, quarantine and order of the writes are
    those of :func:`ordersight.plans.import_job.import_exports`. The files are parsed once.
    Columns: table_name, source_file, rows_read bigint, rows_loaded bigint.
    """
    catalog.register_loaded_tables(spark, root, database)
    customers = store(read_export_csv(spark, customer_files, list(CUSTOMER_EXPORT_COLUMNS)))
    orders = store(read_export_csv(spark, order_files, list(ORDER_EXPORT_COLUMNS)))
    ij.import_exports(spark, customers, orders, root, load_time=load_time)
    catalog.register_loaded_tables(spark, root, database)
    return rows_per_file(customers, orders, ij.read_customers(spark, root))


def rows_per_file(raw_customers: DataFrame, raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows read and rows loaded per export file; ``customers`` are the loaded ones.

    A key's row was loaded from the file that its first usable row lies in.
    """
    place = F.struct(*FILE_ORDER)
    first_customers = (
        raw_customers.groupBy(parse_customer_id("customer_id").alias("customer_id"))
        .agg(F.min(place).alias("_first"))
        .where("customer_id is not null")
    )
    first_orders = (
        order_rows(raw_orders)
        .where("complete")
        .groupBy("order_id")
        .agg(F.min(F.struct("_seq", "customer_id")).alias("_row"))
        .select("order_id", F.col("_row.customer_id"), F.col("_row._seq").alias("_first"))
    )
    first_orders = join_dimension(
        first_orders, customers.select("customer_id"), "customer_id", "left_semi", ["order_id"],
        hot=customer_hot_keys(raw_orders),
    )
    parts = []
    for table, raw, firsts in (
        ("customers", raw_customers, first_customers),
        ("orders", raw_orders, first_orders),
    ):
        read = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = firsts.groupBy("_first.source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
        both = read.join(loaded, "source_file", "left")
        parts.append(
            both.select(
                F.lit(table).alias("table_name"),
                "source_file",
                "rows_read",
                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            )
        )
    return parts[0].unionByName(parts[1])
