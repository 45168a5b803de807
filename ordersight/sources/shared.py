"""Adapters from a TPC-H style ``customer`` / ``orders`` pair to the curated schema.

This lets the reports and the model run on any star schema that already has clean keys:
``c_custkey``/``c_name`` become the customers table and ``o_orderkey``, ``o_custkey``,
``o_totalprice`` and ``o_orderdate`` the orders table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.tables import read_table


def customers_from_star(customer: DataFrame) -> DataFrame:
    """customer_id = c_custkey and customer_name = c_name, unchanged."""
    return customer.select(
        F.col("c_custkey").cast("bigint").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
    )


def orders_from_star(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders in the curated schema, keeping only complete orders of known customers.

    order_id is the order key as decimal text, total_amount the price rounded half away
    from zero to 2 places, and order_date the order date as a time without zone.
    """
    adapted = orders.where(
        F.col("o_custkey").isNotNull()
        & F.col("o_totalprice").isNotNull()
        & F.col("o_orderdate").isNotNull()
    ).select(
        F.col("o_orderkey").cast("string").alias("order_id"),
        F.col("o_custkey").cast("bigint").alias("customer_id"),
        # Through decimal(38,10) first: a double's shortest text, then half-up rounding.
        # A price beyond the column's range is null.
        F.col("o_totalprice").try_cast("decimal(38,10)").try_cast("decimal(10,2)").alias("total_amount"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("order_date"),
    )
    return adapted.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "order_id", "customer_id", "total_amount", "order_date"
    )


def read_star_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Curated (customers, orders) built from ``customer`` and ``orders`` in ``data_dir``."""
    customers = customers_from_star(read_table(spark, data_dir, "customer"))
    orders = orders_from_star(read_table(spark, data_dir, "orders"), customers)
    return customers, orders
