"""The loaded tables in Spark's catalog, for SQL users.

After an import is published, :func:`register_loaded_tables` creates the database if it is
absent (its location inside the import root, so nothing is written elsewhere) and
(re)defines the views ``<database>.customers`` and ``<database>.orders`` over the
published runs. Reports can then be written in SQL against the catalog, with filter values
bound by name::

    spark.sql(
        "SELECT count(*) FROM shop.orders WHERE order_date >= :start",
        args={"start": datetime.datetime(2024, 1, 1)},
    )

The views list the published runs' folders, so a run that is not published is never
visible; re-register after each import.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from ordersight.plans import import_job

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

CUSTOMERS_COLUMNS = "customer_id, customer_name"
ORDERS_COLUMNS = "order_id, customer_id, total_amount, order_date"

# What the tables are before the first import.
NO_CUSTOMERS_SQL = """
SELECT CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS STRING) AS customer_name WHERE false"""
NO_ORDERS_SQL = """
SELECT CAST(NULL AS STRING) AS order_id, CAST(NULL AS BIGINT) AS customer_id,
       CAST(NULL AS DECIMAL(10,2)) AS total_amount, CAST(NULL AS TIMESTAMP_NTZ) AS order_date
WHERE false"""


def _quote_path(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def _union(paths: list[str], columns: str) -> str:
    return " UNION ALL ".join(f"SELECT {columns} FROM parquet.{_quote_path(p)}" for p in paths)


def register_loaded_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Create ``database`` if absent and point its customers/orders views at ``root``.

    Returns the published run ids the views cover. Before the first import both views are
    empty.
    """
    if not _IDENTIFIER.match(database):
        raise ValueError(f"not a plain database name: {database!r}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/catalog'"
    )
    runs = import_job.published_runs(spark, root)
    customers = [f"{root}/runs/{r}/customers" for r in runs]
    orders = [f"{root}/runs/{r}/orders" for r in runs]
    customers_sql = _union(customers, CUSTOMERS_COLUMNS) or NO_CUSTOMERS_SQL
    orders_sql = _union(orders, ORDERS_COLUMNS) or NO_ORDERS_SQL
    spark.sql(f"CREATE OR REPLACE VIEW {database}.customers AS {customers_sql}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.orders AS {orders_sql}")
    return runs
