"""Orders whose later copies say something else than the loaded one.

An import keeps the first complete copy of an order, so a corrected amount or customer that
arrives in a later file is ignored. This report lists such orders with both versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.parsing import parse_amount
from ordersight.operators.cleaning import customer_hot_keys, order_rows
from ordersight.operators.skew import join_dimension
from ordersight.sources.tables import FILE_ORDER


def order_corrections(
    raw_orders: DataFrame, customers: DataFrame, order_cols: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Loaded orders whose last complete copy has another customer or amount.

    First and last copy come from one partial aggregate, and only the orders in which they
    differ are joined to the customers. Values are compared after parsing.
    Columns: order_id, customer_id, total_amount, last_customer_id, last_total_amount.
    """
    copy = F.struct("_seq", "customer_id", "amount_text")
    copies = order_rows(raw_orders, order_cols).where("complete").groupBy("order_id")
    ends = copies.agg(F.min(copy).alias("first"), F.max(copy).alias("last"))
    amount = lambda end: parse_amount(f"{end}.amount_text").try_cast("decimal(10,2)")
    versions = ends.where("first != last").select(
        "order_id",
        F.col("first.customer_id").alias("customer_id"),
        amount("first").alias("total_amount"),
        F.col("last.customer_id").alias("last_customer_id"),
        amount("last").alias("last_total_amount"),
    )
    corrected = versions.where(
        "customer_id != last_customer_id OR NOT total_amount <=> last_total_amount"
    )
    known = customers.select("customer_id")
    hot = customer_hot_keys(raw_orders)
    loaded = join_dimension(corrected, known, "customer_id", "left_semi", ["order_id"], hot=hot)
    return loaded.select(*versions.columns)
