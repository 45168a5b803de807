"""Integrity audit, import reconciliation and constraint validation.

All counts are pre-aggregated before any join: raw orders are first grouped by parsed
customer id (or by order id), so the joins against the customers table see one row per
key instead of one row per order, and a hot key such as a shared guest account costs one
row, not a third of the table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.nulls import nullify
from ordersight.functions.parsing import exact_amount, parse_customer_id
from ordersight.operators.cleaning import (
    customer_hot_keys,
    first_complete_orders,
    first_customer_rows,
    order_rows,
)
from ordersight.operators.key_marks import marked_rows
from ordersight.operators.skew import hot_keys, join_dimension
from ordersight.sources.tables import FILE_ORDER

INT_MIN = -2147483648
INT_MAX = 2147483647
ORDER_ID_MAX_CHARS = 10
NAME_MAX_CHARS = 255
AMOUNT_LIMIT = 100000000  # decimal(10,2) holds magnitudes below 10^8

RECONCILIATION_COLUMNS = (
    "customers_read",
    "customers_no_id",
    "customers_duplicate",
    "customers_loaded",
    "orders_read",
    "orders_incomplete",
    "orders_duplicate",
    "orders_unknown_customer",
    "orders_loaded",
    "orphaned_orders",
    "rejected_orders",
)


def _orders_by_customer(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows counted per parsed customer id (null is one group)."""
    return raw_orders.groupBy(parse_customer_id("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def missing_customer_ids(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids that raw orders refer to but ``customers`` lacks.

    Every raw row counts, duplicates and incomplete rows included. Ids are parsed, so
    '1234', '1234.0' and ' 1234' are one id. Null, null tokens and non-numbers form a
    single row with a null id. Columns: customer_id bigint.
    """
    per_id = _orders_by_customer(raw_orders)
    return per_id.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id"
    )


def orphan_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Quarantine: raw order rows whose parsed customer id is null or unknown.

    All raw columns are returned unchanged, and repeated rows are kept as often as they
    occur. The join key is the missing-id list, which is pre-aggregated and so has one
    row per missing id.
    """
    per_id = _orders_by_customer(raw_orders)
    missing = per_id.join(customers.select("customer_id"), "customer_id", "left_anti")
    return _rows_of_missing_ids(raw_orders, missing, per_id)


def _rows_of_missing_ids(raw_orders: DataFrame, missing: DataFrame, per_id: DataFrame) -> DataFrame:
    """Raw rows whose parsed id is listed in ``missing`` (customer_id column; null is an id too).

    ``per_id`` holds raw row counts per parsed id (column ``rows``); its largest ids are
    the hot keys of the semi-join, so no further pass over the raw rows is needed. Rows that
    cannot be listed are dropped before the join moves any.
    """
    raw_cols = raw_orders.columns
    parsed = raw_orders.withColumn("_cid", parse_customer_id("customer_id"))
    parsed = marked_rows(parsed, missing.select(F.col("customer_id").alias("_cid")), "_cid")
    # Null ids never match an equi-join, so they are a number and a flag here.
    key = {"_cid": F.coalesce("_cid", F.lit(0).cast("bigint")), "_no_id": F.col("_cid").isNull()}
    listed = missing.select(F.col("customer_id").alias("_cid")).withColumns(key)
    counts = per_id.withColumnRenamed("customer_id", "_cid").withColumns(key)
    hot = hot_keys(counts, list(key), "rows")
    found = join_dimension(parsed.withColumns(key), listed, list(key), "left_semi", raw_cols, hot=hot)
    return found.select(*raw_cols)


def orphan_stats(orphans: DataFrame) -> DataFrame:
    """One-row summary of a quarantine.

    orphaned_orders counts rows. total_amount sums the amounts whose text is a number,
    exactly, then rounds half away from zero to 2 places (0.00 when none). first_date and
    last_date are the smallest and largest raw created_at text (null tokens ignored).
    missing_ids counts distinct parsed customer ids, null counting as one.
    """
    return orphans.agg(
        F.count(F.lit(1)).alias("orphaned_orders"),
        F.coalesce(
            F.round(F.sum(exact_amount("total_amount")), 2).cast("decimal(20,2)"),
            F.lit(0).cast("decimal(20,2)"),
        ).alias("total_amount"),
        F.min(nullify("created_at")).alias("first_date"),
        F.max(nullify("created_at")).alias("last_date"),
        F.count_distinct(F.struct(parse_customer_id("customer_id"))).alias("missing_ids"),
    )


def _zero_row(**values) -> list:
    return [
        (values[c] if c in values else F.lit(0).cast("bigint")).alias(c)
        for c in RECONCILIATION_COLUMNS
    ]


def customer_groups(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows counted per parsed id (null ids are one group)."""
    return raw_customers.groupBy(parse_customer_id("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def customer_counts(groups: DataFrame) -> DataFrame:
    """Reconciliation figures of the customers, from :func:`customer_groups`."""
    has_id = F.col("customer_id").isNotNull()
    return groups.agg(
        *_zero_row(
            customers_read=F.sum("rows"),
            customers_no_id=F.coalesce(F.sum(F.when(~has_id, F.col("rows"))), F.lit(0)),
            customers_duplicate=F.coalesce(F.sum(F.when(has_id, F.col("rows") - 1)), F.lit(0)),
            customers_loaded=F.count_if(has_id),
        )
    )


def order_id_groups(
    raw_orders: DataFrame, known_ids: DataFrame, order_cols: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Raw order rows per parsed customer id: rows, incomplete rows and ``known``.

    One row per distinct id (null ids are one group), so it is small next to the orders
    and the join against the known ids sees one row per id.
    """
    per_id = (
        order_rows(raw_orders, order_cols)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("complete")).alias("incomplete"),
        )
    )
    flagged = per_id.join(known_ids.withColumn("_known", F.lit(True)), "customer_id", "left")
    return flagged.withColumn("known", F.col("_known").isNotNull()).drop("_known")


def hot_customers(groups: DataFrame) -> DataFrame:
    """As :func:`cleaning.customer_hot_keys`, from :func:`order_id_groups`."""
    return hot_keys(groups.where(F.col("customer_id").isNotNull()), "customer_id", "rows")


def order_row_counts(groups: DataFrame) -> DataFrame:
    """orders_read, orders_incomplete and orphaned_orders from :func:`order_id_groups`."""
    orphan = ~F.col("known")
    return groups.agg(
        *_zero_row(
            orders_read=F.sum("rows"),
            orders_incomplete=F.sum("incomplete"),
            orphaned_orders=F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)),
        )
    )


def orphans_of(raw_orders: DataFrame, groups: DataFrame) -> DataFrame:
    """Raw order rows whose parsed customer id is null or unknown, given the id groups."""
    missing = groups.where(~F.col("known")).select("customer_id")
    return _rows_of_missing_ids(raw_orders, missing, groups)


def flag_known(firsts: DataFrame, known_ids: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """First copies with ``known``: whether their customer is among ``known_ids``.

    ``hot`` are the hot customers (see :func:`cleaning.customer_hot_keys`).
    """
    flagged = join_dimension(
        firsts,
        known_ids.withColumn("_known", F.lit(True)),
        "customer_id",
        "left",
        ["order_id"],
        hot=hot,
    )
    return flagged.withColumn("known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def first_copy_counts(flagged_firsts: DataFrame) -> DataFrame:
    """orders_duplicate, orders_unknown_customer and orders_loaded from flagged first copies."""
    known = F.col("known")
    return flagged_firsts.agg(
        *_zero_row(
            orders_duplicate=F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
            orders_unknown_customer=F.count_if(~known),
            orders_loaded=F.count_if(known),
        )
    )


def combine_counts(*parts: DataFrame) -> DataFrame:
    """Sum single-row partial reconciliations into the reconciliation row.

    The parts are unioned and summed, so no cross join is needed to assemble the row.
    rejected_orders is orders_read - orders_loaded.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    summed = union.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in RECONCILIATION_COLUMNS]
    )
    return summed.withColumn(
        "rejected_orders", F.col("orders_read") - F.col("orders_loaded")
    ).select(*RECONCILIATION_COLUMNS)


def import_summary(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    order_cols: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Import reconciliation: rows read, dropped for each reason and loaded.

    customers_read = customers_no_id + customers_duplicate + customers_loaded and
    orders_read = orders_incomplete + orders_duplicate + orders_unknown_customer +
    orders_loaded. orphaned_orders is the quarantine's row count; rejected_orders is
    orders_read - orders_loaded. Rows delivered twice verbatim count twice.
    """
    groups = customer_groups(raw_customers)
    known_ids = groups.where(F.col("customer_id").isNotNull()).select("customer_id")
    firsts = flag_known(
        first_complete_orders(raw_orders, order_cols), known_ids, customer_hot_keys(raw_orders)
    )
    return combine_counts(
        customer_counts(groups),
        order_row_counts(order_id_groups(raw_orders, known_ids, order_cols)),
        first_copy_counts(firsts),
    )


CONSTRAINT_RULES = (
    ("customers", "primary_key_null"),
    ("customers", "primary_key_unique"),
    ("customers", "id_range"),
    ("customers", "name_length"),
    ("orders", "order_id_null"),
    ("orders", "order_id_unique"),
    ("orders", "order_id_length"),
    ("orders", "amount_null"),
    ("orders", "amount_range"),
    ("orders", "order_date_null"),
    ("orders", "customer_id_range"),
    ("orders", "foreign_key"),
)


def _stack_rules(row: DataFrame, table: str, rules: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{table}', '{r}', `{r}`" for r in rules)
    return row.selectExpr(f"stack({len(rules)}, {pairs}) AS (table_name, rule, violations)")


def _out_of_int(c: str):
    return F.col(c).isNotNull() & ((F.col(c) < INT_MIN) | (F.col(c) > INT_MAX))


def constraint_report(
    customers: DataFrame, orders: DataFrame, known_ids: DataFrame | None = None
) -> DataFrame:
    """Validate rows against the target tables' rules; one row per rule, always twelve.

    ``customers`` has customer_id and customer_name; ``orders`` has order_id, customer_id,
    order_date and either ``amount`` (before the cut to decimal(10,2)) or total_amount.
    Keys are compared exactly. Unique rules count rows minus distinct keys; foreign_key
    counts orders whose non-null customer id is not a customers id, or not in ``known_ids``
    (customer_id column) where other customers are stored already.
    Columns: table_name, rule, violations bigint.
    """
    amount = "amount" if "amount" in orders.columns else "total_amount"
    known_ids = customers if known_ids is None else known_ids

    cust_keys = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    cust_row = cust_keys.agg(
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("rows"))), F.lit(0)).alias(
            "primary_key_null"
        ),
        F.coalesce(
            F.sum(F.when(F.col("customer_id").isNotNull(), F.col("rows") - 1)), F.lit(0)
        ).alias("primary_key_unique"),
        F.coalesce(F.sum(F.when(_out_of_int("customer_id"), F.col("rows"))), F.lit(0)).alias(
            "id_range"
        ),
    )
    name_row = customers.agg(
        F.count_if(F.length("customer_name") > NAME_MAX_CHARS).alias("name_length")
    )

    order_row = orders.agg(
        F.count_if(F.col("order_id").isNull()).alias("order_id_null"),
        F.count_if(F.length("order_id") > ORDER_ID_MAX_CHARS).alias("order_id_length"),
        F.count_if(F.col(amount).isNull()).alias("amount_null"),
        F.count_if(F.abs(F.round(F.col(amount), 2)) >= AMOUNT_LIMIT).alias("amount_range"),
        F.count_if(F.col("order_date").isNull()).alias("order_date_null"),
        F.count_if(_out_of_int("customer_id")).alias("customer_id_range"),
    )
    order_keys = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    unique_row = order_keys.agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("order_id_unique")
    )
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    fk_row = per_customer.join(
        known_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
        "customer_id",
        "left_anti",
    ).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("foreign_key"))

    parts = [
        _stack_rules(cust_row, "customers", ["primary_key_null", "primary_key_unique", "id_range"]),
        _stack_rules(name_row, "customers", ["name_length"]),
        _stack_rules(
            order_row,
            "orders",
            [
                "order_id_null",
                "order_id_length",
                "amount_null",
                "amount_range",
                "order_date_null",
                "customer_id_range",
            ],
        ),
        _stack_rules(unique_row, "orders", ["order_id_unique"]),
        _stack_rules(fk_row, "orders", ["foreign_key"]),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "table_name", "rule", F.col("violations").cast("bigint").alias("violations")
    )


def clean_for_load(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    load_time: _dt.datetime | str | None = None,
    order_cols: Sequence[str] = FILE_ORDER,
    fallback: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(customers, orders) exactly as an import would write them, orders keeping ``amount``."""
    from ordersight.operators.cleaning import clean_customers, clean_orders

    customers = clean_customers(raw_customers, order_cols, fallback)
    orders = clean_orders(raw_orders, customers, load_time, order_cols, keep_amount=True)
    return customers, orders


__all__ = [
    "CONSTRAINT_RULES",
    "RECONCILIATION_COLUMNS",
    "clean_for_load",
    "constraint_report",
    "first_customer_rows",
    "import_summary",
    "missing_customer_ids",
    "orphan_orders",
    "orphan_stats",
]


def case_collisions(orders: DataFrame) -> DataFrame:
    """Loaded order ids that collide once case and accents are ignored.

    folded_id is the id after canonical decomposition, removal of combining marks and
    full case folding; white space is kept. One row per order whose folded id is shared
    with another order, with group_size, the number of orders sharing it. The group
    sizes are a partial aggregate; only folded ids used at least twice are joined back.
    Columns: order_id, folded_id, group_size bigint.
    """
    from ordersight.functions.folding import with_folded

    folded = with_folded(orders.select("order_id"), "order_id", "folded_id")
    groups = (
        folded.groupBy("folded_id")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return folded.join(groups, "folded_id").select("order_id", "folded_id", "group_size")
