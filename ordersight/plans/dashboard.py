"""The dashboard refresh: default filters, the filtered-orders report and its outputs.

The report's filter is bound by name in parameterised Spark SQL (``:start_date``,
``:end_date``, ``:min_orders``, ``:total_spent``) and the tables are passed as DataFrames,
so no text is spliced into a query and no global view is registered. The report, the detail
grid, the top ten names and the daily series are written as report outputs; the returned row
holds the parameters used and the headline figures.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import reports
from ordersight.operators.ordering import with_position
from ordersight.operators.skew import hot_keys, salted_join
from ordersight.session import materialize

# Orders within the range of whole days, both ends inclusive.
IN_RANGE_ORDERS_SQL = """
SELECT order_id, order_date, total_amount, customer_id
FROM {orders}
WHERE order_date >= CAST(CAST(:start_date AS DATE) AS TIMESTAMP_NTZ)
  AND order_date < CAST(date_add(CAST(:end_date AS DATE), 1) AS TIMESTAMP_NTZ)
"""

# Customers meeting both thresholds on their in-range totals, with their names.
QUALIFYING_CUSTOMERS_SQL = """
SELECT q.customer_id, c.customer_name, q.order_count, q.total_spent
FROM (
  SELECT customer_id,
         count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM {in_range}
  GROUP BY customer_id
  HAVING count(*) >= :min_orders
     AND CAST(sum(total_amount) AS DECIMAL(20,2)) >= CAST(:total_spent AS DECIMAL(20,2))
) q
JOIN {customers} c ON c.customer_id = q.customer_id
"""


@dataclass(frozen=True)
class FilterValues:
    """Values bound to the report's named parameters."""

    start_date: _dt.date | None
    end_date: _dt.date | None
    min_orders: int = reports.DEFAULT_MIN_ORDERS
    total_spent: Decimal = reports.DEFAULT_TOTAL_SPENT

    def args(self) -> dict:
        return {
            "start_date": self.start_date,
            "end_date": self.end_date,
            "min_orders": int(self.min_orders),
            "total_spent": Decimal(self.total_spent),
        }


def default_filter(orders: DataFrame) -> FilterValues:
    """Whole span of the loaded orders, at least one order, spend of at least 0.00."""
    b = reports.filter_bounds(orders).first()
    start = b["min_date"].date() if b and b["min_date"] else None
    end = b["max_date"].date() if b and b["max_date"] else None
    return FilterValues(start, end)


def report_parts(
    spark: SparkSession, orders: DataFrame, customers: DataFrame, values: FilterValues
) -> tuple[DataFrame, DataFrame]:
    """The in-range orders and the qualifying customers, with the filter bound by name in SQL."""
    args = values.args()
    in_range = spark.sql(IN_RANGE_ORDERS_SQL, args=args, orders=orders)
    qualifying = spark.sql(
        QUALIFYING_CUSTOMERS_SQL, args=args, in_range=in_range, customers=customers
    )
    return in_range, qualifying


def report_rows(in_range: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The report's rows: orders joined back to their customer, hot customers salted."""
    hot = hot_keys(qualifying, "customer_id", "order_count")
    joined = salted_join(in_range, qualifying, "customer_id", hot, ["order_id"], "inner")
    return joined.select(*reports.REPORT_COLUMNS)


def refresh(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    output_dir: str,
    values: FilterValues | None = None,
) -> DataFrame:
    """Run the dashboard for ``values`` (default: :func:`default_filter`) and write outputs.

    Writes ``filtered_orders`` (the report, numbered newest first), ``order_detail`` (the same
    rows numbered by order count), ``top_customers`` and ``daily_revenue`` as Parquet under
    ``output_dir``, which must not hold them yet. Returns one row: start_date, end_date,
    min_orders, total_spent, total_revenue, unique_customers, total_orders. An empty report
    gives 0.00, 0 and 0.
    """
    values = values or default_filter(orders)
    in_range, qualifying = report_parts(spark, orders, customers, values)
    # Every output follows from the qualifying customers and the report's rows.
    qualifying = materialize(qualifying)
    report = materialize(report_rows(in_range, qualifying))
    outputs = {
        "filtered_orders": with_position(report, reports.newest_first()),
        "order_detail": reports.order_detail(report),
        "top_customers": reports.top_customers(qualifying),
        "daily_revenue": reports.daily_revenue(
            reports.customer_days(in_range), qualifying
        ).orderBy("date"),
    }
    for name, rows in outputs.items():
        # Outputs go to new folders; an existing one is an error, never replaced.
        rows.write.mode("errorifexists").parquet(f"{output_dir}/{name}")
    kpis = reports.report_kpis(qualifying).first()
    return spark.createDataFrame(
        [
            (
                values.start_date,
                values.end_date,
                int(values.min_orders),
                Decimal(values.total_spent),
                kpis["total_revenue"],
                kpis["unique_customers"],
                kpis["total_orders"],
            )
        ],
        "start_date date, end_date date, min_orders bigint, total_spent decimal(12,2), "
        "total_revenue decimal(20,2), unique_customers bigint, total_orders bigint",
    )
