"""Reference SQL for the named queries, in DuckDB's dialect, as independent checks.

Each constant states what one query returns, written separately from the Spark code
(window functions and casts instead of partial aggregates and patterns), over views named
after the input tables: ``customer_export``, ``order_export``, ``report_filters``,
``score_requests``, ``customer`` and ``orders``. The tests run both and compare.
"""

from __future__ import annotations

_NULL_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def _nt(x: str) -> str:
    """Null-token removal."""
    return f"(CASE WHEN {x} IN ({_NULL_TOKENS}) THEN NULL ELSE {x} END)"


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _id(x: str) -> str:
    t = f"trim({_nt(x)}, ' ')"
    return (
        f"(CASE WHEN regexp_matches({t}, {_NUM}) "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS BIGINT) END)"
    )


def _amount(x: str) -> str:
    t = f"trim({_nt(x)}, ' ')"
    return (
        f"(CASE WHEN {t} IS NULL THEN NULL "
        f"WHEN regexp_matches({t}, {_NUM}) THEN round(TRY_CAST({t} AS DECIMAL(38,10)), 2) "
        f"ELSE 0 END)"
    )


_TS = (
    r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})(([ T])([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$'"
)


def _ts(x: str, load_time: str) -> str:
    v = _nt(x)
    base = (
        f"TRY_CAST(regexp_extract({v}, {_TS}, 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({v}, {_TS}, 4), ''), '00:00:00') AS TIMESTAMP)"
    )
    up = f"(substr(regexp_extract({v}, {_TS}, 6), 1, 1) >= '5')"
    return (
        f"coalesce(CASE WHEN regexp_matches({v}, {_TS}) THEN "
        f"CASE WHEN {up} THEN {base} + INTERVAL 1 SECOND ELSE {base} END END, "
        f"TIMESTAMP '{load_time}')"
    )


_WS = r"\s\x{1C}-\x{1F}\x{85}\p{Z}"


def _name(x: str, fallback: bool = False) -> str:
    n = f"coalesce({_nt(x)}, 'Unknown Customer')"
    n = f"regexp_replace({n}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    n = f"regexp_replace({n}, '[^\\p{{L}}\\p{{N}}_{_WS}-]', '', 'g')"
    n = f"substr({n}, 1, 255)"
    if fallback:
        n = f"(CASE WHEN {n} = '' THEN 'Unknown Customer' ELSE {n} END)"
    return n


LOAD_TIME = "2025-07-01 00:00:00"


def _clean_customers_cte(src: str = "customer_export", seq: str = "source_file, line_no",
                         fallback: bool = False) -> str:
    return f"""
cust_parsed AS (
  SELECT {_id('customer_id')} AS customer_id, name, {seq.split(',')[0]} AS _s1
  {(', ' + seq.split(',')[1] + ' AS _s2') if ',' in seq else ', 0 AS _s2'}
  FROM {src}
),
cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _s1, _s2) AS rn
  FROM cust_parsed WHERE customer_id IS NOT NULL
),
clean_customers AS (
  SELECT customer_id, {_name('name', fallback)} AS customer_name FROM cust_ranked WHERE rn = 1
)"""


def _clean_orders_cte(src: str = "order_export", seq: str = "source_file, line_no",
                      load_time: str = LOAD_TIME, known_only: bool = True) -> str:
    s1 = seq.split(",")[0]
    s2 = seq.split(",")[1] if "," in seq else "0"
    known = "WHERE customer_id IN (SELECT customer_id FROM clean_customers)" if known_only else ""
    return f"""
ord_parsed AS (
  SELECT {_nt('display_order_id')} AS order_id, {_id('customer_id')} AS customer_id,
         {_nt('total_amount')} AS amount_text, created_at, {s1} AS _s1, {s2} AS _s2
  FROM {src}
),
ord_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _s1, _s2) AS rn
  FROM ord_parsed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount_text IS NOT NULL
),
ord_first AS (SELECT * FROM ord_ranked WHERE rn = 1),
clean_orders_wide AS (
  SELECT order_id, customer_id, {_amount('amount_text')} AS amount,
         {_ts('created_at', load_time)} AS order_date
  FROM ord_first {known}
),
clean_orders AS (
  SELECT order_id, customer_id, CAST(amount AS DECIMAL(10,2)) AS total_amount, order_date
  FROM clean_orders_wide
)"""


CLEAN_CUSTOMERS_SQL = f"WITH {_clean_customers_cte()} SELECT * FROM clean_customers"

CLEAN_CUSTOMERS_FALLBACK_SQL = (
    f"WITH {_clean_customers_cte(fallback=True)} SELECT * FROM clean_customers"
)

_CLEAN = f"WITH {_clean_customers_cte()}, {_clean_orders_cte()}"

CLEAN_ORDERS_SQL = f"{_CLEAN} SELECT * FROM clean_orders"

CLEAN_ORDERS_UNFILTERED_SQL = (
    f"WITH {_clean_customers_cte()}, {_clean_orders_cte(known_only=False)} "
    "SELECT * FROM clean_orders"
)

ORDER_CORRECTIONS_SQL = f"""{_CLEAN},
last_copies AS (
  SELECT order_id, customer_id AS last_customer_id,
         TRY_CAST({_amount('amount_text')} AS DECIMAL(10,2)) AS last_total_amount,
         row_number() OVER (PARTITION BY order_id ORDER BY _s1 DESC, _s2 DESC) AS from_last
  FROM ord_ranked
)
SELECT order_id, customer_id, total_amount, last_customer_id, last_total_amount
FROM clean_orders JOIN last_copies USING (order_id)
WHERE from_last = 1 AND (customer_id <> last_customer_id
                         OR total_amount IS DISTINCT FROM last_total_amount)"""

_ORPHANS = f"""{_CLEAN},
orphans AS (
  SELECT * FROM order_export
  WHERE {_id('customer_id')} IS NULL
     OR {_id('customer_id')} NOT IN (SELECT customer_id FROM clean_customers)
)"""

MISSING_CUSTOMER_IDS_SQL = f"""{_ORPHANS}
SELECT DISTINCT {_id('customer_id')} AS customer_id FROM orphans"""

ORPHAN_ORDERS_SQL = f"{_ORPHANS} SELECT * FROM orphans"

ORPHAN_STATS_SQL = f"""{_ORPHANS}
SELECT count(*) AS orphaned_orders,
       CAST(coalesce(round(sum(CASE WHEN regexp_matches(trim({_nt('total_amount')}, ' '), {_NUM})
            THEN TRY_CAST(trim(total_amount, ' ') AS DECIMAL(38,10)) END), 2), 0) AS DECIMAL(20,2))
         AS total_amount,
       min({_nt('created_at')}) AS first_date,
       max({_nt('created_at')}) AS last_date,
       count(DISTINCT coalesce(CAST({_id('customer_id')} AS VARCHAR), '<null>')) AS missing_ids
FROM orphans"""

IMPORT_SUMMARY_SQL = f"""{_ORPHANS},
cust AS (
  SELECT count(*) AS customers_read,
         count(*) FILTER (WHERE customer_id IS NULL) AS customers_no_id,
         count(DISTINCT customer_id) AS customers_loaded
  FROM cust_parsed
),
ords AS (
  SELECT count(*) AS orders_read,
         count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR amount_text IS NULL)
           AS orders_incomplete
  FROM ord_parsed
),
firsts AS (
  SELECT count(*) FILTER (WHERE rn > 1) AS orders_duplicate,
         count(*) FILTER (WHERE rn = 1) AS first_copies
  FROM ord_ranked
)
SELECT customers_read, customers_no_id,
       customers_read - customers_no_id - customers_loaded AS customers_duplicate,
       customers_loaded, orders_read, orders_incomplete, orders_duplicate,
       first_copies - (SELECT count(*) FROM clean_orders) AS orders_unknown_customer,
       (SELECT count(*) FROM clean_orders) AS orders_loaded,
       (SELECT count(*) FROM orphans) AS orphaned_orders,
       orders_read - (SELECT count(*) FROM clean_orders) AS rejected_orders
FROM cust, ords, firsts"""

def _constraint_report(customers: str, orders: str) -> str:
    return f"""SELECT 'customers' AS table_name, 'primary_key_null' AS rule,
       (SELECT count(*) FROM {customers} WHERE customer_id IS NULL) AS violations
UNION ALL SELECT 'customers', 'primary_key_unique',
       (SELECT count(*) - count(DISTINCT customer_id) FROM {customers})
UNION ALL SELECT 'customers', 'id_range',
       (SELECT count(*) FROM {customers}
        WHERE customer_id < -2147483648 OR customer_id > 2147483647)
UNION ALL SELECT 'customers', 'name_length',
       (SELECT count(*) FROM {customers} WHERE length(customer_name) > 255)
UNION ALL SELECT 'orders', 'order_id_null',
       (SELECT count(*) FROM {orders} WHERE order_id IS NULL)
UNION ALL SELECT 'orders', 'order_id_unique',
       (SELECT count(*) - count(DISTINCT order_id) FROM {orders})
UNION ALL SELECT 'orders', 'order_id_length',
       (SELECT count(*) FROM {orders} WHERE length(order_id) > 10)
UNION ALL SELECT 'orders', 'amount_null',
       (SELECT count(*) FROM {orders} WHERE amount IS NULL)
UNION ALL SELECT 'orders', 'amount_range',
       (SELECT count(*) FROM {orders} WHERE abs(amount) >= 100000000)
UNION ALL SELECT 'orders', 'order_date_null',
       (SELECT count(*) FROM {orders} WHERE order_date IS NULL)
UNION ALL SELECT 'orders', 'customer_id_range',
       (SELECT count(*) FROM {orders}
        WHERE customer_id < -2147483648 OR customer_id > 2147483647)
UNION ALL SELECT 'orders', 'foreign_key',
       (SELECT count(*) FROM {orders}
        WHERE customer_id NOT IN (SELECT customer_id FROM {customers}))"""


CONSTRAINT_REPORT_SQL = f"{_CLEAN} {_constraint_report('clean_customers', 'clean_orders_wide')}"

# A second import of the same exports: stored rows plus the same rows again.
RELOAD_GUARD_SQL = f"""{_CLEAN},
all_customers AS (SELECT * FROM clean_customers UNION ALL SELECT * FROM clean_customers),
all_orders AS (SELECT * FROM clean_orders_wide UNION ALL SELECT * FROM clean_orders_wide)
{_constraint_report('all_customers', 'all_orders')}"""

FILTER_BOUNDS_SQL = f"""{_CLEAN}
SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       max(total_amount) AS max_amount,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM clean_orders GROUP BY customer_id))
         AS max_orders
FROM clean_orders"""


def _report_cte(start: str, end: str, min_orders: str, spent: str, clean: str = _CLEAN) -> str:
    return f"""{clean},
in_range AS (
  SELECT o.*, c.customer_name FROM clean_orders o JOIN clean_customers c USING (customer_id)
  WHERE o.order_date >= DATE '{start}' AND o.order_date < DATE '{end}' + INTERVAL 1 DAY
),
stats AS (
  SELECT customer_id, customer_name, count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM in_range GROUP BY customer_id, customer_name
),
qualifying AS (
  SELECT * FROM stats WHERE order_count >= {min_orders} AND total_spent >= {spent}
),
report AS (
  SELECT i.order_id, i.order_date, i.total_amount, i.customer_name, q.total_spent,
         q.order_count
  FROM in_range i JOIN qualifying q USING (customer_id)
)"""


_STD = _report_cte("2024-01-01", "2024-12-31", "2", "250.00")

ORDERS_IN_RANGE_SQL = (
    f"{_STD} SELECT order_id, order_date, total_amount, customer_id, customer_name FROM in_range"
)
CUSTOMER_RANGE_STATS_SQL = f"{_STD} SELECT * FROM stats"
QUALIFYING_CUSTOMERS_SQL = f"{_STD} SELECT * FROM qualifying"
FILTERED_ORDERS_SQL = f"""{_STD}
SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id) AS position FROM report"""


def _kpis(report: str = "report") -> str:
    return f"""SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT customer_name)
         + coalesce(max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END), 0)
         AS unique_customers,
       count(*) AS total_orders
FROM {report}"""


def _top(report: str = "report") -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_name) AS INTEGER)
         AS rank, customer_name, total_amount
FROM (SELECT customer_name, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
      FROM {report} WHERE customer_name IS NOT NULL GROUP BY customer_name)
ORDER BY total_amount DESC, customer_name LIMIT 10"""


def _daily(report: str = "report") -> str:
    return f"""SELECT CAST(order_date AS DATE) AS date,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM {report} GROUP BY 1"""


REPORT_KPIS_SQL = f"{_STD} {_kpis()}"
TOP_CUSTOMERS_SQL = f"{_STD} {_top()}"
DAILY_REVENUE_SQL = f"{_STD} {_daily()}"
ORDER_DETAIL_SQL = f"""{_STD}
SELECT *, CAST(order_date AS DATE) AS date,
       row_number() OVER (ORDER BY order_count, order_date DESC, order_id) AS position
FROM report"""


_BATCH = f"""{_CLEAN},
bounds AS (SELECT CAST(min(order_date) AS DATE) AS lo, CAST(max(order_date) AS DATE) AS hi
           FROM clean_orders),
resolved AS (
  SELECT filter_id, coalesce(start_date, lo) AS s, coalesce(end_date, hi) AS e,
         coalesce(min_orders, 1) AS min_orders,
         CAST(coalesce(total_spent, 0) AS DECIMAL(20,2)) AS spent
  FROM report_filters, bounds
),
matched AS (
  SELECT r.filter_id, o.*, c.customer_name
  FROM resolved r JOIN clean_orders o
    ON o.order_date >= r.s AND o.order_date < r.e + INTERVAL 1 DAY
  JOIN clean_customers c USING (customer_id)
),
bstats AS (
  SELECT m.filter_id, m.customer_id, count(*) AS order_count,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM matched m GROUP BY m.filter_id, m.customer_id
),
bqual AS (
  SELECT b.* FROM bstats b JOIN resolved r USING (filter_id)
  WHERE b.order_count >= r.min_orders AND b.total_spent >= r.spent
),
brows AS (
  SELECT m.filter_id, m.order_id, m.order_date, m.total_amount, m.customer_name,
         q.total_spent, q.order_count
  FROM matched m JOIN bqual q USING (filter_id, customer_id)
)"""

FILTER_BATCH_ORDERS_SQL = f"{_BATCH} SELECT * FROM brows"

FILTER_BATCH_KPIS_SQL = f"""{_BATCH}
SELECT f.filter_id,
       CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT b.customer_name) AS unique_customers,
       count(b.order_id) AS total_orders
FROM report_filters f LEFT JOIN brows b USING (filter_id)
GROUP BY f.filter_id"""

FILTER_BATCH_TOP_CUSTOMERS_SQL = f"""{_BATCH}
SELECT filter_id, CAST(rank AS INTEGER) AS rank, customer_name, total_amount FROM (
  SELECT filter_id, customer_name, total_amount,
         row_number() OVER (PARTITION BY filter_id ORDER BY total_amount DESC, customer_name)
           AS rank
  FROM (SELECT filter_id, customer_name, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
        FROM brows WHERE customer_name IS NOT NULL GROUP BY filter_id, customer_name)
) WHERE rank <= 10"""

FILTER_BATCH_DAILY_REVENUE_SQL = f"""{_BATCH}
SELECT filter_id, CAST(order_date AS DATE) AS date,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM brows GROUP BY 1, 2"""

_STAR_CLEAN = """WITH clean_customers AS (
  SELECT c_custkey AS customer_id, c_name AS customer_name FROM customer
),
clean_orders AS (
  SELECT CAST(o_orderkey AS VARCHAR) AS order_id, o_custkey AS customer_id,
         CAST(round(CAST(o_totalprice AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS total_amount,
         CAST(o_orderdate AS TIMESTAMP) AS order_date
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL
    AND o_custkey IN (SELECT customer_id FROM clean_customers)
)"""

_STAR = _report_cte("1996-01-01", "1996-12-31", "2", "500000.00", clean=_STAR_CLEAN)

FLAGSHIP_SHARED_SQL = f"""{_STAR}
SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id) AS position FROM report"""
KPIS_SHARED_SQL = f"{_STAR} {_kpis()}"
TOP_CUSTOMERS_SHARED_SQL = f"{_STAR} {_top()}"
DAILY_REVENUE_SHARED_SQL = f"{_STAR} {_daily()}"
FILTER_BOUNDS_SHARED_SQL = f"""{_STAR_CLEAN}
SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       max(total_amount) AS max_amount,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM clean_orders GROUP BY customer_id))
         AS max_orders
FROM clean_orders"""


def _features(orders: str = "clean_orders") -> str:
    return f"""SELECT customer_id, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) > 1 AS INTEGER) AS is_repeat
FROM {orders} GROUP BY customer_id"""


CUSTOMER_FEATURES_SQL = f"{_CLEAN} {_features()}"

_SPLIT = f"""{_CLEAN},
features AS ({_features()}),
split AS (
  SELECT *, substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8) AS split_hash,
         substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8) < '33333333' AS is_test
  FROM features
)"""

TRAIN_TEST_SPLIT_SQL = f"{_SPLIT} SELECT customer_id, split_hash, is_test FROM split"

TRAINING_GUARD_SQL = f"""{_SPLIT}
SELECT count(*) AS customers,
       count(*) FILTER (WHERE is_repeat = 1) AS repeat_customers,
       count(*) FILTER (WHERE NOT is_test) AS train_rows,
       count(*) FILTER (WHERE NOT is_test AND is_repeat = 1) AS train_repeat,
       count(*) >= 50
         AND count(*) FILTER (WHERE NOT is_test AND is_repeat = 1) > 0
         AND count(*) FILTER (WHERE NOT is_test AND is_repeat = 1)
             < count(*) FILTER (WHERE NOT is_test) AS can_train
FROM split"""

SCALED_FEATURES_SQL = f"""{_SPLIT},
stats AS (
  SELECT avg(total_orders::DOUBLE) AS m1,
         CASE WHEN stddev_pop(total_orders::DOUBLE) = 0 THEN 1
              ELSE stddev_pop(total_orders::DOUBLE) END AS s1,
         avg(total_revenue::DOUBLE) AS m2,
         CASE WHEN stddev_pop(total_revenue::DOUBLE) = 0 THEN 1
              ELSE stddev_pop(total_revenue::DOUBLE) END AS s2
  FROM split WHERE NOT is_test
)
SELECT customer_id, is_test, (total_orders - m1) / s1 AS z_orders,
       (total_revenue::DOUBLE - m2) / s2 AS z_revenue
FROM split, stats"""

CUSTOMER_FEATURES_SHARED_1996_SQL = f"""{_STAR_CLEAN},
orders_1996 AS (
  SELECT * FROM clean_orders
  WHERE order_date >= TIMESTAMP '1996-01-01 00:00:00'
    AND order_date < TIMESTAMP '1997-01-01 00:00:00'
)
{_features("orders_1996")}"""

# The incremental import ends with exactly the batch results.
STREAM_CLEAN_ORDERS_SQL = CLEAN_ORDERS_SQL
STREAM_ORPHAN_QUARANTINE_SQL = ORPHAN_ORDERS_SQL
STREAM_IMPORT_SUMMARY_SQL = IMPORT_SUMMARY_SQL
STREAM_CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_SQL
STREAM_DAILY_REVENUE_SQL = f"""{_CLEAN}
SELECT CAST(order_date AS DATE) AS date,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) AS order_count
FROM clean_orders GROUP BY 1"""

# --- imports on top of earlier ones -----------------------------------------------------

_LATER = r"coalesce(nullif(regexp_extract(source_file, '_([0-9]{8})\.csv$', 1), '') >= '20250601', false)"


def _firsts(name: str) -> str:
    """Customers and first complete orders of the ``earlier`` or the ``later`` exports."""
    part = f"{_LATER} = {name == 'later'}"
    return f"""
{name}_customers AS (
  SELECT DISTINCT {_id('customer_id')} AS customer_id FROM customer_export
  WHERE {_id('customer_id')} IS NOT NULL AND {part}
),
{name}_firsts AS (
  SELECT {_nt('display_order_id')} AS order_id, {_id('customer_id')} AS customer_id,
         {_nt('total_amount')} AS amount_text, created_at
  FROM order_export
  WHERE {part} AND {_nt('display_order_id')} IS NOT NULL
    AND {_id('customer_id')} IS NOT NULL AND {_nt('total_amount')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_nt('display_order_id')} ORDER BY source_file, line_no) = 1
)"""


_APPENDED = f"""WITH {_firsts('earlier')}, {_firsts('later')},
all_customers AS (FROM earlier_customers UNION FROM later_customers),
stored_before AS (
  SELECT * FROM earlier_firsts WHERE customer_id IN (FROM earlier_customers)
),
added AS (
  SELECT * FROM later_firsts WHERE customer_id IN (FROM all_customers)
    AND order_id NOT IN (SELECT order_id FROM stored_before)
),
stored_after AS (FROM stored_before UNION ALL FROM added)"""

IMPORT_APPEND_SQL = f"""{_APPENDED}
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key,
       CASE WHEN customer_id IN (FROM earlier_customers) THEN 'stored' ELSE 'new' END AS status
FROM later_customers
UNION ALL
SELECT 'orders', order_id,
       CASE WHEN order_id IN (SELECT order_id FROM stored_before) THEN 'stored'
            WHEN customer_id IN (FROM all_customers) THEN 'new' ELSE 'unknown_customer' END
FROM later_firsts"""

QUARANTINE_REPLAY_SQL = f"""{_APPENDED},
released AS (
  SELECT {_nt('display_order_id')} AS order_id, {_id('customer_id')} AS customer_id,
         {_nt('total_amount')} AS amount_text, created_at
  FROM order_export
  WHERE NOT {_LATER} AND {_id('customer_id')} NOT IN (FROM earlier_customers)
    AND {_id('customer_id')} IN (FROM all_customers)
    AND {_nt('display_order_id')} IS NOT NULL AND {_nt('total_amount')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_nt('display_order_id')} ORDER BY source_file, line_no) = 1
)
SELECT order_id, customer_id, CAST({_amount('amount_text')} AS DECIMAL(10,2)) AS total_amount,
       {_ts('created_at', LOAD_TIME)} AS order_date
FROM released WHERE order_id NOT IN (SELECT order_id FROM stored_after)"""

FEATURES_AFTER_APPEND_SQL = f"""{_APPENDED}
SELECT customer_id, count(*) AS total_orders,
       CAST(sum(CAST({_amount('amount_text')} AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_revenue
FROM stored_after GROUP BY customer_id"""

COHORT_RETENTION_SQL = f"""{_CLEAN},
dated AS (
  SELECT customer_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM clean_orders WHERE order_date < TIMESTAMP '2025-07-01'
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts c WHERE c.cohort_month = cohorts.cohort_month) AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM dated JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

_DIGITS = r"nullif(regexp_extract({}, '_([0-9]{{8}})\.csv$', 1), '')"

CUSTOMER_HISTORY_SQL = f"""{_CLEAN},
dated AS (
  SELECT customer_id, {_name('name')} AS customer_name, _s1, _s2,
         coalesce(CAST(try_strptime({_DIGITS.format('_s1')}, '%Y%m%d') AS DATE), DATE '1970-01-01') AS day
  FROM cust_parsed WHERE customer_id IS NOT NULL
),
names AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY _s1, _s2) = 1
),
changes AS (
  SELECT * FROM names
  QUALIFY lag(customer_name) OVER (PARTITION BY customer_id ORDER BY day) IS DISTINCT FROM customer_name
),
versions AS (
  SELECT customer_id, customer_name, day AS valid_from,
         lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
         row_number() OVER (PARTITION BY customer_id ORDER BY day) AS version
  FROM changes
)
SELECT v.customer_id, customer_name, valid_from, valid_to, count(order_id) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM versions v LEFT JOIN clean_orders o
  ON o.customer_id = v.customer_id AND (order_date >= valid_from OR version = 1)
  AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL"""

REVENUE_AS_REPORTED_SQL = f"""{_CLEAN},
closes AS (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS close_date
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
),
known_customers AS (
  SELECT DISTINCT close_date, customer_id FROM cust_parsed, closes
  WHERE {_DIGITS.format('_s1')} <= strftime(close_date, '%Y%m%d') OR close_date = DATE '2025-12-31'
),
known_orders AS (
  SELECT close_date, o.* FROM ord_parsed o, closes
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount_text IS NOT NULL
    AND ({_DIGITS.format('_s1')} <= strftime(close_date, '%Y%m%d') OR close_date = DATE '2025-12-31')
  QUALIFY row_number() OVER (PARTITION BY close_date, order_id ORDER BY _s1, _s2) = 1
)
SELECT close_date, CAST(date_trunc('month', {_ts('created_at', LOAD_TIME)}) AS DATE) AS order_month,
       count(*) AS orders,
       CAST(coalesce(sum(TRY_CAST({_amount('amount_text')} AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue
FROM known_orders JOIN known_customers USING (close_date, customer_id) GROUP BY 1, 2"""
