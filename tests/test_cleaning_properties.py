"""Cleaning and reconciliation against a brute-force Python reading of the rules.

Hypothesis builds small exports from made-up dirty values: null tokens, ids with spaces,
decimals and junk, unparseable amounts and times, copies of a line, and orders spread
over several files. The Spark operators must agree with the straightforward loops below.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordersight.functions.nulls import NULL_TOKENS
from ordersight.operators import cleaning, integrity

LOAD = dt.datetime(2025, 7, 1)

IDS = st.sampled_from(["1", "2", " 3", "4.0", "5 ", "007", "12a", "", "NA", "-1", "2.9", None])
NAMES = st.sampled_from(["Ann", " Bo b ", "!!!", None, "null", "Zoë", "x_1-2"])
ORDER_IDS = st.sampled_from(["O1", "O2", "o1", "O3", " O1", None, "N/A", "O4"])
AMOUNTS = st.sampled_from(["10.00", "5", "abc", "1,200.50", None, "", "-3.005", " 7.5 ", "1e3"])
TIMES = st.sampled_from(
    [
        "2024-01-01 10:00:00",
        "2024-01-01T23:59:59.6",
        "2024-02-30 10:00:00",
        "2024-03-01",
        "2024-03-01 10:00:00+02:00",
        "bad",
        None,
        "NaN",
    ]
)
FILES = st.sampled_from(["a.csv", "b.csv", "c.csv"])

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def nt(v):
    return None if v is None or v in NULL_TOKENS else v


def parse_id(v):
    v = nt(v)
    if v is None:
        return None
    t = v.strip(" ")
    if not DEC.match(t):
        return None
    return int(Decimal(t))  # int() of a Decimal truncates toward zero


def parse_amount(v):
    t = nt(v)
    if t is None:
        return None
    t = t.strip(" ")
    if not DEC.match(t):
        return Decimal("0.00")
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def parse_time(v):
    t = nt(v)
    m = TS.match(t) if t is not None else None
    if not m:
        return LOAD
    try:
        base = dt.datetime.fromisoformat(m.group(1) + " " + (m.group(2) or "00:00:00"))
    except ValueError:
        return LOAD
    if m.group(3) and m.group(3)[0] >= "5":
        base += dt.timedelta(seconds=1)
    return base


def brute_customers(rows):
    firsts = {}
    for f, line, cid, name in sorted(rows, key=lambda r: (r[0], r[1])):
        k = parse_id(cid)
        if k is not None and k not in firsts:
            firsts[k] = name
    out = {}
    for k, name in firsts.items():
        n = nt(name)
        n = "Unknown Customer" if n is None else n
        n = n.strip()
        n = re.sub(r"[^\w\s-]", "", n)
        out[k] = n[:255]
    return out


def brute_orders(rows, known):
    firsts = {}
    for f, line, oid, cid, amt, ts in sorted(rows, key=lambda r: (r[0], r[1])):
        o, c, a = nt(oid), parse_id(cid), nt(amt)
        if o is None or c is None or a is None:
            continue
        firsts.setdefault(o, (c, amt, ts))
    return {
        o: (c, parse_amount(a), parse_time(ts)) for o, (c, a, ts) in firsts.items() if c in known
    }


customer_rows = st.lists(st.tuples(FILES, st.integers(2, 9), IDS, NAMES), min_size=1, max_size=25)
order_rows = st.lists(
    st.tuples(FILES, st.integers(2, 40), ORDER_IDS, IDS, AMOUNTS, TIMES), min_size=1, max_size=40
)


def _copies_consistent(rows):
    """Rows sharing (file, line) are copies: keep the first content for each position."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    return [seen[(r[0], r[1])] for r in rows]


@settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(customer_rows, order_rows)
def test_cleaning_matches_brute_force(spark, customers_raw, orders_raw):
    customers_raw = _copies_consistent(customers_raw)
    orders_raw = _copies_consistent(orders_raw)
    raw_c = spark.createDataFrame(
        customers_raw, "source_file string, line_no bigint, customer_id string, name string"
    )
    raw_o = spark.createDataFrame(
        orders_raw,
        "source_file string, line_no bigint, display_order_id string, customer_id string, "
        "total_amount string, created_at string",
    )
    expected_c = brute_customers(customers_raw)
    got_c = {r.customer_id: r.customer_name for r in cleaning.clean_customers(raw_c).collect()}
    assert got_c == expected_c

    expected_o = brute_orders(orders_raw, set(expected_c))
    got_o = {
        r.order_id: (r.customer_id, r.total_amount, r.order_date)
        for r in cleaning.clean_orders(raw_o, cleaning.clean_customers(raw_c), LOAD).collect()
    }
    assert got_o == expected_o

    s = integrity.import_summary(raw_c, raw_o).first()
    assert s.customers_read == len(customers_raw)
    assert s.customers_loaded == len(expected_c)
    assert s.customers_read == s.customers_no_id + s.customers_duplicate + s.customers_loaded
    assert s.orders_read == len(orders_raw)
    assert s.orders_loaded == len(expected_o)
    assert s.orders_read == (
        s.orders_incomplete + s.orders_duplicate + s.orders_unknown_customer + s.orders_loaded
    )
    orphans = [r for r in orders_raw if parse_id(r[3]) not in expected_c]
    assert s.orphaned_orders == len(orphans)
