"""Lenient parsing of export text into typed values, as JVM-side column expressions.

Spark 4 runs with ANSI mode on, where a plain ``cast`` of bad text raises. Every parser
here first checks the text against a strict pattern and only then uses ``try_cast``, so bad
input becomes null (or the documented fallback) without a Python UDF. No null token matches
such a pattern, so the token list is only looked up for text that isn't a number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions.nulls import nullify

# Plain decimal notation: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# ISO date, optionally followed by a space or 'T', a clock time, a fraction and a zone.
ORDER_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Unicode whitespace as Python's str.isspace() sees it: separators plus the ASCII and C1
# control characters that count as white space.
_WHITESPACE = r"\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85"
_STRIP = f"^[{_WHITESPACE}]+|[{_WHITESPACE}]+$"
# Everything except letters, numbers, underscore, whitespace and hyphen.
_NOT_NAME_CHAR = f"[^\\p{{L}}\\p{{N}}_{_WHITESPACE}-]"

UNKNOWN_CUSTOMER = "Unknown Customer"
NAME_MAX_CHARS = 255


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_customer_id(raw: Column | str) -> Column:
    """Customer number as bigint, or null.

    Null tokens are null. Surrounding ASCII spaces are ignored; the rest must be a plain
    decimal number, which is truncated toward zero ('1234.0' and ' 1234' are 1234). Text
    that is not a number, or a number outside the bigint range, is null.
    """
    text = F.trim(_col(raw))
    # Truncation toward zero keeps the sign and the digits before the decimal point.
    whole = F.substring_index(text, ".", 1)
    no_digits = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint"))
    return F.when(text.rlike(DECIMAL_TEXT), F.coalesce(whole.try_cast("bigint"), no_digits))


def amount_is_number(raw: Column | str) -> Column:
    """True when the amount text, ignoring surrounding spaces, is a plain decimal number."""
    return F.coalesce(F.trim(_col(raw)).rlike(DECIMAL_TEXT), F.lit(False))


def parse_amount(raw: Column | str) -> Column:
    """Order amount as decimal(38,2), rounded half away from zero.

    Null and null tokens stay null (the row is incomplete). Text that is not a number
    becomes 0.00 rather than null, as the import has always done. Values too large for
    decimal(38,2) are null, so the constraint check reports them instead of loading 0.
    """
    text = F.trim(_col(raw))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,2)")).when(
        nullify(_col(raw)).isNotNull(), F.lit(0).cast("decimal(38,2)")
    )


def exact_amount(raw: Column | str) -> Column:
    """Amount text as an exact decimal(38,10) when it is a number, else null.

    Used where amounts are summed before rounding, as in the orphan summary.
    """
    text = F.trim(_col(raw))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,10)"))


def load_time_literal(load_time: _dt.datetime | str | None) -> Column:
    """The fallback order time as a timestamp_ntz literal.

    ``None`` means the current time, fixed once when the expression is built so that one
    run stamps every row alike.
    """
    if load_time is None:
        load_time = _dt.datetime.now().replace(microsecond=0)
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(load_time).cast("timestamp_ntz")


def parse_order_time(raw: Column | str, load_time: _dt.datetime | str | None = None) -> Column:
    """Order time as timestamp_ntz, rounded half up to whole seconds.

    Accepts ``yyyy-mm-dd`` optionally followed by a space or ``T``, ``hh:mm:ss``, a
    fraction and a ``Z`` or ``+hh:mm`` zone. The zone is ignored: the clock time is kept.
    Missing, other or impossible text (``2024-02-30``) becomes ``load_time``.
    """
    text = _col(raw)
    # Once the pattern matched, every part sits at a fixed position.
    clock = F.when(F.length(text) > 10, F.substring(text, 12, 8)).otherwise(F.lit("00:00:00"))
    base = F.concat(F.substring(text, 1, 10), F.lit(" "), clock).try_cast("timestamp_ntz")
    round_up = (F.substring(text, 20, 1) == F.lit(".")) & (F.substring(text, 21, 1) >= F.lit("5"))
    rounded = F.when(round_up, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    parsed = F.when(text.rlike(ORDER_TIME_TEXT), rounded)
    return F.coalesce(parsed, load_time_literal(load_time))


def clean_name(raw: Column | str, fallback: bool = False) -> Column:
    """Customer name as loaded into the customers table.

    A null name (or null token) becomes 'Unknown Customer'. Then surrounding Unicode
    whitespace is stripped, every character other than a letter, number, underscore,
    whitespace or hyphen is deleted, and the result is cut to 255 characters. Stripping
    comes first, so 'Bob !' keeps a trailing space. Combining marks are deleted too, which
    damages decomposed accents and some scripts; that matches the established output.
    With ``fallback`` a name cleaned to nothing becomes 'Unknown Customer'; without it
    the empty string is kept.
    """
    name = F.coalesce(nullify(_col(raw)), F.lit(UNKNOWN_CUSTOMER))
    name = F.regexp_replace(name, _STRIP, "")
    name = F.regexp_replace(name, _NOT_NAME_CHAR, "")
    name = F.substring(name, 1, NAME_MAX_CHARS)
    if fallback:
        name = F.when(name == "", F.lit(UNKNOWN_CUSTOMER)).otherwise(name)
    return name
