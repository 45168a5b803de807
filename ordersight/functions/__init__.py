"""Column expressions shared by the cleaning, audit and report operators."""

from ordersight.functions.nulls import NULL_TOKENS, nullify
from ordersight.functions.parsing import (
    DECIMAL_TEXT,
    amount_is_number,
    clean_name,
    exact_amount,
    parse_amount,
    parse_customer_id,
    parse_order_time,
)

__all__ = [
    "NULL_TOKENS",
    "nullify",
    "DECIMAL_TEXT",
    "amount_is_number",
    "clean_name",
    "exact_amount",
    "parse_amount",
    "parse_customer_id",
    "parse_order_time",
]
