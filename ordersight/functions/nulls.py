"""Null tokens of CSV exports.

Spreadsheet and pandas-style CSV exports write missing values as text. A raw value equal to
one of these tokens (exact, case-sensitive comparison, no trimming) is treated as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing", as pandas reads them by default from CSV files.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def nullify(col: Column | str) -> Column:
    """Return the column with null tokens replaced by null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
