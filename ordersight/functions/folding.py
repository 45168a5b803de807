"""Case- and accent-insensitive keys, as a case- and accent-insensitive unique index sees them.

The fold is: canonical decomposition (NFD), removal of combining marks, then Unicode full
case folding (so 'ß' folds to 'ss'). Spark has no full case folding, so non-ASCII text goes
through a vectorised pandas UDF; ASCII text folds to its lower case inside the JVM, and
only rows that need Python are sent there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_ONLY = r"^[\x00-\x7F]*$"


def _fold_batch_function():
    # Built inside a function so the UDF is shipped to executors by value and does not
    # need this package installed there.
    def fold_batch(values):
        import unicodedata

        def fold(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFD", text)
            kept = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
            return kept.casefold()

        return values.map(fold)

    return fold_batch


def fold_text(text: str) -> str:
    """NFD, drop combining marks (general category M), then full case folding."""
    return _fold_batch_function()(pd.Series([text], dtype=object))[0]


def fold_key(col: Column) -> Column:
    """The folded key of a string column, computed by a pandas UDF."""
    return F.pandas_udf(_fold_batch_function(), "string")(col)


def is_ascii(col: Column) -> Column:
    return col.rlike(_ASCII_ONLY)


def with_folded(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``, the folded form of ``col``; Python sees only the non-ASCII rows."""
    c = F.col(col)
    ascii_rows = df.where(c.isNull() | is_ascii(c)).withColumn(out, F.lower(c))
    other_rows = df.where(c.isNotNull() & ~is_ascii(c)).withColumn(out, fold_key(c))
    return ascii_rows.unionByName(other_rows)
