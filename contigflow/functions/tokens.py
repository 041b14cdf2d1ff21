"""Missing-value tokens.

Tool output is loaded as text, and the usual text spellings of a missing value
become SQL NULL on the way in. Matching is exact: no trimming and no case folding.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 19 cell values that a pandas text reader treats as missing by default.
MISSING_TOKENS: tuple[str, ...] = (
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


def null_if_token(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or one of the missing-value tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or a missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.isin(*MISSING_TOKENS)


def normalize_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value tokens with NULL in the given string columns."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_token(c) for c in cols})
