"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_all_whitespace(c: Column) -> Column:
    """Delete every space, tab, CR, LF, vertical tab and form feed, anywhere."""
    return F.regexp_replace(c, r"[ \t\r\n\x0B\f]", "")
