"""Parsing numeric text the way the loaders do: anything unparseable is NULL.

A number is an optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent. Integer fields take the value only when it is
whole and fits 64 bits, so '1e3' is 1000, '12.0' is 12 and '12.5' is NULL.
Double fields also accept 'inf' and 'infinity' in any case, with a sign.
Everything else ('bad', '7,500', '0x1F', '1d', the missing-value tokens) is
NULL. All of it is built from JVM expressions, so it stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with optional exponent, e.g. -12, 3., .5, 1e3, 2.5E-4.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity in any case: inf, -Inf, +INFINITY.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_char(c: Column) -> Column:
    return F.substring(c, 1, 1)


def _last_char(c: Column) -> Column:
    return F.substring(c, -1, 1)


def _is_digit(ch: Column) -> Column:
    return ch.between("0", "9") & (F.length(ch) == 1)


def to_double(c: Column | str) -> Column:
    """Parse text as DOUBLE; infinities allowed, anything else unparseable is NULL.

    Plain decimal text takes a fast path: the built-in cast, accepted only when
    the text starts with a sign, digit or point, ends with a digit or point and
    has no 'x' (so whitespace, hex floats and type suffixes such as '1d' still
    fall to the strict pattern).
    """
    c = _col(c)
    fast = c.try_cast("double")
    plain = (
        fast.isNotNull()
        & (_is_digit(_first_char(c)) | _first_char(c).isin("+", "-", "."))
        & (_is_digit(_last_char(c)) | (_last_char(c) == "."))
        & ~c.contains("x")
        & ~c.contains("X")
    )
    return (
        F.when(plain, fast)
        .when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
        .when(
            c.rlike(INFINITY_PATTERN),
            F.when(c.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def to_bigint(c: Column | str) -> Column:
    """Parse text as BIGINT when it is a whole number that fits 64 bits, else NULL.

    Plain integers take the built-in cast (accepted only without surrounding
    white space). Other text goes through the pattern: the exact value comes
    from a wide decimal, and the double comparison rejects tiny fractions that
    the decimal scale would round to a whole number.
    """
    c = _col(c)
    fast = c.try_cast("bigint")
    plain = (
        fast.isNotNull()
        & (_is_digit(_first_char(c)) | _first_char(c).isin("+", "-"))
        & _is_digit(_last_char(c))
    )
    exact = c.try_cast("decimal(38,18)")
    whole = (exact == F.floor(exact)) & (exact.cast("double") == c.try_cast("double"))
    return (
        F.when(plain, fast)
        .when(c.rlike(NUMBER_PATTERN) & whole, exact.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )
