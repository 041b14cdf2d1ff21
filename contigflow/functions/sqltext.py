"""The token, number and lineage rules as SQL text, for reference queries.

Each operator module states what some of its queries return as plain SQL over
the raw tables (registered as views under their table names). That SQL is an
independent statement of the rules, used by the tests to check the DataFrame
plans; these helpers keep the shared rules in one place.
"""

from __future__ import annotations

from contigflow.functions.numeric import NUMBER_PATTERN
from contigflow.functions.tokens import MISSING_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_NUMBER = NUMBER_PATTERN.strip("^$")


def nt(x: str) -> str:
    """The value, or NULL when it is a missing-value token."""
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def big(x: str) -> str:
    """Whole number that fits 64 bits, else NULL."""
    d = f"TRY_CAST({x} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS BIGINT) END)"
    )


def dbl(x: str) -> str:
    """Number or infinity, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), '[+-]?inf(inity)?') THEN "
        f"(CASE WHEN starts_with({x}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)"
    )


def rank(lineage: str, prefix: str) -> str:
    """Name of the last '<prefix>__' token of a lineage, else NULL."""
    return (
        f"substr(list_filter(string_split({nt(lineage)}, ';'), "
        f"lambda t: starts_with(t, '{prefix}__'))[-1], {len(prefix) + 3})"
    )


def ranks(lineage: str) -> str:
    """The seven rank columns of a lineage, as a select list."""
    from contigflow.functions.taxonomy import RANKS

    return ", ".join(f'{rank(lineage, p)} AS "{name}"' for p, name in RANKS)
