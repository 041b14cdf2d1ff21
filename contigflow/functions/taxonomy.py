"""Splitting a GTDB lineage string into seven rank columns, as column expressions.

Rules: split on ';'; a token without '__' is skipped; the text before the first
'__' is the prefix and the rest is the name (so 'g__a__b' gives 'a__b' and a
bare 's__' gives ''); the prefixes d, p, c, o, f, g and s fill the seven ranks;
matching is exact; the last token of a prefix wins; absent ranks are NULL and a
NULL or empty lineage gives seven NULLs.

Each rank is a higher-order `filter` over the split tokens, so the whole split
runs in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contigflow.functions.tokens import null_if_token

# Rank prefix and output column, from Domain down to Species.
RANKS: tuple[tuple[str, str], ...] = (
    ("d", "Domain"),
    ("p", "Phylum"),
    ("c", "Class"),
    ("o", "Order"),
    ("f", "Family"),
    ("g", "Genus"),
    ("s", "Species"),
)
RANK_COLUMNS: tuple[str, ...] = tuple(name for _, name in RANKS)


def rank_value(tokens: Column, prefix: str) -> Column:
    """Name of the last token with this prefix, or NULL if there is none.

    A token starts with 'p__' exactly when its text before the first '__' is 'p',
    because a one-letter prefix cannot contain '__'.
    """
    marker = prefix + "__"
    matches = F.filter(tokens, lambda t: t.startswith(marker))
    return F.substring(F.try_element_at(matches, F.lit(-1)), len(marker) + 1, 1 << 30)


def lineage_ranks(lineage: Column | str) -> dict[str, Column]:
    """The seven rank columns of a lineage column, keyed by rank name."""
    lineage = F.col(lineage) if isinstance(lineage, str) else lineage
    tokens = F.split(null_if_token(lineage), ";", -1)
    return {name: rank_value(tokens, prefix) for prefix, name in RANKS}


def split_taxonomy(df: DataFrame, lineage: str = "classification", drop: bool = True) -> DataFrame:
    """Add Domain to Species from a lineage column, optionally dropping the lineage."""
    out = df.withColumns(lineage_ranks(lineage))
    return out.drop(lineage) if drop else out
