"""Column expressions shared by every stage: tokens, numbers and lineages."""

from contigflow.functions.numeric import to_bigint, to_double
from contigflow.functions.taxonomy import RANK_COLUMNS, RANKS, lineage_ranks, split_taxonomy
from contigflow.functions.tokens import MISSING_TOKENS, is_missing, normalize_nulls, null_if_token

__all__ = [
    "MISSING_TOKENS",
    "RANKS",
    "RANK_COLUMNS",
    "is_missing",
    "lineage_ranks",
    "normalize_nulls",
    "null_if_token",
    "split_taxonomy",
    "to_bigint",
    "to_double",
]
