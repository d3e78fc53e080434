"""Column -> Column building blocks; all built from Spark's own expressions."""

from feira.functions.text import (
    CANONICAL_CATEGORIES,
    canonicalize_category,
    clean_category,
    normalize_category,
    standardize_city,
    standardize_state,
    strip_ws,
    title_case,
)
from feira.functions.parse import (
    parse_mixed_timestamp,
    parse_number,
    parse_price,
    to_nullable_int,
)
from feira.functions.numbers import half_up, money, pct, ratio

__all__ = [
    "CANONICAL_CATEGORIES",
    "canonicalize_category",
    "clean_category",
    "normalize_category",
    "standardize_city",
    "standardize_state",
    "strip_ws",
    "title_case",
    "parse_mixed_timestamp",
    "parse_number",
    "parse_price",
    "to_nullable_int",
    "half_up",
    "money",
    "pct",
    "ratio",
]
