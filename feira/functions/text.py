"""Text standardization: white space, title case, states and product categories.

Arguments are column names or SQL expression text; results are Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import sqltext as q

# Canonical product categories, in the order the catalog lists them.
CANONICAL_CATEGORIES = (
    "electronics",
    "home_appliances",
    "furniture",
    "sports_leisure",
    "toys",
    "beauty_health",
    "fashion_clothing",
    "books",
    "auto_parts",
    "garden_tools",
    "pet_supplies",
    "computers_accessories",
    "watches_gifts",
    "baby",
    "stationery",
)


def strip_ws(c: str) -> Column:
    """Remove surrounding white space of any kind (tabs, no-break spaces included)."""
    return F.expr(q.strip(c))


def title_case(c: str) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case the rest.

    The text is cut before every letter that follows a non-letter, so each
    piece starts with a letter and ``initcap`` capitalizes only that letter:
    ``mogi-mirim`` becomes ``Mogi-Mirim`` and ``D'OESTE`` becomes ``D'Oeste``.
    """
    return F.expr(q.title(c))


def standardize_city(c: str) -> Column:
    """City name: strip white space, then title case; null stays null."""
    return F.expr(q.title(q.strip(c)))


def standardize_state(c: str) -> Column:
    """State code: strip white space, then upper case; null stays null."""
    return F.expr(q.state(c))


def normalize_category(c: str) -> Column:
    """Snake-case spelling of a category as typed by a seller.

    Missing becomes ``unknown``; otherwise strip, lower-case, turn each run of
    white space into ``_`` and delete everything but ``a-z`` and ``_`` (accents,
    digits and punctuation are deleted, not transliterated).  Blank text gives ''.
    """
    return F.expr(q.normalize_category(c))


def canonicalize_category(c: str, vocabulary: tuple[str, ...] = CANONICAL_CATEGORIES) -> Column:
    """Map a normalized category to the vocabulary entry equal to it ignoring '_'.

    Values with no match pass through unchanged.  The vocabulary is a literal
    map inside the expression, so no join or shuffle is involved.
    """
    return F.expr(q.canonicalize_category(c, vocabulary))


def clean_category(c: str, vocabulary: tuple[str, ...] = CANONICAL_CATEGORIES) -> Column:
    """Normalize, then canonicalize a raw category."""
    return F.expr(q.canonicalize_category(f"({q.normalize_category(c)})", vocabulary))
