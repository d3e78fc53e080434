"""Exact decimal arithmetic with half-away-from-zero rounding.

Money is summed as DECIMAL so totals do not depend on the order in which a
distributed sum adds rows.  Ratios are computed in DECIMAL with a wide scale
(at least ten fractional digits) and rounded once with Spark's ``round``,
which rounds half away from zero.  Arguments are column names or SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import sqltext as q

MONEY = "decimal(38,2)"
PCT = "decimal(38,1)"


def half_up(c: str, places: int) -> Column:
    """Round half away from zero and cast to ``decimal(38, places)``."""
    return F.expr(q.half_up(c, places))


def money(c: str) -> Column:
    """Round to cents as ``decimal(38,2)``."""
    return F.expr(q.half_up(c, 2))


def ratio(num: str, den: str, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    return F.expr(q.ratio(num, den, places))


def pct(num: str, den: str, places: int = 1) -> Column:
    """``100 * num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    return F.expr(q.pct(num, den, places))
