"""Whole-column parsers for the dirty text of raw extracts.

Each parser is a single Spark expression: values that cannot be read become
null instead of failing the job, so one bad row never stops a load.
Arguments are column names or SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import sqltext as q

PLAIN_NUMBER = q.PLAIN_NUMBER


def parse_number(c: str) -> Column:
    """The double that trimmed text denotes as a plain decimal number, else null."""
    return F.expr(q.number(c))


def to_nullable_int(c: str) -> Column:
    """The integer that trimmed text denotes as a decimal number ('01310', '1310.0' -> 1310).

    Text that is not a plain number, or whose value is not whole, gives null.
    """
    return F.expr(q.whole_number(c))


def parse_price(c: str, dtype: str = "decimal(18,2)") -> Column:
    """Read a price written in plain, comma-decimal or Brazilian notation.

    Trim, delete 'R$', trim again; if a comma remains, every '.' is a grouping
    mark and is deleted and every ',' becomes the decimal point.  The result
    is rounded half away from zero to the scale of ``dtype``.  Unreadable,
    infinite or null text gives null.
    """
    return F.expr(q.price(c, dtype))


def timestamp_fields(trimmed: str) -> Column:
    """The fields of a trimmed day-first time text as an array (null for other layouts)."""
    return F.expr(q.time_fields(trimmed))


def timestamp_from_fields(trimmed: str, fields: str) -> Column:
    """Build the timestamp from a trimmed time text and its fields (see ``parse_mixed_timestamp``)."""
    return F.expr(q.time_from_fields(trimmed, fields))


def parse_mixed_timestamp(c: str) -> Column:
    """Parse a time written in one of the extracts' layouts into ``timestamp_ntz``.

    After trimming, the accepted layouts are ``yyyy-MM-dd HH:mm:ss``; day-first
    ``d/M/yyyy H:m`` with one- or two-digit fields; an ISO date or date-time
    with 'T' or a space; and a slash date without time, read month first when
    that is a valid date and day first otherwise.  Anything else (empty, zero
    or impossible dates, words) gives null.

    ISO text is read by Spark's own cast to ``timestamp_ntz``; day-first text
    is split into fields that go straight into ``try_make_timestamp_ntz``.
    No time zone is involved, and impossible dates give null.  For whole tables prefer the staged
    ``feira.operators.cleaning.parse_order_times``.
    """
    return F.expr(q.timestamp(c))
