"""Column expressions written as Spark SQL text.

Every function here returns SQL text for an expression over its argument,
which is itself SQL text (usually a column name).  ``feira.functions``
wraps the text with ``F.expr``: the whole expression then reaches the JVM in
one call and is analyzed there, instead of being assembled node by node from
Python, which matters for the long parsing expressions.
"""

from __future__ import annotations

# Every character Python's str.isspace() accepts: Unicode white space plus the
# ASCII file, group, record and unit separators.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
# A plain decimal number: optional sign, digits with an optional fraction and
# an optional exponent.  'inf', 'NaN' and grouped forms such as '1,2' fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Time layouts accepted by the order time parser; no text matches two of them.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
DAY_FIRST_MINUTES = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def lit(text: str) -> str:
    """A raw SQL string literal (backslashes kept as they are)."""
    assert "'" not in text
    return f"r'{text}'"


# The same white space as characters, for trim(): tab, line feed, vertical tab,
# form feed, carriage return, the file/group/record/unit separators, space,
# next line, no-break space, ogham space mark, the spaces U+2000 to U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(x: str) -> str:
    return f"trim(BOTH '{WS_CHARS}' FROM {x})"


def title(x: str) -> str:
    return f"array_join(transform(split({x}, {lit(r'(?<=\P{L})(?=\p{L})')}), p -> initcap(p)), '')"


def state(x: str) -> str:
    return f"upper({strip(x)})"


def normalize_category(x: str) -> str:
    snake = f"regexp_replace(lower({strip(x)}), {lit(f'(?U){WS_CLASS}+')}, '_')"
    return f"CASE WHEN {x} IS NULL THEN 'unknown' ELSE regexp_replace({snake}, '[^a-z_]', '') END"


def canonicalize_category(x: str, vocabulary: tuple[str, ...]) -> str:
    pairs = ", ".join(f"'{name.replace('_', '')}', '{name}'" for name in vocabulary)
    return f"coalesce(try_element_at(map({pairs}), replace({x}, '_', '')), {x})"


def number(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN {s} RLIKE {lit(PLAIN_NUMBER)} THEN try_cast({s} AS DOUBLE) END"


def whole_number(x: str) -> str:
    s = strip(x)
    d = f"(CASE WHEN {s} RLIKE {lit(PLAIN_NUMBER)} THEN try_cast({s} AS DECIMAL(38,10)) END)"
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END"


def price(x: str, dtype: str = "DECIMAL(18,2)") -> str:
    p1 = strip(f"replace({strip(x)}, 'R$', '')")
    p2 = f"(CASE WHEN {p1} LIKE '%,%' THEN translate(replace({p1}, '.', ''), ',', '.') ELSE {p1} END)"
    return f"CASE WHEN {p2} RLIKE {lit(PLAIN_NUMBER)} THEN try_cast({p2} AS {dtype}) END"


def time_fields(trimmed: str) -> str:
    """Day, month, year (and hour, minute) of a day-first text, else null; ISO text is not split."""
    return f"CASE WHEN {trimmed} RLIKE {lit(r'^[0-9]{1,2}/')} THEN split({trimmed}, '[/: ]') END"


def time_from_fields(trimmed: str, fields: str) -> str:
    def n(i: int) -> str:
        return f"try_cast(try_element_at({fields}, {i}) AS INT)"

    day_first = f"try_make_timestamp_ntz({n(3)}, {n(2)}, {n(1)}, {n(4)}, {n(5)}, 0)"
    month_first_date = f"try_make_timestamp_ntz({n(3)}, {n(1)}, {n(2)}, 0, 0, 0)"
    day_first_date = f"try_make_timestamp_ntz({n(3)}, {n(2)}, {n(1)}, 0, 0, 0)"
    return (
        f"CASE WHEN {trimmed} RLIKE {lit(ISO_TIME)} THEN try_cast({trimmed} AS TIMESTAMP_NTZ) "
        f"WHEN {trimmed} RLIKE {lit(DAY_FIRST_MINUTES)} THEN {day_first} "
        f"WHEN {trimmed} RLIKE {lit(SLASH_DATE)} THEN coalesce({month_first_date}, {day_first_date}) END"
    )


def timestamp(x: str) -> str:
    s = strip(x)
    return time_from_fields(s, time_fields(s))


def half_up(x: str, places: int) -> str:
    return f"CAST(round({x}, {places}) AS DECIMAL(38,{places}))"


def ratio(num: str, den: str, places: int) -> str:
    d = f"CAST({den} AS DECIMAL(24,4))"
    return half_up(f"(CASE WHEN {d} != 0 THEN CAST({num} AS DECIMAL(24,4)) / {d} END)", places)


def pct(num: str, den: str, places: int) -> str:
    d = f"CAST({den} AS DECIMAL(24,4))"
    n = f"CAST(CAST({num} AS DECIMAL(24,4)) * 100 AS DECIMAL(28,4))"
    return half_up(f"(CASE WHEN {d} != 0 THEN {n} / {d} END)", places)
