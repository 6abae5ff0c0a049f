"""Strict text-to-type parsers for the booking feed, as Spark column expressions.

Each parser returns a :class:`Parsed` pair: the typed value (NULL when the text is
NULL, empty or malformed) and a boolean column that is true only for malformed
text. The rules are those of the typed booking table:

* dates are ``year-month-day`` digits with 1-2 digit month and day naming a real
  date (``2026-3-5`` is accepted, ``2026-02-30`` and ``01/03/2026`` fail);
* times are ``hour:minute:second`` with 1-2 digits each, hour 0-23, written back
  as ``HH:mm:ss`` (``24:00:00`` fails);
* numbers are plain or exponent decimals with an optional sign and surrounding
  spaces, at most 12 integer digits, rounded half-up to 6 places; ``NaN``,
  ``null``, ``N/A`` and a lone space fail;
* limited text may exceed its limit only by trailing spaces, which are cut.

Every parser is one Spark SQL expression over a column name, so a whole
projection is sent to the JVM as a few strings rather than thousands of
expression-builder calls, and everything stays inside Spark's code-generated
expressions; no Python runs per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import DECIMAL, FEED_LAYOUT, FeedColumn

# Used in raw SQL strings. ``\z`` is the very end; ``$`` would also match before a final line break.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Hour 0-23, minute and second 0-59, each written with one or two digits.
TIME_SHAPE = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])\z"
NUMBER_SHAPE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


class Parsed(NamedTuple):
    value: Column
    failed: Column
    reason: str


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def blank_sql(name: str) -> str:
    """NULL or the empty string: both parse to NULL without failing."""
    c = quote(name)
    return f"({c} IS NULL OR {c} = '')"


def date_sql(name: str) -> str:
    """Text of the date shape cast to a date; the cast rejects dates that do not exist."""
    c = quote(name)
    return f"CASE WHEN {c} RLIKE r'{DATE_SHAPE}' THEN try_cast({c} AS DATE) END"


def time_sql(name: str) -> str:
    """Text of the time shape (ranges included) with each part padded to two digits."""
    c = quote(name)
    return f"CASE WHEN {c} RLIKE r'{TIME_SHAPE}' THEN regexp_replace({c}, '(^|:)([0-9])(?=:|$)', '$10$2') END"


def decimal_sql(name: str, dtype=DECIMAL) -> str:
    t = f"trim({quote(name)})"
    return f"CASE WHEN {t} RLIKE r'{NUMBER_SHAPE}' THEN try_cast({t} AS {dtype.simpleString()}) END"


def limit_sql(name: str, max_length: int | None) -> str:
    c = quote(name)
    if max_length is None:
        return c
    return f"CASE WHEN length({c}) > {max_length} THEN substring({c}, 1, {max_length}) ELSE {c} END"


def too_long_sql(name: str, max_length: int | None) -> str:
    if max_length is None:
        return "false"
    return f"coalesce(length(rtrim({quote(name)})) > {max_length}, false)"


def value_sql(col: FeedColumn, source: str | None = None) -> str:
    """The typed value of one feed column (``source`` names the text column, default the column)."""
    src = col.name if source is None else source
    if col.typed_type == "DATE":
        return date_sql(src)
    if col.typed_type == "TIME":
        return time_sql(src)
    if col.typed_type == "DECIMAL":
        return decimal_sql(src)
    return limit_sql(src, col.max_length)


def failed_sql(col: FeedColumn, source: str | None = None, parsed: str | None = None) -> str:
    """True only for malformed text: a parsed column whose non-blank text gives NULL, or
    limited text longer than its limit once trailing spaces are cut. ``parsed`` may name
    a column that already holds the parsed value, so the text is not parsed twice."""
    src = col.name if source is None else source
    if col.typed_type == "VARCHAR":
        return too_long_sql(src, col.max_length)
    value = quote(parsed) if parsed is not None else f"({value_sql(col, src)})"
    return f"(NOT {blank_sql(src)} AND {value} IS NULL)"


def reason(col: FeedColumn) -> str:
    return {"DATE": "invalid date", "TIME": "invalid time", "DECIMAL": "invalid number"}.get(col.typed_type, "too long")


def _parsed(value: str, failed: str, why: str) -> Parsed:
    return Parsed(F.expr(value), F.expr(failed), why)


def is_blank(name: str) -> Column:
    return F.expr(blank_sql(name))


def parse_date(name: str) -> Parsed:
    return _parsed(date_sql(name), f"(NOT {blank_sql(name)} AND ({date_sql(name)}) IS NULL)", "invalid date")


def parse_time(name: str) -> Parsed:
    return _parsed(time_sql(name), f"(NOT {blank_sql(name)} AND ({time_sql(name)}) IS NULL)", "invalid time")


def parse_decimal(name: str, dtype=DECIMAL) -> Parsed:
    v = decimal_sql(name, dtype)
    return _parsed(v, f"(NOT {blank_sql(name)} AND ({v}) IS NULL)", "invalid number")


def limit_text(name: str, max_length: int | None) -> Parsed:
    return _parsed(limit_sql(name, max_length), too_long_sql(name, max_length), "too long")


def parse_column(col: FeedColumn, source: str | None = None) -> Parsed:
    """Parse one feed column by its declared type (``source`` names the text column)."""
    return _parsed(value_sql(col, source), failed_sql(col, source), reason(col))


def lenient_value(col: FeedColumn, source: str | None = None) -> Column:
    """Parsed value with malformed text read as NULL and text copied unchanged.

    The star schema reads staging this way: it never aborts on a bad value.
    """
    src = col.name if source is None else source
    if col.typed_type == "VARCHAR":
        return F.col(src)
    return F.expr(value_sql(col, src))


def failure_items_sql(layout=FEED_LAYOUT, source=None, parsed=None) -> str:
    """SQL array of ``struct(column, reason)`` for every value of the row that fails.

    ``source`` and ``parsed`` map a column name to the column holding its text and
    its parsed value (defaults: the column itself, parsed inline).
    """
    items = []
    for c in layout:
        if c.typed_type == "VARCHAR" and c.max_length is None:
            continue
        src = source(c.name) if source else None
        val = parsed(c.name) if parsed else None
        items.append(f"CASE WHEN {failed_sql(c, src, val)} THEN named_struct('column', '{c.name}', "
                     f"'reason', '{reason(c)}') END")
    return f"filter(array({', '.join(items)}), x -> x IS NOT NULL)"


def typed_columns(layout=FEED_LAYOUT) -> list[Column]:
    return [F.expr(value_sql(c)).alias(c.name) for c in layout]


def failure_list(layout=FEED_LAYOUT) -> Column:
    return F.expr(failure_items_sql(layout))


def any_failure(layout=FEED_LAYOUT) -> Column:
    return F.expr(" OR ".join(failed_sql(c) for c in layout))
