"""Parsing of dirty text columns into dates, times of day and numbers.

All parsers return NULL for text they cannot read, never raise, and stay
JVM-side (regular expressions and ``try_`` casts), so they run inside
whole-stage code generation and behave the same with ANSI mode on or off and
in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, as $ also matches before a final line break.
# Time of day as hour:minute:second with one- or two-digit fields, e.g. 8:5:3.
TIME_PATTERN = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# Calendar date as a four-digit year and one- or two-digit month and day.
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An integer numeral with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+\z"

# Full English weekday names, Monday first: labels and order of the weekday axis.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_parts(text: Column | str) -> tuple[Column, Column, Column]:
    """Hour, minute and second of an ``H:M:S`` text; all NULL unless it is a valid time.

    Hours run 0-23 and minutes and seconds 0-59, so ``24:00:00``, ``25:61:00``,
    ``12:00``, ``7 PM`` and the leap second ``23:59:60`` are NULL. One anchored
    pattern check validates the shape; the fields are then cut with plain
    string functions, which are much cheaper than further pattern matches.
    """
    t = _col(text)
    shaped = t.rlike(TIME_PATTERN)
    h = F.substring_index(t, ":", 1).try_cast("int")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(t, ":", -1).try_cast("int")
    valid = shaped & (h <= 23) & (m <= 59) & (s <= 59)
    return (
        F.when(valid, h),
        F.when(valid, m),
        F.when(valid, s),
    )


def hour_of_day(text: Column | str) -> Column:
    """Hour 0-23 of an ``H:M:S`` text, NULL when the text is not a valid time."""
    return parse_time_parts(text)[0]


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a month (1-12) of a year, by integer arithmetic."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31) - ((month - F.lit(1)) % 7) % 2)
    )


def parse_date(text: Column | str) -> Column:
    """Date of a ``Y-M-D`` text with unpadded month and day allowed; NULL unless a real date.

    The shape is checked with one anchored pattern; the fields are cut with
    string functions and the day is checked against the month's length, so
    ``2024-02-30`` and ``2023-02-29`` are NULL.
    """
    t = _col(text)
    y = F.substring_index(t, "-", 1).try_cast("int")
    m = F.substring_index(F.substring_index(t, "-", 2), "-", -1).try_cast("int")
    d = F.substring_index(t, "-", -1).try_cast("int")
    valid = t.rlike(DATE_PATTERN) & m.between(1, 12) & d.between(1, 31) & (d <= days_in_month(y, m))
    return F.when(valid, F.make_date(y, m, d))


def day_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``, looked up by weekday number (no formatter per row)."""
    return weekday_name(day_order(date))


def weekday_name(order: Column | str) -> Column:
    """Weekday name of a weekday number, Monday = 1 to Sunday = 7; NULL otherwise."""
    o = _col(order)
    return F.when(o.between(1, 7), F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), o))


def day_order(date: Column | str) -> Column:
    """Weekday number, Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(date)) + F.lit(1)).cast("int")


def to_number(text: Column | str, trim: bool = False) -> Column:
    """Text to double when it is a decimal number, else NULL.

    Spark's own cast also accepts ``NaN``, ``Infinity`` and suffixes such as
    ``12d``; the pattern guard rejects them. With ``trim``, surrounding spaces
    are removed first.
    """
    t = _col(text)
    if trim:
        t = F.trim(t)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
