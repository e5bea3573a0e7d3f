"""Lenient, per-value parsing of numbers and instants held as text.

Spark's own casts are either too strict (ANSI ``cast`` raises on the first bad value) or
too lenient (``try_cast`` to double accepts ``NaN``, ``Infinity`` and suffixes such as
``1d``). These helpers accept only plainly written numbers and fixed-format instants and
give NULL for anything else, value by value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plainly written decimal number: optional sign, digits with an optional decimal point,
# optional exponent. No NaN, no infinities, no type suffixes, no thousands separators.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_FIRST_INSTANT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number_or_null(c: Column | str, decimal_mark: str = ".") -> Column:
    """Text to double after trimming spaces; anything that is not a number, or too large for a double, gives NULL."""
    text = F.trim(_col(c))
    if decimal_mark != ".":
        # A '.' in a decimal-comma file is not a decimal point, so text holding one is rejected.
        text = F.when(~text.contains("."), F.replace(text, F.lit(decimal_mark), F.lit(".")))
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_iso_instant(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; other text and impossible dates give NULL.

    The value never passes through the session time zone, so wall-clock instants that do
    not exist in a daylight-saving zone are kept as written.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_first_instant(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text to TIMESTAMP_NTZ; other text gives NULL."""
    text = _col(c)
    iso = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
        F.substring(text, 1, 2), F.lit(" "), F.substring(text, 12, 8),
    )
    return F.when(text.rlike(DAY_FIRST_INSTANT_PATTERN), iso.try_cast("timestamp_ntz"))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a TIMESTAMP_NTZ, taken from its text so no time zone is involved."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def day_start_ntz(day) -> Column:
    """Midnight of a date, as a TIMESTAMP_NTZ literal (for range filters that reach the scan)."""
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ wall-clock values), computed from
    calendar days and clock fields so no session time zone (and no daylight-saving shift) is
    involved."""
    a, b = _col(start), _col(end)

    def clock(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return F.datediff(F.to_date(b), F.to_date(a)).cast("bigint") * 86400 + clock(b) - clock(a)
