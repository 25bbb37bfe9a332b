"""Strict, lenient-on-failure parsing of export text.

Exports hold every value as text.  A value is parsed only when the *whole*
text has the expected shape; anything else becomes NULL instead of failing the
job (Spark 4 runs with ANSI mode on, where a plain cast would throw).

All expressions are built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident time in the city A export: two-digit month/day, four-digit year,
# 12-hour clock (01-12) with AM or PM.  Java-style pattern and the equivalent
# full-text regular expression.
REPORT_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"
REPORT_TIME_REGEX = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)

# Arrest date in the city B export: two-digit month and day, four-digit year.
ARREST_DATE_PATTERN = "MM/dd/yyyy"
ARREST_DATE_REGEX = r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4}\z"

# A whole integer, optionally signed; a whole decimal number.
INT_REGEX = r"^[+-]?[0-9]+\z"
DOUBLE_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(c) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss a`` text into a zone-less timestamp.

    ``12:30:00 AM`` is 00:30.  Text of any other shape, or an impossible day
    such as 02/30, gives NULL.  Built from the text's parts with
    ``try_make_timestamp_ntz`` so the session time zone never matters.
    """
    s = _col(c)
    hour12 = F.substring(s, 12, 2).cast("int")
    hour24 = (hour12 % F.lit(12)) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 7, 4).cast("int"),
        F.substring(s, 1, 2).cast("int"),
        F.substring(s, 4, 2).cast("int"),
        hour24,
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(s.rlike(REPORT_TIME_REGEX), parsed)


def parse_arrest_date(c) -> Column:
    """Parse ``MM/dd/yyyy`` text into a date; unpadded, ISO or impossible -> NULL."""
    s = _col(c)
    return F.when(s.rlike(ARREST_DATE_REGEX), F.try_to_date(s, ARREST_DATE_PATTERN))


def whole_int(c) -> Column:
    """Text to int when the whole text is an integer ('0118' -> 118), else NULL."""
    s = _col(c)
    return F.when(s.rlike(INT_REGEX), s.try_cast("int"))


def whole_long(c) -> Column:
    """Text to bigint when the whole text is an integer, else NULL."""
    s = _col(c)
    return F.when(s.rlike(INT_REGEX), s.try_cast("bigint"))


def whole_double(c) -> Column:
    """Text to double when the whole text is a decimal number, else NULL."""
    s = _col(c)
    return F.when(s.rlike(DOUBLE_REGEX), s.try_cast("double"))


def strict_bool(c) -> Column:
    """Exactly 'true' -> true, exactly 'false' -> false, anything else NULL."""
    s = _col(c)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def upper_text(c) -> Column:
    """Upper-case with full Unicode case mapping; no trimming."""
    return F.upper(_col(c))
