"""Calendar parts of a date, Monday-based."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday labels, Monday (0) first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def day_of_week(c) -> Column:
    """0 for Monday up to 6 for Sunday (``weekday``, not ``dayofweek``)."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)


def is_weekend(c) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(day_of_week(c) >= 5, 1).otherwise(0)


def week_end_sunday(c) -> Column:
    """The Sunday closing the Monday-to-Sunday week of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_add(d, F.lit(6) - F.weekday(d))


def with_calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``day, month, year, day_of_week, is_weekend`` (all int)."""
    d = F.col(date_col)
    return df.withColumns({
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "day_of_week": day_of_week(d),
        "is_weekend": is_weekend(d),
    })
