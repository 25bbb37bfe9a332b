"""Column expressions shared by every job (all JVM-side built-ins)."""

from blotter.functions.parsing import (
    REPORT_TIME_PATTERN,
    ARREST_DATE_PATTERN,
    parse_report_time,
    parse_arrest_date,
    whole_int,
    whole_long,
    whole_double,
    strict_bool,
    upper_text,
)
from blotter.functions.calendar import (
    WEEKDAY_NAMES,
    with_calendar_features,
    day_of_week,
    is_weekend,
    week_end_sunday,
)

__all__ = [
    "REPORT_TIME_PATTERN", "ARREST_DATE_PATTERN", "parse_report_time", "parse_arrest_date",
    "whole_int", "whole_long", "whole_double", "strict_bool", "upper_text",
    "WEEKDAY_NAMES", "with_calendar_features", "day_of_week", "is_weekend", "week_end_sunday",
]
