"""Column expressions used across the operators. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from ridecast.functions.calendar import date_odd, day_of_week, daypart, hour_odd, parse_date
from ridecast.functions.numeric import cast_int, ceil9, clamp_ceil, fill_missing, smoothed_ratio

__all__ = [
    "cast_int",
    "ceil9",
    "clamp_ceil",
    "date_odd",
    "day_of_week",
    "daypart",
    "fill_missing",
    "hour_odd",
    "parse_date",
    "smoothed_ratio",
]
