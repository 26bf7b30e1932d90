"""Calendar expressions: date parsing, weekday, daypart and parity flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text formats of calendar dates: ISO with zero padding, and slashes without it.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/M/d")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to date, trying each format in turn; text fitting no format raises an error."""
    col = _col(c)
    parsed = F.coalesce(*[F.try_to_date(col, f) for f in formats])
    return F.when(col.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable calendar date: "), col)).cast("date")
    )


def day_of_week(c: str | Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(_col(c)).cast("int")


def daypart(c: str | Column) -> Column:
    """Part of the day of an hour: 22, 23, 0 -> 0; 1-6 -> 1; 7-9 -> 2; 10-12 -> 3; 13-15 -> 4;
    16-18 -> 5; 19-21 -> 6. Any other hour raises an error."""
    h = _col(c)
    return (
        F.when(h.isin(22, 23, 0), 0)
        .when(h.between(1, 6), 1)
        .when(h.between(7, 9), 2)
        .when(h.between(10, 12), 3)
        .when(h.between(13, 15), 4)
        .when(h.between(16, 18), 5)
        .when(h.between(19, 21), 6)
        .otherwise(F.raise_error(F.concat(F.lit("hour outside 0..23: "), h.cast("string"))).cast("int"))
        .cast("int")
    )


def date_odd(c: str | Column) -> Column:
    """Day of month modulo 2."""
    return (F.dayofmonth(_col(c)) % 2).cast("int")


def hour_odd(c: str | Column) -> Column:
    """Hour modulo 2."""
    return (_col(c) % 2).cast("int")


def is_weekend(c: str | Column) -> Column:
    """1 for a Saturday or Sunday date, else 0."""
    return F.when(F.weekday(_col(c)) >= 5, 1).otherwise(0).cast("int")
