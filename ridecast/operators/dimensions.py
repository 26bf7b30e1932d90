"""Dimension lookups: the day calendar and the zone-to-cluster table.

Both dimensions are small by nature (one row per calendar day, one per zone). Spark broadcasts them by
itself while their files are small, and joins them by shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.calendar import date_odd, day_of_week, daypart, hour_odd, parse_date
from ridecast.sources.tables import DATE, END, HOUR, START


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Typed calendar: create_date as a date, holiday unchanged and day_of_week (Monday 0)."""
    return holidays.select(
        parse_date("create_date").alias(DATE),
        F.col("holiday").cast("int").alias("holiday"),
    ).withColumn("day_of_week", day_of_week(DATE))


def join_holiday(df: DataFrame, calendar: DataFrame, date_col: str = DATE) -> DataFrame:
    """Adds ``holiday`` of the row's date from a typed calendar; a missing date gives null.
    A date listed twice has its lowest value, so no row is repeated."""
    cal = calendar.groupBy(F.col(DATE).alias("_cal_date")).agg(F.min("holiday").alias("holiday"))
    return df.join(cal, df[date_col] == cal["_cal_date"], "left").drop("_cal_date")


def join_clusters(
    df: DataFrame,
    zone_groups: DataFrame,
    start_col: str = START,
    end_col: str = END,
    names: tuple[str, str] = ("start_cluster", "end_cluster"),
) -> DataFrame:
    """Adds the cluster of the origin and of the destination zone (exact text; null if absent)."""
    groups = zone_groups.select("location", "cluster")
    s = groups.select(F.col("location").alias("_zs"), F.col("cluster").alias(names[0]))
    e = groups.select(F.col("location").alias("_ze"), F.col("cluster").alias(names[1]))
    return (
        df.join(s, df[start_col] == s["_zs"], "left")
        .join(e, F.col(end_col) == e["_ze"], "left")
        .drop("_zs", "_ze")
    )


def calendar_attributes(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds day_of_week, holiday, hour_cls, date_odd and hour_odd of each row's date and hour."""
    return join_holiday(df, calendar).withColumns(
        {
            "day_of_week": day_of_week(DATE),
            "hour_cls": daypart(HOUR),
            "date_odd": date_odd(DATE),
            "hour_odd": hour_odd(HOUR),
        }
    )
