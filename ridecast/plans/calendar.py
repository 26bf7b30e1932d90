"""Calendar and zone-cluster lookups of forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import dimensions as dim
from ridecast.sources import tables


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.holiday_calendar(tables.holidays(spark, data_dir))


def cell_calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = holiday_calendar(spark, data_dir)
    attrs = dim.calendar_attributes(tables.requests(spark, data_dir), cal)
    return attrs.select("test_id", "day_of_week", "holiday", "hour_cls", "date_odd", "hour_odd")


def request_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    req = dim.join_clusters(tables.requests(spark, data_dir), tables.zone_groups(spark, data_dir))
    return req.select("test_id", "start_cluster", "end_cluster")


_CALENDAR = """
  SELECT coalesce(try_strptime(create_date, '%Y-%m-%d'), try_strptime(create_date, '%Y/%-m/%-d'))::DATE AS create_date,
         holiday
  FROM holidays
"""

HOLIDAY_CALENDAR_SQL = (
    "SELECT create_date, holiday, CAST(isodow(create_date) - 1 AS INTEGER) AS day_of_week FROM (" + _CALENDAR + ")"
)

CELL_CALENDAR_ATTRIBUTES_SQL = """
SELECT r.test_id,
       CAST(isodow(r.create_date) - 1 AS INTEGER) AS day_of_week,
       c.holiday,
       CAST(CASE WHEN r.create_hour IN (22, 23, 0) THEN 0 WHEN r.create_hour BETWEEN 1 AND 6 THEN 1
            WHEN r.create_hour BETWEEN 7 AND 9 THEN 2 WHEN r.create_hour BETWEEN 10 AND 12 THEN 3
            WHEN r.create_hour BETWEEN 13 AND 15 THEN 4 WHEN r.create_hour BETWEEN 16 AND 18 THEN 5
            WHEN r.create_hour BETWEEN 19 AND 21 THEN 6 END AS INTEGER) AS hour_cls,
       CAST(day(r.create_date) % 2 AS INTEGER) AS date_odd,
       CAST(r.create_hour % 2 AS INTEGER) AS hour_odd
FROM requests r LEFT JOIN (""" + _CALENDAR + """) c ON r.create_date = c.create_date
"""

REQUEST_CLUSTERS_SQL = """
SELECT r.test_id, s.cluster AS start_cluster, e.cluster AS end_cluster
FROM requests r LEFT JOIN zone_groups s ON r.start_geo_id = s.location
                LEFT JOIN zone_groups e ON r.end_geo_id = e.location
"""
