"""Tables to train forecasts on, whose features a forecast could have known in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.operators import cells as C
from ridecast.operators import dimensions as dim
from ridecast.operators import features as FT
from ridecast.operators import running as R
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written
from ridecast.sources.tables import CELL_KEYS, DATE, END, HOUR, START


def leak_free_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with its demand, calendar values and features of earlier dates only."""
    calendar = dim.holiday_calendar(tables.holidays(spark, data_dir))
    cells = FT.with_attributes(C.demand_cube(tables.trips(spark, data_dir)), calendar, tables.zone_groups(spark, data_dir))
    cells = written(spark, cells, new_work_dir(spark, "leak_free_training_table"))
    return R.leak_free_features(cells).select(*CELL_KEYS, FT.Y, FT.HOL, FT.DOW, FT.HC, *R.FEATURES)


def recent_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that has orders or is requested, with its demand of one to four weeks before and the weekly
    totals of its route and zones a week before. A value is null if it needs dates outside the trips'."""
    orders = C.demand_counts(tables.trips(spark, data_dir))
    asked = C.keyed_rows(tables.requests(spark, data_dir)).select(*CELL_KEYS, F.lit(None).cast("long").alias(FT.Y), F.lit(True).alias("_asked"))
    cells = orders.withColumn("_asked", F.lit(False)).unionByName(asked)
    cells = cells.groupBy(*CELL_KEYS).agg(F.sum(FT.Y).alias(FT.Y), F.max("_asked").alias("requested"))
    cells = written(spark, cells, new_work_dir(spark, "recent_demand_features"))
    first, last = cells.where(f"{FT.Y} is not null").agg(F.min(DATE), F.max(DATE)).first()

    def total(keys: list[str], oldest: int, latest: int, value: str = FT.Y) -> Column:
        """Orders from ``oldest`` to ``latest`` days before, if the trips cover these days."""
        window = Window.partitionBy(*keys).orderBy(F.unix_date(DATE)).rangeBetween(-oldest, -latest)
        covered = (F.date_sub(DATE, oldest) >= F.lit(first)) & (F.date_sub(DATE, latest) <= F.lit(last))
        return F.when(covered, F.coalesce(F.sum(value).over(window), F.lit(0)))

    out = cells.repartition(START, END)  # one shuffle for the windows of a route and of its hours
    out = out.withColumns({f"lag_{days}": total([HOUR, START, END], days, days) for days in (7, 14, 21, 28)})
    out = out.withColumn("route_week", total([START, END], 13, 7))
    for zone, name in ((START, "start_week"), (END, "end_week")):
        days = cells.groupBy(zone, DATE).agg(F.sum(FT.Y).alias("_day"))  # a busy zone has a row per date here
        out = out.join(days.select(zone, DATE, total([zone], 13, 7, "_day").alias(name)), [zone, DATE])
    lags = [f"lag_{days}" for days in (7, 14, 21, 28)]
    return out.select(*CELL_KEYS, FT.Y, "requested", *lags, "route_week", "start_week", "end_week")


RECENT_DEMAND_FEATURES_SQL = """
WITH o AS (
  SELECT create_date AS d, create_hour AS h, start_geo_id AS s, end_geo_id AS e, count(*) AS y FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
),
c AS (
  SELECT d, h, s, e FROM o UNION SELECT create_date, create_hour, start_geo_id, end_geo_id FROM requests
),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM o),
r AS (SELECT s, e, d, sum(y) AS y FROM o GROUP BY ALL),
zs AS (SELECT s, d, sum(y) AS y FROM o GROUP BY ALL),
ze AS (SELECT e, d, sum(y) AS y FROM o GROUP BY ALL)
SELECT c.d AS create_date, c.h AS create_hour, c.s AS start_geo_id, c.e AS end_geo_id,
  (SELECT y FROM o WHERE o.d = c.d AND o.h = c.h AND o.s = c.s AND o.e = c.e) AS demand_count,
  EXISTS (SELECT 1 FROM requests q WHERE q.create_date = c.d AND q.create_hour = c.h AND q.start_geo_id = c.s AND q.end_geo_id = c.e) AS requested,
  CASE WHEN c.d - 7 BETWEEN lo AND hi THEN coalesce((SELECT y FROM o WHERE o.d = c.d - 7 AND o.h = c.h AND o.s = c.s AND o.e = c.e), 0) END AS lag_7,
  CASE WHEN c.d - 14 BETWEEN lo AND hi THEN coalesce((SELECT y FROM o WHERE o.d = c.d - 14 AND o.h = c.h AND o.s = c.s AND o.e = c.e), 0) END AS lag_14,
  CASE WHEN c.d - 21 BETWEEN lo AND hi THEN coalesce((SELECT y FROM o WHERE o.d = c.d - 21 AND o.h = c.h AND o.s = c.s AND o.e = c.e), 0) END AS lag_21,
  CASE WHEN c.d - 28 BETWEEN lo AND hi THEN coalesce((SELECT y FROM o WHERE o.d = c.d - 28 AND o.h = c.h AND o.s = c.s AND o.e = c.e), 0) END AS lag_28,
  CASE WHEN c.d - 13 >= lo AND c.d - 7 <= hi THEN
    coalesce((SELECT sum(y) FROM r WHERE r.s = c.s AND r.e = c.e AND r.d BETWEEN c.d - 13 AND c.d - 7), 0) END AS route_week,
  CASE WHEN c.d - 13 >= lo AND c.d - 7 <= hi THEN
    coalesce((SELECT sum(y) FROM zs WHERE zs.s = c.s AND zs.d BETWEEN c.d - 13 AND c.d - 7), 0) END AS start_week,
  CASE WHEN c.d - 13 >= lo AND c.d - 7 <= hi THEN
    coalesce((SELECT sum(y) FROM ze WHERE ze.e = c.e AND ze.d BETWEEN c.d - 13 AND c.d - 7), 0) END AS end_week
FROM c, b
"""
