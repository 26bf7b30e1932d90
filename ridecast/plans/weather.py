"""Demand in each kind of weather against what is usual at the same hours of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.text import tidy
from ridecast.operators import cells as C
from ridecast.sources import tables
from ridecast.sources.tables import CELL_KEYS, DATE, HOUR, START


def hourly_conditions(weather: DataFrame) -> DataFrame:
    """``create_date, create_hour, condition``: the latest reading of each hour that names a condition; of several
    equally late ones the first by name."""
    named = weather.withColumn("condition", tidy("condition")).where("condition <> ''")
    latest = F.min(F.struct((-F.col("revision")).alias("r"), "condition"))["condition"]
    return named.groupBy(DATE, HOUR).agg(latest.alias("condition"))


def weather_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin zone and condition: the hours it held, the zone's orders in them, and how many these hours usually
    bring the zone by their hour of day, hours without orders included.

    Trips are reduced to a row per zone and hour before anything is joined, and then to one per zone, hour of day
    and condition."""
    orders = C.keyed_rows(tables.trips(spark, data_dir), CELL_KEYS).groupBy(DATE, HOUR, START).agg(F.count("*").alias("n"))
    known = hourly_conditions(tables.weather(spark, data_dir)).join(orders.select(DATE).distinct(), DATE, "left_semi")
    by_hour = orders.join(known, [DATE, HOUR]).groupBy(START, HOUR, "condition").agg(F.sum("n").alias("n"))
    # Every hour of day with every condition that occurs, a few dozen rows, with the share of such hours that had it.
    hours = known.groupBy(HOUR).agg(F.count("*").alias("all_hours"))
    held = known.groupBy(HOUR, "condition").agg(F.count("*").alias("held"))
    conditions = known.groupBy("condition").agg(F.count("*").alias("hours"))
    shares = hours.crossJoin(conditions).join(held, [HOUR, "condition"], "left").na.fill(0, ["held"])
    usual = by_hour.groupBy(START, HOUR).agg(F.sum("n").alias("zone_orders")).join(shares, HOUR)
    usual = usual.groupBy(START, "condition", "hours").agg(
        F.sum(F.col("zone_orders") * F.col("held") / F.col("all_hours")).alias("expected")
    )
    found = by_hour.groupBy(START, "condition").agg(F.sum("n").alias("orders"))
    return usual.join(found, [START, "condition"], "left").na.fill(0, ["orders"]).select(
        START, "condition", "hours", "orders", "expected", F.try_divide("orders", "expected").alias("ratio")
    )


WEATHER_DEMAND_EFFECT_SQL = """
WITH o AS (
  SELECT create_date AS d, create_hour AS h, start_geo_id AS s, count(*) AS n FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
),
w AS (
  SELECT create_date AS d, create_hour AS h, revision,
         translate(trim(condition, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS c
  FROM weather
),
k AS (
  SELECT d, h, c FROM w WHERE c <> '' AND d IN (SELECT d FROM o)
  QUALIFY row_number() OVER (PARTITION BY d, h ORDER BY revision DESC, c) = 1
),
z AS (SELECT DISTINCT s FROM o JOIN k USING (d, h)),
g AS (SELECT z.s, k.d, k.h, k.c, coalesce(o.n, 0) AS n FROM z CROSS JOIN k LEFT JOIN o ON o.s = z.s AND o.d = k.d AND o.h = k.h),
m AS (SELECT *, avg(n) OVER (PARTITION BY s, h) AS usual FROM g)
SELECT s AS start_geo_id, c AS condition, count(*) AS hours, CAST(sum(n) AS BIGINT) AS orders, sum(usual) AS expected,
       CASE WHEN sum(usual) > 0 THEN sum(n) / sum(usual) END AS ratio
FROM m GROUP BY ALL
"""
