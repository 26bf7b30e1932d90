"""Departures per zone and hour for the week ahead, to plan where drivers will be needed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import cells as C
from ridecast.operators import dimensions as dim
from ridecast.operators import models as M
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written
from ridecast.sources.tables import CELL_KEYS, DATE, HOUR, START

#: Days back that averages cover, and days ahead that are forecast.
RECENT, AHEAD = 28, 7
#: Weeks before the last known date from which training examples are made.
EXAMPLE_WEEKS = (1, 2, 3)
PREDICTORS = [HOUR, "weekday", "holiday", "ahead", "same_hour", "same_weekday_hour", "any_hour", "week_before"]
FOREST = {"numTrees": 20, "maxDepth": 7, "minInstancesPerNode": 5, "seed": 2017}


def hourly_grid(zones: DataFrame, known: list[dt.date]) -> DataFrame:
    """Every zone, date and hour of the week after each date in ``known``, which becomes ``known``."""
    week = zones.select(START, F.explode(F.array(*map(F.lit, known))).alias("known"))
    week = week.select("*", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))).alias("ahead"))
    hours = week.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias(HOUR))
    return hours.withColumn(DATE, F.date_add("known", F.col("ahead")))


def examples(orders: DataFrame, zones: DataFrame, calendar: DataFrame, known: list[dt.date], first: dt.date) -> DataFrame:
    """The hours of the week after each date in ``known``: ``orders``, 0 in hours without any, and what could be said on
    that date about the zone's usual departures. ``orders`` starts on ``first``."""
    grid = hourly_grid(zones, known).withColumn("weekday", F.weekday(DATE))
    cuts = F.filter(F.array(*map(F.lit, known)), lambda k: (F.col(DATE) <= k) & (F.col(DATE) > F.date_sub(k, RECENT)))
    recent = orders.select(START, DATE, HOUR, "orders", F.explode(cuts).alias("known")).withColumn("weekday", F.weekday(DATE))
    days = F.least(F.lit(RECENT), F.date_diff("known", F.lit(first)) + 1)
    for keys, name, per_day in (([HOUR], "same_hour", 1), ([HOUR, "weekday"], "same_weekday_hour", 1 / 7), ([], "any_hour", 24)):
        usual = recent.groupBy(START, "known", *keys).agg(F.sum("orders").alias(name))
        grid = grid.join(usual, [START, "known", *keys], "left").withColumn(name, F.coalesce(name, F.lit(0)) / (days * per_day))
    before = orders.select(START, HOUR, F.date_add(DATE, AHEAD).alias(DATE), F.col("orders").alias("week_before"))
    grid = grid.join(before, [START, DATE, HOUR], "left").join(orders, [START, DATE, HOUR], "left").na.fill(0, ["week_before", "orders"])
    return dim.join_holiday(grid, calendar)


def forecast_week(spark: SparkSession, orders: DataFrame, zones: DataFrame, calendar: DataFrame, known: dt.date, first: dt.date, work: str) -> DataFrame:
    """A forecast for every zone and hour of the week after ``known``, by a model that saw no later date.

    Where the trips are too short for examples, the zone's usual number at that hour is the forecast."""
    past = orders.where(F.col(DATE) <= F.lit(known))
    cuts = [known - dt.timedelta(weeks=w) for w in EXAMPLE_WEEKS]
    cuts = [k for k in cuts if k - first >= dt.timedelta(days=AHEAD - 1)]
    week = examples(past, zones, calendar, [known], first).drop("orders")
    if not cuts:
        return week.withColumn("forecast", F.col("same_hour").cast("double"))
    seen = past.select(START).distinct()
    training = written(spark, examples(past, seen, calendar, cuts, first), f"{work}/examples_{known}")
    model = RandomForestRegressor(labelCol="orders", **FOREST).fit(M.assemble(training, PREDICTORS))
    return M.predict(model, M.assemble(week, PREDICTORS), [START, DATE, HOUR, "week_before"], "forecast")


def zone_departure_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every zone and hour of the last week with trips and of the week after it: the orders that left, null when still to
    come, and a forecast by a model that knows none of that week.

    The mean absolute error over the last week is written beside the forecasts, with that of repeating the week
    before."""
    work = out_dir or new_work_dir(spark, "zone_departure_forecast")
    counted = C.keyed_rows(tables.trips(spark, data_dir), CELL_KEYS).groupBy(START, DATE, HOUR).agg(F.count("*").alias("orders"))
    orders = written(spark, counted, f"{work}/orders")
    calendar = dim.holiday_calendar(tables.holidays(spark, data_dir))
    zones = orders.select(START).distinct()
    first, last = orders.agg(F.min(DATE), F.max(DATE)).first()
    if last is None:
        return orders.select(DATE, HOUR, START, "orders", F.lit(0.0).alias("forecast"))
    weeks = [forecast_week(spark, orders, zones, calendar, k, first, work) for k in (last - dt.timedelta(days=AHEAD), last)]
    columns = [START, DATE, HOUR, "week_before", "forecast"]
    both = weeks[0].select(columns).unionByName(weeks[1].select(columns)).join(orders, [START, DATE, HOUR], "left")
    known = F.when(F.col(DATE) <= F.lit(last), F.coalesce("orders", F.lit(0)))
    out = written(spark, both.withColumn("orders", known), f"{work}/forecast")
    errors = [F.avg(F.abs(F.col(c) - F.col("orders"))).alias(f"{c}_mae") for c in ("forecast", "week_before")]
    written(spark, out.where("orders is not null").agg(*errors), f"{work}/errors")
    return out.select(DATE, HOUR, START, "orders", "forecast")
