"""Demand cells, demand reports and cleaning jobs over the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import cells as C
from ridecast.operators import cleaning, reports
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written

TRAIN_START = "2017-07-08"
VALIDATION_CUTOFF = "2017-07-25"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.demand_counts(tables.trips(spark, data_dir))


def demand_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders per hourly cell, written as the cell table partitioned by date."""
    cells = _cells(spark, data_dir)
    return written(spark, cells, out_dir or new_work_dir(spark, "demand_counts"), [tables.DATE])


def demand_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and mean estimates per hourly cell, written as the cube table partitioned by date."""
    cube = C.demand_cube(tables.trips(spark, data_dir))
    return written(spark, cube, out_dir or new_work_dir(spark, "demand_cube"), [tables.DATE])


def demand_cube_wide(spark: SparkSession, data_dir: str, exclude_driver=C.KEEP_ALL_DRIVERS) -> DataFrame:
    """Orders and mean, median, maximum and minimum of each estimate per cell."""
    return C.demand_cube_wide(tables.trips(spark, data_dir), exclude_driver)


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_by_hour(tables.trips(spark, data_dir))


def active_cells_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_cells_by_hour(_cells(spark, data_dir))


def demand_std_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_std_by_hour(_cells(spark, data_dir))


def demand_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_by_cluster(tables.trips(spark, data_dir), tables.zone_groups(spark, data_dir))


def cluster_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cluster_flow_matrix(tables.trips(spark, data_dir), tables.zone_groups(spark, data_dir))


def endpoint_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.endpoint_hour_demand(_cells(spark, data_dir))


def driver_busy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_busy_days(tables.trips(spark, data_dir))


def member_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.member_order_counts(tables.trips(spark, data_dir))


def trip_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read without NaN conversion: a repeated row is one equal in every stored value.
    raw = spark.read.schema(tables.TRIPS_SCHEMA).parquet(tables.table_path(data_dir, "trips"))
    return reports.trip_row_counts(raw)


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_routes(tables.trips(spark, data_dir), k)


def busy_cells(spark: SparkSession, data_dir: str, above: int = 1) -> DataFrame:
    return C.busy_cells(_cells(spark, data_dir), above)


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_hourly_net_flow(tables.trips(spark, data_dir))


def request_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_history_coverage(tables.requests(spark, data_dir), tables.trips(spark, data_dir))


def time_split_cells(spark: SparkSession, data_dir: str, cutoff: str = VALIDATION_CUTOFF) -> DataFrame:
    return C.time_split(_cells(spark, data_dir), cutoff)


def clipped_history(spark: SparkSession, data_dir: str, start: str = TRAIN_START) -> DataFrame:
    """Cells from ``start`` on with counts clamped to their hour-route bounds."""
    cells = C.demand_counts(C.from_date(tables.trips(spark, data_dir), start))
    return cleaning.clip_outliers(cells).select(*tables.CELL_KEYS, "raw_count", "demand_count")


def clip_bounds_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clip_bounds_backfilled(_cells(spark, data_dir))


def demand_before_after_clip(spark: SparkSession, data_dir: str, start: str = TRAIN_START) -> DataFrame:
    return cleaning.daily_clip_effect(clipped_history(spark, data_dir, start))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_CELLS = """
  SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS demand_count
  FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
"""

_KEYED = """
  SELECT * FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
"""

DEMAND_COUNTS_SQL = _CELLS

DEMAND_CUBE_SQL = """
SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS demand_count,
       avg(CASE WHEN NOT isnan(estimate_money) THEN estimate_money END) AS estimate_money_mean,
       avg(CASE WHEN NOT isnan(estimate_distance) THEN estimate_distance END) AS estimate_distance_mean,
       avg(CASE WHEN NOT isnan(estimate_term) THEN estimate_term END) AS estimate_term_mean
FROM (""" + _KEYED + """)
GROUP BY ALL
"""

DEMAND_CUBE_WIDE_SQL = """
WITH t AS (
  SELECT create_date, create_hour, start_geo_id, end_geo_id,
         CASE WHEN NOT isnan(estimate_money) THEN estimate_money END AS m,
         CASE WHEN NOT isnan(estimate_distance) THEN estimate_distance END AS d,
         CASE WHEN NOT isnan(estimate_term) THEN estimate_term END AS t
  FROM (""" + _KEYED + """)
)
SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS demand_count,
       avg(m) AS estimate_money_mean, median(m) AS estimate_money_median,
       max(m) AS estimate_money_max, min(m) AS estimate_money_min,
       avg(d) AS estimate_distance_mean, median(d) AS estimate_distance_median,
       max(d) AS estimate_distance_max, min(d) AS estimate_distance_min,
       avg(t) AS estimate_term_mean, median(t) AS estimate_term_median,
       max(t) AS estimate_term_max, min(t) AS estimate_term_min
FROM t GROUP BY ALL
"""

DEMAND_BY_HOUR_SQL = "SELECT create_hour, count(*) AS demand_count FROM (" + _KEYED + ") GROUP BY ALL"

ACTIVE_CELLS_BY_HOUR_SQL = "SELECT create_hour, count(*) AS active_cells FROM (" + _CELLS + ") GROUP BY ALL"

DEMAND_STD_BY_HOUR_SQL = (
    "SELECT create_hour, count(*) AS cells, stddev_samp(demand_count) AS demand_std FROM ("
    + _CELLS
    + ") GROUP BY ALL"
)

DEMAND_BY_CLUSTER_SQL = """
WITH t AS (""" + _KEYED + """)
SELECT 'start' AS side, g.cluster, count(*) AS demand_count
FROM t JOIN zone_groups g ON t.start_geo_id = g.location GROUP BY ALL
UNION ALL
SELECT 'end' AS side, g.cluster, count(*) AS demand_count
FROM t JOIN zone_groups g ON t.end_geo_id = g.location GROUP BY ALL
"""

CLUSTER_FLOW_MATRIX_SQL = """
WITH t AS (""" + _KEYED + """)
SELECT s.cluster AS start_cluster, e.cluster AS end_cluster, count(*) AS demand_count
FROM t JOIN zone_groups s ON t.start_geo_id = s.location
       JOIN zone_groups e ON t.end_geo_id = e.location
GROUP BY ALL
"""

ENDPOINT_HOUR_DEMAND_SQL = """
WITH c AS (""" + _CELLS + """)
SELECT 'start' AS side, create_hour, start_geo_id AS zone, count(*) AS cells, avg(demand_count) AS mean_demand
FROM c GROUP BY ALL
UNION ALL
SELECT 'end' AS side, create_hour, end_geo_id AS zone, count(*) AS cells, avg(demand_count) AS mean_demand
FROM c GROUP BY ALL
"""

DRIVER_BUSY_DAYS_SQL = """
SELECT driver_id, count(*) AS orders,
       coalesce(sum(CASE WHEN NOT isnan(estimate_term) THEN estimate_term END), 0) / 1440.0 AS busy_days
FROM trips WHERE driver_id IS NOT NULL GROUP BY ALL
"""

MEMBER_ORDER_COUNTS_SQL = "SELECT member_id, count(*) AS orders FROM trips WHERE member_id IS NOT NULL GROUP BY ALL"

TRIP_ROW_COUNTS_SQL = """
SELECT batch, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips t2 WHERE t2.batch IS NOT DISTINCT FROM t.batch)) AS exact_repeats
FROM trips t GROUP BY batch
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY demand_count DESC, start_geo_id, end_geo_id) AS INTEGER) AS rank,
       start_geo_id, end_geo_id, demand_count
FROM (SELECT start_geo_id, end_geo_id, count(*) AS demand_count FROM (""" + _KEYED + """) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

BUSY_CELLS_SQL = "SELECT * FROM (" + _CELLS + ") WHERE demand_count > 1"

ZONE_HOURLY_NET_FLOW_SQL = """
WITH t AS (""" + _KEYED + """),
ev AS (
  SELECT create_date, create_hour, start_geo_id AS zone, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT create_date, create_hour, end_geo_id AS zone, 0 AS dep, 1 AS arr FROM t
)
SELECT create_date, create_hour, zone, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM ev GROUP BY ALL
"""

REQUEST_HISTORY_COVERAGE_SQL = """
WITH t AS (""" + _KEYED + """),
zones AS (SELECT start_geo_id AS z FROM t UNION SELECT end_geo_id FROM t)
SELECT r.create_date, count(*) AS requests,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.start_geo_id = r.start_geo_id AND t.end_geo_id = r.end_geo_id)) AS route_seen,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.create_hour = r.create_hour AND t.start_geo_id = r.start_geo_id AND t.end_geo_id = r.end_geo_id)) AS hour_route_seen,
  count(*) FILTER (WHERE r.start_geo_id IN (SELECT z FROM zones) AND r.end_geo_id IN (SELECT z FROM zones)) AS zones_seen
FROM requests r GROUP BY r.create_date
"""

TIME_SPLIT_CELLS_SQL = (
    "SELECT *, CASE WHEN create_date < DATE '2017-07-25' THEN 'history' ELSE 'validation' END AS split FROM ("
    + _CELLS
    + ")"
)

CLIPPED_HISTORY_SQL = """
WITH c AS (SELECT * FROM (""" + _CELLS + """) WHERE create_date >= DATE '2017-07-08'),
s AS (
  SELECT *, avg(demand_count) OVER w AS m, coalesce(stddev_samp(demand_count) OVER w, 0) AS sd
  FROM c WINDOW w AS (PARTITION BY create_hour, start_geo_id, end_geo_id)
)
SELECT create_date, create_hour, start_geo_id, end_geo_id, demand_count AS raw_count,
       CAST(ceil(least(greatest(demand_count, greatest(round(m - 2 * sd, 9), 0)), ceil(round(m + 2 * sd, 9)))) AS BIGINT) AS demand_count
FROM s
"""

CLIP_BOUNDS_BACKFILLED_SQL = """
WITH c AS (""" + _CELLS + """),
s AS (
  SELECT create_date, create_hour, start_geo_id, end_geo_id,
         avg(demand_count) OVER w AS group_mean, stddev_samp(demand_count) OVER w AS group_std
  FROM c WINDOW w AS (PARTITION BY create_hour, start_geo_id, end_geo_id)
)
SELECT *, first_value(group_std IGNORE NULLS) OVER (
            ORDER BY create_date, create_hour, start_geo_id, end_geo_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS std_filled
FROM s
"""

DEMAND_BEFORE_AFTER_CLIP_SQL = """
WITH h AS (""" + CLIPPED_HISTORY_SQL + """)
SELECT create_date, count(*) AS cells, CAST(sum(raw_count) AS BIGINT) AS raw_total,
       CAST(sum(demand_count) AS BIGINT) AS clipped_total
FROM h GROUP BY ALL
"""
