"""Per-request historical features, the full feature matrix and predictor selection.

History is the demand cube of all trips; targets are the forecast requests. Each job returns one
row per request with its ``test_id`` and the features of one family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import cells as C
from ridecast.operators import dimensions as dim
from ridecast.operators import features as FT
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written


def _frames(spark: SparkSession, data_dir: str, calendar: bool = False, clusters: bool = False):
    cal = dim.holiday_calendar(tables.holidays(spark, data_dir)) if calendar else None
    groups = tables.zone_groups(spark, data_dir) if clusters else None
    history = FT.with_attributes(C.demand_cube(tables.trips(spark, data_dir)), cal, groups)
    target = FT.with_attributes(tables.requests(spark, data_dir), cal, groups)
    return history, target


def _family_job(name: str, doc: str, family: FT.Family, calendar: bool = False, clusters: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        history, target = _frames(spark, data_dir, calendar, clusters)
        return FT.attach_family(history, target, family).select("test_id", *family.columns)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


feat_fare_by_hour = _family_job(
    "feat_fare_by_hour",
    "Mean of cell mean fares of the request's (hour, route).",
    FT.FARE_BY_HOUR,
)
feat_fare_by_weekday = _family_job(
    "feat_fare_by_weekday",
    "Mean of cell mean fares of the request's (weekday, route).",
    FT.FARE_BY_WEEKDAY,
)
feat_route_distance_term = _family_job(
    "feat_route_distance_term",
    "Mean of cell mean distances and durations of the request's route.",
    FT.ROUTE_DISTANCE_TERM,
)
feat_route_stats = _family_job(
    "feat_route_stats",
    "Mean, median, maximum and minimum cell demand of the request's route.",
    FT.ROUTE_STATS,
)
feat_cluster_stats = _family_job(
    "feat_cluster_stats",
    "Cell demand statistics between the request's origin and destination clusters.",
    FT.CLUSTER_STATS, clusters=True,
)
feat_hour_route = _family_job(
    "feat_hour_route",
    "Cell demand statistics of the request's (hour, route).",
    FT.HOUR_ROUTE,
)
feat_weekday_route = _family_job(
    "feat_weekday_route",
    "Cell demand statistics of the request's (weekday, route).",
    FT.WEEKDAY_ROUTE,
)
feat_holiday_route = _family_job(
    "feat_holiday_route",
    "Cell demand statistics of the request's (holiday type, route).",
    FT.HOLIDAY_ROUTE, calendar=True,
)
feat_holiday_hour_route = _family_job(
    "feat_holiday_hour_route",
    "Cell demand statistics of the request's (holiday type, hour, route).",
    FT.HOLIDAY_HOUR_ROUTE, calendar=True,
)
feat_hour_cluster = _family_job(
    "feat_hour_cluster",
    "Cell demand statistics of the request's (hour, origin cluster, destination cluster).",
    FT.HOUR_CLUSTER, clusters=True,
)
feat_daypart_route = _family_job(
    "feat_daypart_route",
    "Cell demand statistics of the request's (daypart, route).",
    FT.DAYPART_ROUTE,
)


def feat_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request route's share of orders leaving its origin and reaching its destination."""
    history, target = _frames(spark, data_dir)
    return FT.attach(target, FT.route_shares(history), (tables.START, tables.END)).select(
        "test_id", "se_start_ratio", "se_end_ratio"
    )


def feat_cluster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request cluster pair's share of orders leaving its origin cluster and reaching its
    destination cluster."""
    history, target = _frames(spark, data_dir, clusters=True)
    return FT.attach(target, FT.cluster_shares(history), (FT.SC, FT.EC)).select(
        "test_id", "se_start_cls_ratio", "se_end_cls_ratio"
    )


def feat_hour_zone_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    history, target = _frames(spark, data_dir)
    return FT.hour_zone_rates(history, target).select(
        "test_id", "demand_count_start_h_rate", "demand_count_end_h_rate"
    )


def feat_hour_cluster_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    history, target = _frames(spark, data_dir, clusters=True)
    return FT.hour_cluster_rates(history, target).select(
        "test_id", "demand_count_start_h_rate", "demand_count_end_h_rate"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 features attached to every history cell and every request, fitted on the demand cube of
    all trips. ``frame`` tells ``history`` from ``request``; each has nulls in the other's own columns."""
    history, target = _frames(spark, data_dir, calendar=True, clusters=True)
    history = written(spark, history, new_work_dir(spark, "feature_matrix"))  # read once for all statistics
    frames = {"history": history, "request": target}
    cells, requests = (FT.feature_matrix(history, f).withColumn("frame", F.lit(name)) for name, f in frames.items())
    return requests.unionByName(cells, allowMissingColumns=True)


def select_predictors(spark: SparkSession, data_dir: str, profile: str = "online") -> DataFrame:
    """Request ids and the ordered predictors of a profile from the request feature matrix."""
    requests = feature_matrix(spark, data_dir).where("frame = 'request'")
    return FT.select_predictors(requests, profile, keep=["test_id"])


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_HIST = """
  SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS y,
         avg(CASE WHEN NOT isnan(estimate_money) THEN estimate_money END) AS money,
         avg(CASE WHEN NOT isnan(estimate_distance) THEN estimate_distance END) AS dist,
         avg(CASE WHEN NOT isnan(estimate_term) THEN estimate_term END) AS term
  FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
"""

_CAL = """
  SELECT coalesce(try_strptime(create_date, '%Y-%m-%d'), try_strptime(create_date, '%Y/%-m/%-d'))::DATE AS d, holiday
  FROM holidays
"""

_HC = """CASE WHEN {h} IN (22, 23, 0) THEN 0 WHEN {h} BETWEEN 1 AND 6 THEN 1 WHEN {h} BETWEEN 7 AND 9 THEN 2
  WHEN {h} BETWEEN 10 AND 12 THEN 3 WHEN {h} BETWEEN 13 AND 15 THEN 4 WHEN {h} BETWEEN 16 AND 18 THEN 5
  WHEN {h} BETWEEN 19 AND 21 THEN 6 END"""

# History cells and requests, each with weekday, daypart, holiday and both clusters.
_FRAMES = (
    """
WITH h AS (
  SELECT c.*, isodow(c.create_date) - 1 AS dow, """
    + _HC.format(h="c.create_hour")
    + """ AS hc, cal.holiday,
         gs.cluster AS sc, ge.cluster AS ec
  FROM ("""
    + _HIST
    + """) c
  LEFT JOIN ("""
    + _CAL
    + """) cal ON c.create_date = cal.d
  LEFT JOIN zone_groups gs ON c.start_geo_id = gs.location
  LEFT JOIN zone_groups ge ON c.end_geo_id = ge.location
),
r AS (
  SELECT q.*, isodow(q.create_date) - 1 AS dow, """
    + _HC.format(h="q.create_hour")
    + """ AS hc, cal.holiday,
         gs.cluster AS sc, ge.cluster AS ec
  FROM requests q
  LEFT JOIN ("""
    + _CAL
    + """) cal ON q.create_date = cal.d
  LEFT JOIN zone_groups gs ON q.start_geo_id = gs.location
  LEFT JOIN zone_groups ge ON q.end_geo_id = ge.location
)
"""
)


def _stat4_sql(prefix: str, keys: list[str]) -> str:
    on = " AND ".join(f"r.{k} = s.{k}" for k in keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        _FRAMES
        + f"""
SELECT r.test_id, s.{prefix}_avg, s.{prefix}_median, s.{prefix}_max, s.{prefix}_std
FROM r LEFT JOIN (
  SELECT {", ".join(keys)}, avg(y) AS {prefix}_avg, median(y) AS {prefix}_median,
         max(y) AS {prefix}_max, stddev_samp(y) AS {prefix}_std
  FROM h WHERE {nn} GROUP BY ALL
) s ON {on}
"""
    )


def _mmmm_sql(prefix: str, keys: list[str]) -> str:
    on = " AND ".join(f"r.{k} = s.{k}" for k in keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        _FRAMES
        + f"""
SELECT r.test_id, s.{prefix}_mean, s.{prefix}_median, s.{prefix}_max, s.{prefix}_min
FROM r LEFT JOIN (
  SELECT {", ".join(keys)}, avg(y) AS {prefix}_mean, median(y) AS {prefix}_median,
         max(y) AS {prefix}_max, min(y) AS {prefix}_min
  FROM h WHERE {nn} GROUP BY ALL
) s ON {on}
"""
    )


FEAT_HOUR_ROUTE_SQL = _stat4_sql("demand_count_h", ["create_hour", "start_geo_id", "end_geo_id"])
FEAT_WEEKDAY_ROUTE_SQL = _stat4_sql("demand_count_weekday", ["dow", "start_geo_id", "end_geo_id"])
FEAT_HOLIDAY_ROUTE_SQL = _stat4_sql("demand_count_hol", ["holiday", "start_geo_id", "end_geo_id"])
FEAT_HOLIDAY_HOUR_ROUTE_SQL = _stat4_sql("demand_count_hol_h", ["holiday", "create_hour", "start_geo_id", "end_geo_id"])
FEAT_HOUR_CLUSTER_SQL = _stat4_sql("demand_count_cls_h", ["create_hour", "sc", "ec"])
FEAT_DAYPART_ROUTE_SQL = _stat4_sql("demand_count_hc", ["hc", "start_geo_id", "end_geo_id"])
FEAT_ROUTE_STATS_SQL = _mmmm_sql("sloc_eloc", ["start_geo_id", "end_geo_id"])
FEAT_CLUSTER_STATS_SQL = _mmmm_sql("sloccl_eloccl", ["sc", "ec"])

FEAT_FARE_BY_HOUR_SQL = (
    _FRAMES
    + """
SELECT r.test_id, s.money_hour_mean FROM r LEFT JOIN (
  SELECT create_hour, start_geo_id, end_geo_id, avg(money) AS money_hour_mean FROM h GROUP BY ALL
) s USING (create_hour, start_geo_id, end_geo_id)
"""
)

FEAT_FARE_BY_WEEKDAY_SQL = (
    _FRAMES
    + """
SELECT r.test_id, s.money_day_mean FROM r LEFT JOIN (
  SELECT dow, start_geo_id, end_geo_id, avg(money) AS money_day_mean FROM h GROUP BY ALL
) s USING (dow, start_geo_id, end_geo_id)
"""
)

FEAT_ROUTE_DISTANCE_TERM_SQL = (
    _FRAMES
    + """
SELECT r.test_id, s.dis_hour_mean, s.term_hour_mean FROM r LEFT JOIN (
  SELECT start_geo_id, end_geo_id, avg(dist) AS dis_hour_mean, avg(term) AS term_hour_mean FROM h GROUP BY ALL
) s USING (start_geo_id, end_geo_id)
"""
)

FEAT_ROUTE_SHARE_SQL = (
    _FRAMES
    + """
, t AS (SELECT start_geo_id, end_geo_id, sum(y) AS t FROM h GROUP BY ALL),
sh AS (
  SELECT start_geo_id, end_geo_id, t / sum(t) OVER (PARTITION BY start_geo_id) AS se_start_ratio,
         t / sum(t) OVER (PARTITION BY end_geo_id) AS se_end_ratio
  FROM t
)
SELECT r.test_id, sh.se_start_ratio, sh.se_end_ratio FROM r LEFT JOIN sh USING (start_geo_id, end_geo_id)
"""
)

FEAT_CLUSTER_SHARE_SQL = (
    _FRAMES
    + """
, t AS (SELECT sc, ec, sum(y) AS t FROM h WHERE sc IS NOT NULL AND ec IS NOT NULL GROUP BY ALL),
sh AS (
  SELECT sc, ec, t / sum(t) OVER (PARTITION BY sc) AS se_start_cls_ratio,
         t / sum(t) OVER (PARTITION BY ec) AS se_end_cls_ratio
  FROM t
)
SELECT r.test_id, sh.se_start_cls_ratio, sh.se_end_cls_ratio FROM r LEFT JOIN sh ON r.sc = sh.sc AND r.ec = sh.ec
"""
)

FEAT_HOUR_ZONE_RATE_SQL = (
    _FRAMES
    + """
, a AS (SELECT create_hour, start_geo_id, end_geo_id, avg(y) AS a FROM h GROUP BY ALL),
s AS (SELECT create_hour, start_geo_id, avg(y) AS s FROM h GROUP BY ALL),
e AS (SELECT create_hour, end_geo_id, avg(y) AS e FROM h GROUP BY ALL)
SELECT r.test_id, a.a / (s.s + 0.01) AS demand_count_start_h_rate, a.a / (e.e + 0.01) AS demand_count_end_h_rate
FROM r LEFT JOIN a USING (create_hour, start_geo_id, end_geo_id)
       LEFT JOIN s USING (create_hour, start_geo_id)
       LEFT JOIN e USING (create_hour, end_geo_id)
"""
)

FEAT_HOUR_CLUSTER_RATE_SQL = (
    _FRAMES
    + """
, a AS (SELECT create_hour, start_geo_id, end_geo_id, avg(y) AS a FROM h GROUP BY ALL),
s AS (SELECT create_hour, sc, avg(y) AS s FROM h WHERE sc IS NOT NULL GROUP BY ALL),
e AS (SELECT create_hour, ec, avg(y) AS e FROM h WHERE ec IS NOT NULL GROUP BY ALL)
SELECT r.test_id, a.a / (s.s + 0.01) AS demand_count_start_h_rate, a.a / (e.e + 0.01) AS demand_count_end_h_rate
FROM r LEFT JOIN a USING (create_hour, start_geo_id, end_geo_id)
       LEFT JOIN s ON r.create_hour = s.create_hour AND r.sc = s.sc
       LEFT JOIN e ON r.create_hour = e.create_hour AND r.ec = e.ec
"""
)
