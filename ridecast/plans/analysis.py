"""Validation sampling, data profiling and approximate summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import approximate as AP
from ridecast.operators import bootstrap as BS
from ridecast.operators import cells as C
from ridecast.operators import dimensions as dim
from ridecast.operators import profiling as PR
from ridecast.operators import sampling as SA
from ridecast.session import checkpoint_root
from ridecast.sources import tables
from ridecast.sources.files import cache_key, input_version, saved_table

VALIDATION_CUTOFF = "2017-07-25"
TRAIN_START = "2017-07-08"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.demand_counts(tables.trips(spark, data_dir))


def build_validation_set(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = VALIDATION_CUTOFF,
    seed: int = 2017,
    quotas: dict[int, int] | None = None,
    cache_root: str | None = None,
) -> DataFrame:
    """The labelled validation draws, saved and reused for the same input, cutoff, quotas and
    seed."""
    quotas = quotas or SA.VALIDATION_QUOTAS
    trips = tables.trips(spark, data_dir)
    key = cache_key(kind="validation_set", input=input_version(trips), cutoff=cutoff, quotas=quotas, seed=seed)
    root = cache_root or f"{checkpoint_root(spark)}/ridecast/saved/validation_set"
    return saved_table(spark, root, key, lambda: SA.validation_set(C.demand_counts(trips), cutoff, quotas, seed))


def request_hour_quotas(spark: SparkSession, data_dir: str, total: int = 5000) -> DataFrame:
    return SA.request_hour_quotas(tables.requests(spark, data_dir), total)


def train_holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 1, start: str = TRAIN_START
) -> DataFrame:
    cells = C.demand_counts(C.from_date(tables.trips(spark, data_dir), start))
    return SA.random_split(cells, tables.CELL_KEYS, fraction, seed).select(*tables.CELL_KEYS, "part")


def sample_trips(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 7) -> DataFrame:
    return SA.sample_rows(tables.raw_trips(spark, data_dir), n, seed)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.column_profile(tables.raw_trips(spark, data_dir))


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missingness(tables.raw_trips(spark, data_dir))


CUBE_NUMERIC = ["create_hour", "demand_count", "estimate_money_mean", "estimate_distance_mean", "estimate_term_mean"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.correlation_matrix(C.demand_cube(tables.trips(spark, data_dir)), CUBE_NUMERIC)


def demand_histogram(spark: SparkSession, data_dir: str, bins: int = 200) -> DataFrame:
    return PR.histogram(C.busy_cells(_cells(spark, data_dir)), "demand_count", bins).withColumnRenamed("count", "cells")


def estimate_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return PR.histograms(tables.trips(spark, data_dir), tables.ESTIMATES, bins)


def column_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = PR.skewness(tables.trips(spark, data_dir), *tables.ESTIMATES)
    return PR.skewness(_cells(spark, data_dir), "demand_count").unionByName(estimates)


def demand_density_by_group(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    cells = PR.with_weekend_parity(_cells(spark, data_dir))
    return PR.density_by_group(cells, "demand_count", ["weekend", "hour_odd"], points)


def demand_means_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = PR.with_weekend_parity(_cells(spark, data_dir))
    return PR.category_means(cells, "demand_count", ["create_hour", "weekend"])


def bootstrap_demand_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cell demand per hour, weekday, holiday flag, daypart and zone cluster, with bootstrap intervals."""
    calendar = dim.holiday_calendar(tables.holidays(spark, data_dir)).groupBy(tables.DATE).agg(F.max("holiday").alias("holiday"))
    cells = dim.calendar_attributes(dim.join_clusters(_cells(spark, data_dir), tables.zone_groups(spark, data_dir)), calendar)
    attributes = [tables.HOUR, "day_of_week", "holiday", "hour_cls", "start_cluster", "end_cluster"]
    return BS.bootstrap_means(cells, attributes, "demand_count")


def approx_distinct_members_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.distinct_members_by_zone(tables.trips(spark, data_dir))


def approx_route_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.route_demand_quantiles(_cells(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return AP.heavy_routes(tables.trips(spark, data_dir), share).select(
        tables.START, tables.END, F.col("orders").cast("long").alias("orders")
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_CELLS = """
  SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS demand_count
  FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
"""

REQUEST_HOUR_QUOTAS_SQL = """
WITH c AS (SELECT create_hour AS hour, count(*) AS counts FROM requests GROUP BY ALL),
t AS (SELECT sum(counts) AS n FROM c),
a AS (
  SELECT hour, counts, counts / t.n AS ratio, CAST(floor(counts * 5000 / t.n) AS BIGINT) AS base,
         (counts * 5000) % t.n AS rem
  FROM c, t
),
b AS (SELECT *, 5000 - sum(base) OVER () AS leftover FROM a)
SELECT CAST(hour AS INTEGER) AS hour, counts, ratio,
       CAST(base + CASE WHEN row_number() OVER (ORDER BY rem DESC, hour) <= leftover THEN 1 ELSE 0 END AS BIGINT) AS quota
FROM b
"""

TRAIN_HOLDOUT_SPLIT_SQL = (
    """
WITH c AS (SELECT * FROM ("""
    + _CELLS
    + """) WHERE create_date >= DATE '2017-07-08')
SELECT create_date, create_hour, start_geo_id, end_geo_id,
  CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '1', CAST(create_date AS VARCHAR), CAST(create_hour AS VARCHAR),
        start_geo_id, end_geo_id)), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.8 THEN 'train' ELSE 'holdout' END AS part
FROM c
"""
)

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('id', (SELECT count(DISTINCT id) FROM trips), 'string'),
  ('driver_id', (SELECT count(DISTINCT driver_id) FROM trips), 'string'),
  ('member_id', (SELECT count(DISTINCT member_id) FROM trips), 'string'),
  ('create_date', (SELECT count(DISTINCT create_date) FROM trips), 'date'),
  ('create_hour', (SELECT count(DISTINCT create_hour) FROM trips), 'int'),
  ('start_geo_id', (SELECT count(DISTINCT start_geo_id) FROM trips), 'string'),
  ('end_geo_id', (SELECT count(DISTINCT end_geo_id) FROM trips), 'string'),
  ('estimate_money', (SELECT count(DISTINCT estimate_money) FILTER (WHERE NOT isnan(estimate_money)) FROM trips), 'double'),
  ('estimate_distance', (SELECT count(DISTINCT estimate_distance) FILTER (WHERE NOT isnan(estimate_distance)) FROM trips), 'double'),
  ('estimate_term', (SELECT count(DISTINCT estimate_term) FILTER (WHERE NOT isnan(estimate_term)) FROM trips), 'double'),
  ('batch', (SELECT count(DISTINCT batch) FROM trips), 'string')
) t(variable, levels, datatype)
"""

_TRIP_COLS = [
    "id", "driver_id", "member_id", "create_date", "create_hour", "start_geo_id", "end_geo_id",
    "estimate_money", "estimate_distance", "estimate_term", "batch",
]
_DOUBLE_COLS = {"estimate_money", "estimate_distance", "estimate_term"}


def _miss(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLS else f"({c} IS NULL)"


MISSINGNESS_SQL = (
    "WITH f AS (SELECT "
    + ", ".join(f"{_miss(c)} AS {c}" for c in _TRIP_COLS)
    + " FROM trips), n AS (SELECT count(*) AS total FROM trips)\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'column' AS kind, '{c}' AS item, CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS rows_missing, "
        f"count(*) FILTER (WHERE {c}) / (SELECT total FROM n) AS rate FROM f"
        for c in _TRIP_COLS
    )
    + "\nUNION ALL\nSELECT 'pattern', concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} THEN '{c}' END" for c in _TRIP_COLS)
    + "), CAST(count(*) AS BIGINT), count(*) / (SELECT total FROM n) FROM f GROUP BY "
    + ", ".join(_TRIP_COLS)
)

_CUBE = """
  SELECT create_date, create_hour, start_geo_id, end_geo_id, CAST(count(*) AS DOUBLE) AS demand_count,
         avg(CASE WHEN NOT isnan(estimate_money) THEN estimate_money END) AS estimate_money_mean,
         avg(CASE WHEN NOT isnan(estimate_distance) THEN estimate_distance END) AS estimate_distance_mean,
         avg(CASE WHEN NOT isnan(estimate_term) THEN estimate_term END) AS estimate_term_mean
  FROM trips
  WHERE create_date IS NOT NULL AND create_hour IS NOT NULL
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
  GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = (
    "WITH c AS (" + _CUBE + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CAST(regr_count({y}, CAST({x} AS DOUBLE)) AS BIGINT) AS n, "
        f"CASE WHEN regr_count({y}, CAST({x} AS DOUBLE)) >= 2 AND regr_sxx({y}, CAST({x} AS DOUBLE)) > 0 "
        f"AND regr_syy({y}, CAST({x} AS DOUBLE)) > 0 THEN regr_sxy({y}, CAST({x} AS DOUBLE)) / "
        f"sqrt(regr_sxx({y}, CAST({x} AS DOUBLE)) * regr_syy({y}, CAST({x} AS DOUBLE))) END AS r FROM c"
        for x in CUBE_NUMERIC
        for y in CUBE_NUMERIC
    )
)


def _histogram_sql(values_sql: str, bins: int, variable: str | None, count_name: str) -> str:
    var = f"'{variable}' AS variable, " if variable else ""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {bins} AS w FROM v),
b AS (
  SELECT CASE WHEN r.w > 0 THEN
           CASE WHEN v.v < r.lo + (least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) - 1) * r.w
                     AND least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) > 1
                THEN least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) - 1
                WHEN v.v >= r.lo + least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) * r.w
                     AND least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) < {bins}
                THEN least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) + 1
                ELSE least(greatest(CAST(floor((v.v - r.lo) / r.w) AS INTEGER) + 1, 1), {bins}) END
         ELSE 1 END AS bin
  FROM v, r
),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range({bins}))
SELECT {var}g.bin, coalesce(r.lo, 0) + (g.bin - 1) * coalesce(r.w, 0) AS lower,
       coalesce(r.lo, 0) + g.bin * coalesce(r.w, 0) AS upper,
       CAST(coalesce((SELECT count(*) FROM b WHERE b.bin = g.bin), 0) AS BIGINT) AS {count_name}
FROM g, r
"""


DEMAND_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(demand_count AS DOUBLE) AS v FROM (" + _CELLS + ") WHERE demand_count > 1", 200, None, "cells"
)

ESTIMATE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _histogram_sql(f"SELECT {c} AS v FROM trips WHERE {c} IS NOT NULL AND NOT isnan({c})", 10, c, "count") + ")"
    for c in ["estimate_money", "estimate_distance", "estimate_term"]
)


def _skew_sql(values_sql: str, variable: str) -> str:
    return f"""SELECT '{variable}' AS variable, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skew
FROM ({values_sql})"""


COLUMN_SKEW_SQL = "\nUNION ALL\n".join(
    [_skew_sql("SELECT CAST(demand_count AS DOUBLE) AS v FROM (" + _CELLS + ")", "demand_count")]
    + [
        _skew_sql(f"SELECT {c} AS v FROM trips WHERE {c} IS NOT NULL AND NOT isnan({c})", c)
        for c in ["estimate_money", "estimate_distance", "estimate_term"]
    ]
)

DEMAND_MEANS_BY_CATEGORY_SQL = """
WITH c AS (SELECT *, CAST(CASE WHEN isodow(create_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend FROM (""" + _CELLS + """))
SELECT create_hour, weekend, CAST(count(*) AS BIGINT) AS n, avg(demand_count) AS mean,
       avg(demand_count) - 1.96 * stddev_samp(demand_count) / sqrt(count(*)) AS lower,
       avg(demand_count) + 1.96 * stddev_samp(demand_count) / sqrt(count(*)) AS upper
FROM c GROUP BY ALL
"""

DEMAND_DENSITY_BY_GROUP_SQL = """
WITH c AS (
  SELECT CAST(CASE WHEN isodow(create_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS weekend,
         CAST(create_hour % 2 AS INTEGER) AS hour_odd, CAST(demand_count AS DOUBLE) AS y
  FROM (""" + _CELLS + """)
),
s AS (
  SELECT weekend, hour_odd, count(*) AS n, stddev_samp(y) AS sd, max(y) AS mx,
         stddev_samp(y) * pow(count(*), -0.2) AS bw
  FROM c GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(y) > 0
),
g AS (SELECT s.*, CAST(p.range AS INTEGER) AS point, s.mx * p.range / 99 AS x FROM s, range(100) p)
SELECT g.weekend, g.hour_odd, g.point, g.x,
       sum(exp(-0.5 * ((g.x - c.y) / g.bw) * ((g.x - c.y) / g.bw)) / (g.bw * sqrt(2 * pi()))) / g.n AS density
FROM g JOIN c ON g.weekend = c.weekend AND g.hour_odd = c.hour_odd
GROUP BY g.weekend, g.hour_odd, g.point, g.x, g.n
"""
