"""Demand tables that new trip batches revise instead of rebuilding.

A state of the tables is a folder per applied batch::

    batches/<key>/data/<attempt>/orders/day=...    the order rows of every date that the batch changes
    batches/<key>/data/<attempt>/cube/day=...      the demand cube of these dates
    batches/<key>/data/<attempt>/zones             all zone codes
    batches/<key>/data/<attempt>/dates             which folder holds each date: this one, or that of an earlier batch
    batches/<key>/commits/<attempt>                marker written last

So a state is a list of dates with their newest version, dates without changes are never written again, and a batch
that stopped half way is as if it had not been applied. The key of a batch names its rows and the state before it:
applying it again finds the committed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import dictionaries as dic
from ridecast.operators.ingest import invalid_reason
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import cache_key, input_version, saved_attempt, written
from ridecast.sources.tables import CELL_KEYS, DATE, END, START

ORDER = ["batch", *CELL_KEYS, "estimate_money"]
SCHEMAS = {
    "orders": "id string, batch string, create_date date, create_hour int, start_geo_id string, end_geo_id string, estimate_money double",
    "cube": "create_date date, create_hour int, start_geo_id string, end_geo_id string, demand_count bigint, estimate_money_mean double",
}


def counted_orders(rows: DataFrame) -> DataFrame:
    """One row per order id: that of its latest batch, and of several there the greatest by ``ORDER``."""
    greatest = F.max(F.struct(*ORDER)).alias("_row")  # null is the lowest value of a field
    return rows.groupBy("id").agg(greatest).select("id", "_row.*")


def read_dates(spark: SparkSession, state: str | None, name: str) -> DataFrame:
    """Table ``name``, ``orders`` or ``cube``, as it stands in ``state``; empty for no state."""
    dates = spark.read.parquet(f"{state}/dates").collect() if state else []  # a row per calendar day
    if not dates:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*[f"{d.folder}/{name}/day={d.day}" for d in dates])


def _write_dates(spark: SparkSession, df: DataFrame, path: str) -> None:
    written(spark, df.withColumn("day", F.col(DATE).cast("string")), path, ["day"])


def apply_batch(spark: SparkSession, base: str, rows: DataFrame, state: str | None, name: str) -> str:
    """The state after the valid ``rows`` of batch ``name`` are added to ``state``; only dates whose orders change are
    written."""
    rows = rows.where(F.col("batch") == name).where(invalid_reason(rows).isNull())

    def save(path: str) -> None:
        old = read_dates(spark, state, "orders")
        before = old.select("id", *[F.col(c).alias(f"_{c}") for c in ORDER])
        same = F.lit(True)
        for c in ORDER[1:]:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        pairs = counted_orders(rows).join(before, "id", "left")
        newer = F.col("_batch").isNull() | ((F.col("batch") >= F.col("_batch")) & ~same)
        changes = written(spark, pairs.where(newer).select("id", *ORDER, f"_{DATE}"), f"{path}/changes")
        days = changes.select(F.explode(F.array(DATE, f"_{DATE}")).alias(DATE)).where(f"{DATE} is not null").distinct()
        kept = old.join(days, DATE, "left_semi").join(changes.select("id"), "id", "left_anti")
        _write_dates(spark, kept.unionByName(changes.drop(f"_{DATE}")), f"{path}/orders")
        orders = spark.read.schema(SCHEMAS["orders"]).parquet(f"{path}/orders")
        money = F.avg("estimate_money").alias("estimate_money_mean")
        _write_dates(spark, orders.groupBy(*CELL_KEYS).agg(F.count("*").alias("demand_count"), money), f"{path}/cube")
        folders = orders.select(F.col(DATE).cast("string").alias("day")).distinct().withColumn("folder", F.lit(path))
        zones = rows.select(F.explode(F.array(START, END)).alias("location"), dic.first_hour(rows).alias("_hour"))
        if state:
            unchanged = spark.read.parquet(f"{state}/dates").join(days.select(F.col(DATE).cast("string").alias("day")), "day", "left_anti")
            folders = folders.unionByName(unchanged)
            codes = dic.extended(spark.read.parquet(f"{state}/zones"), zones)
        else:
            codes = dic.dictionary(zones, "location", "location_id")
        written(spark, codes, f"{path}/zones")
        written(spark, folders.coalesce(1), f"{path}/dates")

    key = cache_key(batch=name, input=input_version(rows), before=state)
    return saved_attempt(spark, f"{base}/batches", key, save)


def compared_states(spark: SparkSession, before: str | None, after: str) -> DataFrame:
    """Every cell with orders in either state: zone codes, demand before and after, and the mean fare after."""
    old = read_dates(spark, before, "cube").select(*CELL_KEYS, F.col("demand_count").alias("demand_before"))
    cells = old.join(read_dates(spark, after, "cube"), CELL_KEYS, "full").na.fill(0, ["demand_before", "demand_count"])
    zones = spark.read.parquet(f"{after}/zones")
    for zone, code in ((START, "start_code"), (END, "end_code")):
        cells = cells.join(zones.select(F.col("location").alias(zone), F.col("location_id").alias(code)), zone)
    return cells.select(*CELL_KEYS, "start_code", "end_code", "demand_before", "demand_count", "estimate_money_mean")


def refresh_demand_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the demand tables from the first trip batch, apply the later ones, and compare what the last one changed."""
    base = out_dir or new_work_dir(spark, "refresh_demand_tables")
    trips = tables.trips(spark, data_dir)
    before = state = None
    for name in sorted(r.batch for r in trips.select("batch").where("batch is not null").distinct().collect()):
        before, state = state, apply_batch(spark, base, trips, state, name)
    if state is None:
        raise ValueError(f"no trip batch in {data_dir}")
    return compared_states(spark, before, state)


REFRESH_DEMAND_TABLES_SQL = """
WITH v AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(estimate_money) THEN estimate_money END AS estimate_money) FROM trips
  WHERE id IS NOT NULL AND create_date IS NOT NULL AND create_hour BETWEEN 0 AND 23
    AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL
),
w AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY batch DESC, create_date DESC, create_hour DESC, start_geo_id DESC, end_geo_id DESC, estimate_money DESC NULLS LAST
  ) = 1
),
b AS (
  SELECT * FROM v WHERE batch = '2017-07' QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY create_date DESC, create_hour DESC, start_geo_id DESC, end_geo_id DESC, estimate_money DESC NULLS LAST
  ) = 1
),
c AS (SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS n, avg(estimate_money) AS m FROM w GROUP BY ALL),
d AS (SELECT create_date, create_hour, start_geo_id, end_geo_id, count(*) AS n FROM b GROUP BY ALL)
SELECT create_date, create_hour, start_geo_id, end_geo_id, coalesce(d.n, 0) AS demand_before, coalesce(c.n, 0) AS demand_count,
       c.m AS estimate_money_mean
FROM c FULL JOIN d USING (create_date, create_hour, start_geo_id, end_geo_id)
"""
