"""Reports on what lookups, features and zone clusters cover, to run before a forecast is trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.functions.text import tidy
from ridecast.operators import cells as C
from ridecast.operators import dimensions as dim
from ridecast.operators import features as FT
from ridecast.plans.saved_forecast import TRAIN_START
from ridecast.plans.zones import cluster_zones
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import written
from ridecast.sources.tables import DATE, END, START

#: The lookup tables that each column of trips and requests refers to.
LOOKUPS = {START: ("poi", "zone_groups"), END: ("poi", "zone_groups"), DATE: ("holidays",)}


def _referred(source: DataFrame, name: str) -> DataFrame:
    """``source, source_column, value, n``: the distinct values of the columns that refer to lookups."""
    columns = [F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("value")) for c in LOOKUPS]
    rows = source.select(F.lit(name).alias("source"), F.inline(F.array(*columns)))
    return rows.groupBy("source", "source_column", "value").agg(F.count("*").alias("n"))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference from trips and requests to a lookup table: rows without a value, rows and distinct
    values that the lookup lacks, and how many of these rows differ by spelling only."""
    sources = {"trips": tables.trips(spark, data_dir), "requests": tables.requests(spark, data_dir)}
    references = spark.createDataFrame(
        [(s, column, lookup) for s in sources for column, lookups in LOOKUPS.items() for lookup in lookups],
        "source string, source_column string, lookup string",
    )
    days = dim.holiday_calendar(tables.holidays(spark, data_dir)).select(F.col(DATE).cast("string"))
    values = {
        "poi": tables.poi(spark, data_dir).select("location"),
        "zone_groups": tables.zone_groups(spark, data_dir).select("location"),
        "holidays": days,
    }
    entries = [df.toDF("value").distinct().select(F.lit(name).alias("lookup"), "value") for name, df in values.items()]
    known = entries[0].union(entries[1]).union(entries[2])
    similar = known.select("lookup", tidy(F.col("value")).alias("tidy")).distinct().withColumn("similar", F.lit(True))
    referred = _referred(sources["trips"], "trips").union(_referred(sources["requests"], "requests"))
    found = (
        referred.join(references, ["source", "source_column"])
        .withColumn("tidy", tidy(F.col("value")))
        .join(known.withColumn("known", F.lit(True)), ["lookup", "value"], "left")
        .join(similar, ["lookup", "tidy"], "left")
    )
    lacking = F.col("value").isNotNull() & F.col("known").isNull()
    counts = found.groupBy("source", "source_column", "lookup").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(lacking, F.col("n"))).alias("unmatched_rows"),
        F.count_if(lacking).alias("unmatched_values"),
        F.sum(F.when(lacking & F.col("similar"), F.col("n"))).alias("respelled_rows"),
    )
    return references.join(counts, references.columns, "left").na.fill(0)


def predictor_coverage(spark: SparkSession, data_dir: str, start: str = TRAIN_START) -> DataFrame:
    """Per predictor of each model profile: for how many requests it is missing, fitted on trips from
    ``start`` on. Unseen routes, hours, weekdays and clusters are what leaves features out."""
    calendar = dim.holiday_calendar(tables.holidays(spark, data_dir))
    groups = tables.zone_groups(spark, data_dir)
    cube = C.demand_cube(tables.trips(spark, data_dir)).where(F.col(DATE) >= F.to_date(F.lit(start)))
    history = written(spark, FT.with_attributes(cube, calendar, groups), new_work_dir(spark, "predictor_coverage"))
    features = FT.feature_matrix(history, FT.with_attributes(tables.requests(spark, data_dir), calendar, groups))
    profiles = [(profile, name) for profile in FT.PROFILE_SIZES for name in FT.predictor_names(profile)]
    missing = [F.count_if(F.col(name).isNull()).alias(name) for name in dict.fromkeys(name for _, name in profiles)]
    rows = [
        F.struct(F.lit(profile).alias("profile"), F.lit(name).alias("predictor"), F.col(name).alias("missing"))
        for profile, name in profiles
    ]
    counted = features.agg(F.count("*").alias("requests"), *missing).select("requests", F.inline(F.array(*rows)))
    share = F.try_divide(F.col("missing").cast("double"), F.col("requests"))
    return counted.select("profile", "predictor", "missing", share.alias("missing_share"))


def pair_agreement(zones: DataFrame) -> DataFrame:
    """How far two groupings of the same rows, ``given`` and ``fitted``, agree: one row of pair counts, the
    Rand index and the index adjusted for chance. An index without pairs to judge by is null.

    Rows are counted by group first, so pairs are never formed."""
    pairs = F.expr("n * (n - 1) div 2")
    counts = zones.cube("given", "fitted").agg(F.grouping_id().alias("level"), F.count("*").alias("n"))
    levels = {"same_both": 0, "same_given": 1, "same_fitted": 2, "pairs": 3}  # 1 leaves out fitted, 2 given
    sums = {name: F.sum(F.when(F.col("level") == level, pairs)) for name, level in levels.items()}
    sums["zones"] = F.sum(F.when(F.col("level") == 3, F.col("n")))
    found = counts.agg(*[F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()])
    chance = F.try_divide(F.col("same_given").cast("double") * F.col("same_fitted"), F.col("pairs"))
    return found.select(
        "zones", "pairs", "same_given", "same_fitted", "same_both",
        F.try_divide(F.expr("cast(pairs - same_given - same_fitted + 2 * same_both as double)"), F.col("pairs")).alias("rand_index"),
        F.try_divide(F.col("same_both") - chance, F.expr("(same_given + same_fitted) / 2") - chance).alias("adjusted_rand_index"),
    )


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the clusters fitted on points of interest line up with the given zone groups."""
    given = tables.zone_groups(spark, data_dir).groupBy("location").agg(F.min("cluster").alias("given"))
    fitted = cluster_zones(spark, data_dir).withColumnRenamed("cluster", "fitted")
    return pair_agreement(fitted.join(given, "location").dropna())


LOOKUP_GAPS_SQL = """
WITH refs AS (
  SELECT 'trips' AS source, unnest(['start_geo_id', 'end_geo_id', 'create_date']) AS source_column,
         unnest([start_geo_id, end_geo_id, create_date::VARCHAR]) AS v FROM trips
  UNION ALL
  SELECT 'requests', unnest(['start_geo_id', 'end_geo_id', 'create_date']),
         unnest([start_geo_id, end_geo_id, create_date::VARCHAR]) FROM requests
),
known AS (
  SELECT 'poi' AS lookup, location AS v FROM poi
  UNION SELECT 'zone_groups', location FROM zone_groups
  UNION SELECT 'holidays', coalesce(try_strptime(create_date, '%Y-%m-%d'), try_strptime(create_date, '%Y/%-m/%-d'))::DATE::VARCHAR
  FROM holidays
),
judged AS (
  SELECT source, source_column, lookup, v,
         v IS NOT NULL AND (lookup, v) NOT IN (SELECT (lookup, v) FROM known WHERE v IS NOT NULL) AS lacking,
         (lookup, lower(trim(v, ' '))) IN (SELECT (lookup, lower(trim(v, ' '))) FROM known WHERE v IS NOT NULL) AS respelled
  FROM refs JOIN (VALUES ('start_geo_id', 'poi'), ('start_geo_id', 'zone_groups'), ('end_geo_id', 'poi'),
                         ('end_geo_id', 'zone_groups'), ('create_date', 'holidays')) r(source_column, lookup) USING (source_column)
)
SELECT source, source_column, lookup, count(*) FILTER (v IS NULL) AS null_rows, count(*) FILTER (lacking) AS unmatched_rows,
       count(DISTINCT v) FILTER (lacking) AS unmatched_values, count(*) FILTER (lacking AND respelled) AS respelled_rows
FROM judged GROUP BY ALL
"""
