"""Declared schemas of the input tables and their readers.

Every reader applies a declared schema instead of inferring one, and converts NaN in the
estimate columns to null, so that averages, comparisons and ceilings skip missing values the way
the analytics expect (NaN compares above every number in Spark and ``ceil(NaN)`` is 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shorthand names of the cell key columns.
DATE, HOUR, START, END = "create_date", "create_hour", "start_geo_id", "end_geo_id"
CELL_KEYS = [DATE, HOUR, START, END]
ROUTE_KEYS = [START, END]
ESTIMATES = ["estimate_money", "estimate_distance", "estimate_term"]

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("create_hour", T.IntegerType()),
        T.StructField("start_geo_id", T.StringType()),
        T.StructField("end_geo_id", T.StringType()),
        T.StructField("estimate_money", T.DoubleType()),
        T.StructField("estimate_distance", T.DoubleType()),
        T.StructField("estimate_term", T.DoubleType()),
        T.StructField("batch", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.LongType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("create_hour", T.IntegerType()),
        T.StructField("start_geo_id", T.StringType()),
        T.StructField("end_geo_id", T.StringType()),
    ]
)

# The ten facility categories of the points-of-interest table, in table order.
POI_CATEGORIES = [
    "gas_station",
    "supermarket",
    "residence",
    "metro",
    "bus_station",
    "caffe",
    "restaurant",
    "atm",
    "office_building",
    "hotel",
]
POI_COUNTS = [f"{c}_cnt" for c in POI_CATEGORIES]

POI_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType())]
    + [
        field
        for c in POI_CATEGORIES
        for field in (T.StructField(c, T.StringType()), T.StructField(f"{c}_cnt", T.IntegerType()))
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [T.StructField("create_date", T.StringType()), T.StructField("holiday", T.IntegerType())]
)

ZONE_GROUPS_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("cluster", T.IntegerType())]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("create_date", T.DateType()),
        T.StructField("create_hour", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("condition", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "poi": POI_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "zone_groups": ZONE_GROUPS_SCHEMA,
    "weather": WEATHER_SCHEMA,
}


def nan_to_null(c: str | Column) -> Column:
    """The value, or null where it is NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name == "trips":
        df = df.withColumns({c: nan_to_null(c) for c in ESTIMATES})
    return df


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips as delivered, with NaN estimates."""
    return spark.read.schema(TRIPS_SCHEMA).parquet(table_path(data_dir, "trips"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def poi(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "poi")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_groups")
