"""Points-of-interest profiles, zone clustering and the GBK CSV round trip of the POI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import zones as Z
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import read_csv, write_csv, written


def poi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.poi_profile(tables.poi(spark, data_dir), tables.POI_COUNTS)


def cluster_zones(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 2017, out_dir: str | None = None) -> DataFrame:
    """Zones grouped into ``k`` clusters by facility profile, written as the zone-to-cluster
    table that demand features read."""
    groups = Z.cluster_zones(poi_profile(spark, data_dir), tables.POI_COUNTS, k=k, seed=seed)
    return written(spark, groups, out_dir or new_work_dir(spark, "cluster_zones"))


def cluster_zones_k4(spark: SparkSession, data_dir: str, seed: int = 2017) -> DataFrame:
    return Z.cluster_zones_with_distance(poi_profile(spark, data_dir), tables.POI_COUNTS, k=4, seed=seed)


# Text written for a null field, so that null and the empty string stay apart in the file.
NULL_TOKEN = "\\N"


def poi_label_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the POI table as headered GBK CSV and read it back with the POI schema."""
    path = f"{out_dir or new_work_dir(spark, 'poi_csv')}/poi_gbk"
    write_csv(tables.poi(spark, data_dir), path, encoding="GBK", header=True, null_token=NULL_TOKEN)
    return read_csv(spark, path, tables.POI_SCHEMA, encoding="GBK", header=True, null_token=NULL_TOKEN, multi_line=True)


POI_PROFILE_SQL = (
    "SELECT location, "
    + ", ".join(f"avg({c}) AS {c}" for c in tables.POI_COUNTS)
    + " FROM poi GROUP BY location"
)

POI_LABEL_CSV_ROUNDTRIP_SQL = "SELECT * FROM poi"
