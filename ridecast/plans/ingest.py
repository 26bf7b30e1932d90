"""Load delivered trip batches into one clean, restartable trip table.

Layout under the output folder::

    staged/<load>/data/<attempt>      rows as delivered, with the reason why a row is invalid
    staged/<load>/commits/<attempt>   marker written after them
    clean/<key>/data/<attempt>        the upserted table, partitioned by date

A load is identified by the files it reads, so loading the same files twice finds the committed load and
changes nothing. All batches in them are checked in one scan. A load that stopped before its marker is never
read; the next run writes a new attempt. The clean table is keyed by the set of committed loads, so a re-run
over the same loads returns the same saved table, and a stop half way through leaves the previous one
untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import ingest as IG
from ridecast.session import new_work_dir
from ridecast.sources import tables
from ridecast.sources.files import cache_key, committed_paths, input_version, saved_path


def load_batches(spark: SparkSession, out_dir: str, path: str) -> str:
    """Stage the delivered files at ``path``; a load already committed is reused. Returns the staged path."""
    rows = spark.read.schema(tables.TRIPS_SCHEMA).parquet(path)
    load = cache_key(kind="load", input=input_version(rows))
    return saved_path(spark, f"{out_dir}/staged", load, lambda: rows.withColumn("reason", IG.invalid_reason(rows)))


def staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all committed loads, with the reason why a row is invalid, or null."""
    paths = committed_paths(spark, f"{out_dir}/staged/*")
    if not paths:
        raise ValueError(f"no committed load under {out_dir}")
    return spark.read.parquet(*paths)


def upsert_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table over every committed load: one row per id, latest batch winning."""
    staged = staged_rows(spark, out_dir)
    key = cache_key(kind="clean", loads=committed_paths(spark, f"{out_dir}/staged/*"))

    def build() -> DataFrame:
        valid = staged.where("reason is null").drop("reason")
        return IG.latest_per_id(valid.withColumns({c: tables.nan_to_null(c) for c in tables.ESTIMATES}))

    clean = spark.read.schema(tables.TRIPS_SCHEMA).parquet(saved_path(spark, f"{out_dir}/clean", key, build, [tables.DATE]))
    return clean.select(*tables.TRIPS_SCHEMA.names)


def ingest_trip_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every batch of the trips table, then upsert them into the clean table."""
    out = out_dir or new_work_dir(spark, "ingest_trip_batches")
    load_batches(spark, out, tables.table_path(data_dir, "trips"))
    return upsert_clean(spark, out)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid rows of all committed loads, as delivered, with their reasons."""
    return staged_rows(spark, out_dir).where(F.col("reason").isNotNull())
