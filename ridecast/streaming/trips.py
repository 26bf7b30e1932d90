"""Streaming cell counts, order deduplication and zone departures.

Trip files are read with ``readStream`` and aggregated by Structured Streaming itself, whose state is kept beside
the stream's progress in its checkpoint folder. The state is the result: it is read back as a table. A restart goes
on from the last finished micro-batch, so no row is lost or counted twice; no watermark is set, so late rows count
whenever they arrive. Spark merges and removes old state files, so that a read costs the same after ten or ten
thousand micro-batches.

State holds one row per key (cell, order id, or zone, hour and rider), spread over the shuffle partitions of the first
run. For more keys than executors have memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider before the first run and for every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators.cells import keyed_rows
from ridecast.sources.tables import CELL_KEYS, DATE, HOUR, START, TRIPS_SCHEMA


def trip_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """Trip rows from the files at ``path`` as a stream in file order, with the time ``arrived`` of their file
    and their ``position`` in it.

    Every micro-batch costs a round of tasks over the whole state, so it takes many files where many wait."""
    files = spark.readStream.schema(TRIPS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    place = {"arrived": F.col("_metadata.file_modification_time"), "position": F.col("_metadata.row_index")}
    return files.withColumns(place)


def keep_current(counts: DataFrame, checkpoint: str) -> DataFrame:
    """Bring the streaming aggregation ``counts`` up to date with the files present now, and return its state:
    keys and aggregates."""
    query = counts.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return counts.sparkSession.read.format("statestore").load(checkpoint).select("key.*", "value.*")


def cell_counts(trips: DataFrame, checkpoint: str) -> DataFrame:
    """Orders per cell so far."""
    state = keep_current(keyed_rows(trips).groupBy(*CELL_KEYS).count(), checkpoint)
    return state.withColumnRenamed("count", "demand_count")


def deduplicated_orders(trips: DataFrame, checkpoint: str) -> DataFrame:
    """One row per order id: the columns of its first arrival and the number of copies seen.

    The first arrival is in the earliest micro-batch, there in the oldest file, and there the first row."""
    columns = [DATE, HOUR, START, "end_geo_id", "batch"]
    rows = trips.where(F.col("id").isNotNull()).withColumn("seen", F.current_timestamp())
    orders = rows.groupBy("id").agg(F.min(F.struct("seen", "arrived", "position", *columns)), F.count("*"))
    state = keep_current(orders, checkpoint)
    return state.select("id", *[f"min.{c}" for c in columns], F.col("count").alias("copies"))


def zone_departures(trips: DataFrame, checkpoint: str) -> DataFrame:
    """Per event hour and origin zone: departures and distinct riders."""
    hour = [DATE, HOUR, START]
    state = keep_current(keyed_rows(trips, hour).groupBy(*hour, "member_id").count(), checkpoint)
    return state.groupBy(*hour).agg(F.sum("count").alias("departures"), F.count_distinct("member_id").alias("distinct_members"))
