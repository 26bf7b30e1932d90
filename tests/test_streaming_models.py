"""Streaming jobs against batch results, restarts without double counting; model invariants."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridecast.sources import tables
from ridecast.streaming import trips as ST

from conftest import assert_frames_match, duck


def _arrive(spark, data_dir, batch, folder):
    """One delivery of trips: a single file, later than those before it."""
    trips = spark.read.parquet(tables.table_path(data_dir, "trips"))
    trips.where(F.col("batch") == batch).coalesce(1).write.parquet(folder)


@pytest.mark.parametrize("job", [ST.deduplicated_orders, ST.cell_counts, ST.zone_departures])
def test_waiting_files_are_taken_together(spark, odd, tmp_path, job):
    spark.read.parquet(tables.table_path(odd, "trips")).repartition(6).write.parquet(str(tmp_path / "src"))
    assert job(ST.trip_stream(spark, str(tmp_path / "src")), str(tmp_path / "checkpoint")).count() > 0
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 1


def test_first_arrival_of_an_order_wins(spark, tmp_path):
    """The same ids in two deliveries, in one run and over a restart."""
    rows = spark.createDataFrame([(f"i{i}",) for i in range(40)], "id string")

    def deliver(hour: int, ids, name: str):
        columns = {f.name: F.lit(None).cast(f.dataType) for f in tables.TRIPS_SCHEMA if f.name != "id"}
        out = ids.withColumns({**columns, "create_hour": F.lit(hour)}).select(*tables.TRIPS_SCHEMA.names)
        out.coalesce(1).write.parquet(str(tmp_path / "src" / name))

    def run():
        got = ST.deduplicated_orders(ST.trip_stream(spark, str(tmp_path / "src" / "*")), str(tmp_path / "checkpoint"))
        return {r.id: (r.create_hour, r.copies) for r in got.collect()}

    deliver(20, rows, "a")
    deliver(3, rows.union(rows), "b")
    assert set(run().values()) == {(20, 3)}
    deliver(1, rows.union(spark.createDataFrame([("new",)], "id string")), "c")
    got = run()
    assert got.pop("new") == (1, 1) and set(got.values()) == {(20, 4)} and len(got) == 40
