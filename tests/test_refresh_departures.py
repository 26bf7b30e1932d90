"""Tables revised by later batches against a rebuild, and next week's departures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.plans import departures as D
from ridecast.plans import refresh as RF
from ridecast.sources import tables
from ridecast.sources.tables import CELL_KEYS

from conftest import assert_frames_match, duck


def _folders(path):
    return sorted(path.glob("batches/*/data/*"), key=lambda p: p.stat().st_ctime)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refreshed_tables_equal_a_rebuild(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    got = RF.refresh_demand_tables(spark, data_dir, str(tmp_path)).persist()
    assert_frames_match(got.drop("start_code", "end_code"), duck(data_dir).execute(RF.REFRESH_DEMAND_TABLES_SQL).df())
    codes = {(r[0], r[1]) for pair in (("start_geo_id", "start_code"), ("end_geo_id", "end_code")) for r in got.select(*pair).collect()}
    assert sorted(c for _, c in codes) == list(range(len(codes))) and len({z for z, _ in codes}) == len(codes)
    july = {z for pair in ("start_geo_id", "end_geo_id") for z, in got.where("demand_before > 0").select(pair).collect()}
    assert {c for z, c in codes if z in july} == set(range(len(july)))
    files = len(list(tmp_path.rglob("*")))
    assert RF.refresh_demand_tables(spark, data_dir, str(tmp_path)).exceptAll(got).count() == 0
    assert len(list(tmp_path.rglob("*"))) == files  # applying the batches again writes nothing


def test_only_changed_dates_are_written(spark, tmp_path):
    def batch(name, rows):
        columns = {f.name: F.lit(None).cast(f.dataType) for f in tables.TRIPS_SCHEMA}
        named = spark.createDataFrame(rows, "id string, d string, create_hour int, start_geo_id string, estimate_money double")
        found = {"create_date": F.to_date("d"), "end_geo_id": F.lit("e"), "batch": F.lit(name)}
        out = named.withColumns({c: v for c, v in columns.items() if c not in named.columns} | found)
        out.select(*columns).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    first = batch("1", [("a", "2017-07-01", 1, "x", 1.0), ("b", "2017-07-02", 1, "x", 2.0), ("c", "2017-07-03", 1, "x", None)])
    # b moves to another day, which empties its first one; a is sent again unchanged
    later = batch("2", [("a", "2017-07-01", 1, "x", 1.0), ("b", "2017-07-04", 2, "y", 3.0)])
    state = RF.apply_batch(spark, str(tmp_path), first, None, "1")
    after = RF.apply_batch(spark, str(tmp_path), later, state, "2")
    assert [p.name for p in (tmp_path / after).glob("cube/day=*")] == ["day=2017-07-04"]
    rows = RF.compared_states(spark, state, after).orderBy(*CELL_KEYS).collect()
    assert [(r.create_date.day, r.start_code, r.demand_before, r.demand_count, r.estimate_money_mean) for r in rows] == [
        (1, rows[0].start_code, 1, 1, 1.0), (2, rows[0].start_code, 1, 0, None), (3, rows[0].start_code, 1, 1, None), (4, 2, 0, 1, 3.0)
    ]


def test_the_last_week_changes_none_of_its_forecasts(spark, odd, tmp_path):
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    late = F.col("create_date") >= "2017-08-25"
    spark.read.parquet(f"{odd}/holidays.parquet").write.parquet(str(tmp_path / "holidays.parquet"))
    trips.where(~late).union(trips.where(late).where("create_hour < 9")).write.parquet(str(tmp_path / "trips.parquet"))
    week = "create_date between '2017-08-25' and '2017-08-31'"
    one, other = (D.zone_departure_forecast(spark, d).where(week).drop("orders") for d in (odd, str(tmp_path)))
    assert other.count() > 0 and other.join(one, ["create_date", "create_hour", "start_geo_id", "forecast"], "left_anti").count() == 0
