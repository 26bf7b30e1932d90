"""Dictionaries are dense and reversible; encoders keep every row; calendar lookups match SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ridecast.operators import dictionaries as dic
from ridecast.plans import calendar as cal
from ridecast.plans import encoding as enc
from ridecast.sources import tables

from conftest import assert_matches_sql


def _assert_dense(d, value_col, code_col, expected_values):
    rows = d.collect()
    codes = sorted(r[code_col] for r in rows)
    assert codes == list(range(len(rows)))
    values = [r[value_col] for r in rows]
    assert len(set(values)) == len(values)
    assert set(values) == set(expected_values)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_dictionaries_dense(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trips = tables.trips(spark, data_dir)
    reqs = tables.requests(spark, data_dir)
    zones = {r[0] for r in dic.zone_values(trips, reqs).select('location').distinct().collect()}
    _assert_dense(enc.location_dictionary(spark, data_dir), "location", "location_id", zones)
    ids = {r[0] for r in trips.select("id").distinct().collect()}
    _assert_dense(enc.order_id_dictionary(spark, data_dir), "id", "id_new", ids)
    drivers = {r[0] for r in trips.select("driver_id").distinct().collect()}
    assert None in drivers or folder == "sf01"
    _assert_dense(enc.driver_dictionary(spark, data_dir), "driver_id", "driver_id_new", drivers)
    members = {r[0] for r in trips.select("member_id").distinct().collect()}
    _assert_dense(enc.member_dictionary(spark, data_dir), "member_id", "member_id_new", members)


def test_small_bucket_count_still_dense(spark):
    df = spark.createDataFrame([(f"v{i}",) for i in range(500)] + [(None,)], "v string")
    d = dic.dictionary(df, "v", "code", buckets=3)
    _assert_dense(d, "v", "code", {f"v{i}" for i in range(500)} | {None})


def test_driver_codes_null_is_a_value(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("c",)], "driver_id string")
    d = dic.driver_dictionary(df)
    enc_df = dic.encode_column(df, "driver_id", d, "driver_id", "driver_id_new")
    codes = [r[0] for r in enc_df.collect()]
    assert len(codes) == 5 and None not in codes
    assert sorted(set(codes)) == [0, 1, 2, 3]


def test_prepare_encoded_trips_laws(spark, odd, tmp_path):
    out = enc.prepare_encoded_trips(spark, odd, out_dir=str(tmp_path / "enc"))
    raw = tables.trips(spark, odd)
    assert out.count() == raw.count()
    assert out.columns == raw.columns
    # two rows share a code exactly when their raw values are equal (null equal to null)
    for c in ["id", "driver_id", "member_id", "start_geo_id", "end_geo_id"]:
        n_raw = raw.select(c).distinct().count()
        n_enc = out.select(c).distinct().count()
        assert n_raw == n_enc, c
        assert out.where(F.col(c).isNull()).count() == 0, c
    poi = spark.read.parquet(str(tmp_path / "enc" / "poi_encoded"))
    assert poi.count() == tables.poi(spark, odd).count()
    reqs = spark.read.parquet(str(tmp_path / "enc" / "requests_encoded"))
    assert reqs.where(F.col("start_geo_id").isNull() | F.col("end_geo_id").isNull()).count() == 0


def test_encode_poi_keeps_rows(spark, sf01):
    out = enc.encode_poi(spark, sf01)
    assert out.count() == tables.poi(spark, sf01).count()
    assert out.columns == ["location_id", *tables.POI_COUNTS]


@pytest.mark.parametrize(
    "job,sql",
    [
        (cal.holiday_calendar, cal.HOLIDAY_CALENDAR_SQL),
        (cal.cell_calendar_attributes, cal.CELL_CALENDAR_ATTRIBUTES_SQL),
        (cal.request_clusters, cal.REQUEST_CLUSTERS_SQL),
    ],
    ids=["holiday_calendar", "cell_calendar_attributes", "request_clusters"],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_calendar_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_codes_follow_first_appearance(spark, odd):
    trips = tables.trips(spark, odd)
    hours = trips.groupBy("member_id").agg(F.min(F.struct("create_date", "create_hour")).alias("first"))
    rows = hours.join(enc.member_dictionary(spark, odd), "member_id").orderBy("member_id_new").collect()
    assert [r.first for r in rows] == sorted(r.first for r in rows) and len(rows) > 100


def test_new_rows_only_add_codes(spark, odd):
    trips = tables.trips(spark, odd)
    july = dic.order_id_dictionary(trips.where("batch = '2017-07'")).persist()
    both = dic.extended(july, trips)
    assert july.exceptAll(both).count() == 0
    _assert_dense(both, "id", "id_new", {r[0] for r in trips.select("id").distinct().collect()})
    assert both.exceptAll(july).count() > 0 and dic.extended(both, trips).exceptAll(both).count() == 0


def test_zones_are_encoded_before_the_large_keys(spark, capsys):
    """A shuffle for ids, riders or drivers then carries codes of the zones, not their text."""
    names = {"location": "location_id", "id": "id_new", "member_id": "member_id_new", "driver_id": "driver_id_new"}
    codes = {k: spark.createDataFrame([("a", 0)], f"{k} string, {code} long") for k, code in names.items()}
    trips = spark.createDataFrame([("a",) * 5], "id string, driver_id string, member_id string, start_geo_id string, end_geo_id string")
    encoded = dic.encode_trips(trips, codes["location"], codes["id"], codes["member_id"], codes["driver_id"])
    assert [tuple(r) for r in encoded.collect()] == [(0,) * 5]
    encoded.explain(True)
    last_to_first = re.findall(r"Join LeftOuter, \((\w+)#\d+L? <=> _v", capsys.readouterr().out)[:5]
    assert set(last_to_first[3:]) == {"start_geo_id", "end_geo_id"}
