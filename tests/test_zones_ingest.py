"""Zone profiles and clustering, the GBK CSV round trip, and restartable batch ingestion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridecast.operators import ingest as IG
from ridecast.operators import zones as Z
from ridecast.plans import ingest as PI
from ridecast.plans import zones as PZ
from ridecast.sources import tables
from ridecast.sources.files import input_version, read_csv, write_csv, written

from conftest import assert_frames_match, assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_poi_profile_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(PZ.poi_profile(spark, data_dir), PZ.POI_PROFILE_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_poi_gbk_roundtrip_is_unchanged(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    back = PZ.poi_label_csv_roundtrip(spark, data_dir, out_dir=str(tmp_path / "csv"))
    assert_frames_match(back, duck(data_dir).execute(PZ.POI_LABEL_CSV_ROUNDTRIP_SQL).df())


def test_gbk_label_reads_back(spark, tmp_path):
    # a made-up facility label in Chinese, with a null and an empty string
    df = spark.createDataFrame([("加油站", 1), (None, 2), ("", 3)], "label string, n int")
    path = str(tmp_path / "gbk")
    write_csv(df, path, encoding="GBK", null_token=PZ.NULL_TOKEN)
    back = read_csv(spark, path, df.schema, encoding="GBK", null_token=PZ.NULL_TOKEN)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_cluster_zones_laws(spark, odd, tmp_path):
    out = PZ.cluster_zones(spark, odd, out_dir=str(tmp_path / "clusters"))
    rows = out.collect()
    locs = [r.location for r in rows]
    assert len(locs) == len(set(locs))
    assert {r.cluster for r in rows} <= set(range(6))
    prof = Z.complete_profiles(PZ.poi_profile(spark, odd), tables.POI_COUNTS)
    assert len(rows) == prof.count()
    # equal profiles share a cluster
    joined = prof.join(out, "location").groupBy(*tables.POI_COUNTS).agg(F.countDistinct("cluster").alias("k"))
    assert joined.where("k > 1").count() == 0


def test_kmeans_recovers_separated_blobs(spark):
    rows = [(f"a{i}", 0.0 + i * 0.01, 0.0) for i in range(20)] + [(f"b{i}", 100.0 + i * 0.01, 100.0) for i in range(20)]
    df = spark.createDataFrame(rows, "location string, x double, y double")
    got = {r.location: r.cluster for r in Z.cluster_zones_with_distance(df, ["x", "y"], k=2, seed=1).collect()}
    assert len({got[f"a{i}"] for i in range(20)}) == 1
    assert len({got[f"b{i}"] for i in range(20)}) == 1
    assert got["a0"] != got["b0"]


def test_cluster_ids_are_real_keys(spark):
    rows = [("z0", 1.0), ("z2", 1.0), ("z5", 50.0)]
    df = spark.createDataFrame(rows, "location string, x double")
    got = Z.cluster_zones(df, ["x"], k=2, seed=1)
    assert sorted(r.location for r in got.collect()) == ["z0", "z2", "z5"]


def test_k4_distance_is_to_nearest_centre(spark, sf01):
    out = PZ.cluster_zones_k4(spark, sf01)
    assert out.where("distance < 0 OR distance IS NULL").count() == 0
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_ingest_latest_batch_wins_and_rerun_is_stable(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    clean = PI.ingest_trip_batches(spark, odd, out_dir=out)
    first = sorted(map(tuple, clean.collect()))
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    exp = duck(odd).execute(
        "SELECT count(DISTINCT id) FROM trips WHERE id IS NOT NULL AND create_date IS NOT NULL AND create_hour "
        "BETWEEN 0 AND 23 AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL"
    ).fetchall()[0][0]
    assert len(ids) == exp
    latest = dict(
        duck(odd).execute(
            "SELECT id, max(batch) FROM trips WHERE id IS NOT NULL AND create_date IS NOT NULL AND create_hour "
            "BETWEEN 0 AND 23 AND start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL GROUP BY id"
        ).fetchall()
    )
    assert all(r.batch == latest[r.id] for r in clean.select("id", "batch").collect())
    again = PI.ingest_trip_batches(spark, odd, out_dir=out)
    assert sorted(map(tuple, again.collect())) == first
    assert clean.where(F.isnan("estimate_money")).count() == 0


def test_validation_reasons(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", "2017-07-01", 3, "s", "e"), (None, "2017-07-01", 3, "s", "e"), ("c", "2017-07-01", 24, "s", "e")],
        "id string, d string, create_hour int, start_geo_id string, end_geo_id string",
    ).withColumn("create_date", F.to_date("d")).drop("d")
    reasons = [(r.id, r.reason) for r in df.withColumn("reason", IG.invalid_reason(df)).collect()]
    assert reasons == [("a", None), (None, "missing id"), ("c", "create_hour outside 0..23")]


def test_clean_table_keeps_the_column_order_and_quarantine_the_rest(spark, odd, tmp_path):
    clean = PI.ingest_trip_batches(spark, odd, out_dir=str(tmp_path))
    raw = tables.raw_trips(spark, odd)
    assert clean.columns == raw.columns
    valid = raw.where(IG.invalid_reason(raw).isNull())
    assert PI.quarantine(spark, str(tmp_path)).count() == raw.count() - valid.count()


def test_a_label_with_a_line_break_survives_the_csv(spark, tmp_path):
    # a made-up label in Chinese that holds a line break
    poi = spark.createDataFrame([("z", "加油\n站", 3)], "location string, gas_station string, gas_station_cnt int")
    full = poi.select(*[f.name if f.name in poi.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in tables.POI_SCHEMA])
    full.write.parquet(str(tmp_path / "poi.parquet"))
    assert PZ.poi_label_csv_roundtrip(spark, str(tmp_path), str(tmp_path / "out")).collect() == full.collect()


def test_input_version_changes_when_a_file_is_rewritten(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "a int").coalesce(1).write.parquet(path)
    before = input_version(spark.read.parquet(path))
    assert before == input_version(spark.read.parquet(path))
    spark.createDataFrame([(i,) for i in range(500)], "a int").coalesce(1).write.mode("overwrite").parquet(path)
    after = input_version(spark.read.parquet(path))
    assert after != before
    spark.createDataFrame([(1,)], "a int").coalesce(1).write.mode("append").parquet(path)
    assert input_version(spark.read.parquet(path)) not in (before, after)


def test_csv_keeps_outer_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" a ", "x\ny"), ("\tb", ""), (None, " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "t"), null_token="-")
    assert sorted(read_csv(spark, str(tmp_path / "t"), df.schema, null_token="-", multi_line=True).collect(), key=str) == sorted(df.collect(), key=str)


def test_an_empty_partitioned_table_reads_back_empty(spark, tmp_path):
    df = spark.createDataFrame([], "day date, n long")
    assert written(spark, df, str(tmp_path / "t"), ["day"]).collect() == []
