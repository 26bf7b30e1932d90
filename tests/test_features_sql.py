"""Per-request feature jobs against the SQL that states their results, and the feature matrix laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridecast.operators import features as FT
from ridecast.plans import features as P

from conftest import assert_matches_sql

CASES = [
    (P.feat_fare_by_hour, P.FEAT_FARE_BY_HOUR_SQL),
    (P.feat_fare_by_weekday, P.FEAT_FARE_BY_WEEKDAY_SQL),
    (P.feat_route_distance_term, P.FEAT_ROUTE_DISTANCE_TERM_SQL),
    (P.feat_route_stats, P.FEAT_ROUTE_STATS_SQL),
    (P.feat_cluster_stats, P.FEAT_CLUSTER_STATS_SQL),
    (P.feat_hour_route, P.FEAT_HOUR_ROUTE_SQL),
    (P.feat_weekday_route, P.FEAT_WEEKDAY_ROUTE_SQL),
    (P.feat_holiday_route, P.FEAT_HOLIDAY_ROUTE_SQL),
    (P.feat_holiday_hour_route, P.FEAT_HOLIDAY_HOUR_ROUTE_SQL),
    (P.feat_hour_cluster, P.FEAT_HOUR_CLUSTER_SQL),
    (P.feat_daypart_route, P.FEAT_DAYPART_ROUTE_SQL),
    (P.feat_route_share, P.FEAT_ROUTE_SHARE_SQL),
    (P.feat_cluster_share, P.FEAT_CLUSTER_SHARE_SQL),
    (P.feat_hour_zone_rate, P.FEAT_HOUR_ZONE_RATE_SQL),
    (P.feat_hour_cluster_rate, P.FEAT_HOUR_CLUSTER_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feature_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_matrix_columns_and_rows(spark, odd):
    m = P.feature_matrix(spark, odd)
    assert set(FT.FEATURE_COLUMNS) < set(m.columns)
    assert len(FT.FEATURE_COLUMNS) == 43
    frames = {r.frame: r["count"] for r in m.groupBy("frame").count().collect()}
    assert frames["request"] == spark.read.parquet(f"{odd}/requests.parquet").count()
    assert frames["history"] == P.C.demand_cube(P.tables.trips(spark, odd)).count()


def test_predictor_profiles():
    assert len(FT.predictor_names("online")) == 43
    assert len(FT.predictor_names("offline")) == 44
    assert len(FT.predictor_names("notebook")) == 28
    assert FT.predictor_names("online")[:5] == ["create_hour", "start_geo_id", "end_geo_id", "holiday", "dayOfWeek"]
    assert FT.predictor_names("online")[22] == "demand_count_h_avg"


def test_select_predictors_raises_on_missing(spark):
    df = spark.createDataFrame([(1, 2)], "create_hour int, start_geo_id int")
    with pytest.raises(ValueError):
        FT.select_predictors(df, "online")


def test_hand_worked_rates(spark):
    # one hour; A->B 2 orders, C->B 6 orders; A and C share a cluster
    hist = spark.createDataFrame(
        [("2017-07-03", 8, "A", "B", 2), ("2017-07-03", 8, "C", "B", 6)],
        "d string, create_hour int, start_geo_id string, end_geo_id string, demand_count long",
    ).withColumn("create_date", F.to_date("d"))
    groups = spark.createDataFrame([("A", 1), ("C", 1), ("B", 2)], "location string, cluster int")
    h = FT.with_attributes(hist, None, groups)
    zone = FT.hour_zone_rates(h, h).where("start_geo_id = 'A'").first()
    assert zone["demand_count_start_h_rate"] == pytest.approx(2 / 2.01)
    cl = FT.hour_cluster_rates(h, h).where("start_geo_id = 'A'").first()
    assert cl["demand_count_start_h_rate"] == pytest.approx(2 / 4.01)


def test_hand_worked_shares(spark):
    hist = spark.createDataFrame(
        [("A", "B", 6), ("A", "C", 2), ("D", "B", 4)], "start_geo_id string, end_geo_id string, demand_count long"
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in FT.route_shares(hist).collect()}
    assert got[("A", "B")] == pytest.approx((0.75, 0.6))
    assert got[("A", "C")] == pytest.approx((0.25, 1.0))
    assert got[("D", "B")] == pytest.approx((1.0, 0.4))


def test_hand_worked_stat4(spark):
    hist = spark.createDataFrame(
        [(8, "A", "B", y) for y in (1, 2, 3, 10)], "create_hour int, start_geo_id string, end_geo_id string, demand_count long"
    )
    r = FT.fit(hist, FT.HOUR_ROUTE).first()
    assert r["demand_count_h_avg"] == pytest.approx(4.0)
    assert r["demand_count_h_median"] == pytest.approx(2.5)
    assert r["demand_count_h_max"] == 10
    assert r["demand_count_h_std"] == pytest.approx(4.082483, rel=1e-6)
