"""Sampling, profiling and approximate summaries: SQL where exact, laws and bounds elsewhere."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.operators import bootstrap as BS
from ridecast.operators import cells as C
from ridecast.operators import profiling as PR
from ridecast.plans import analysis as A
from ridecast.plans import weather as W
from ridecast.sources import tables

from conftest import assert_matches_sql, data_root, duck

CASES = [
    (A.request_hour_quotas, A.REQUEST_HOUR_QUOTAS_SQL),
    (A.train_holdout_split, A.TRAIN_HOLDOUT_SPLIT_SQL),
    (A.column_profile, A.COLUMN_PROFILE_SQL),
    (A.missingness, A.MISSINGNESS_SQL),
    (A.correlation_matrix, A.CORRELATION_MATRIX_SQL),
    (A.demand_histogram, A.DEMAND_HISTOGRAM_SQL),
    (A.estimate_histograms, A.ESTIMATE_HISTOGRAMS_SQL),
    (A.column_skew, A.COLUMN_SKEW_SQL),
    (A.demand_means_by_category, A.DEMAND_MEANS_BY_CATEGORY_SQL),
    (A.demand_density_by_group, A.DEMAND_DENSITY_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, tol=1e-6)


def test_train_share_within_bound(spark, sf01):
    df = A.train_holdout_split(spark, sf01)
    n = df.count()
    train = df.where("part = 'train'").count()
    assert abs(train / n - 0.8) <= 3 * math.sqrt(0.8 * 0.2 / n)


def test_sample_trips_size_and_repeatable(spark, odd):
    n_rows = tables.trips(spark, odd).count()
    s1 = A.sample_trips(spark, odd, n=1000, seed=3)
    s2 = A.sample_trips(spark, odd, n=1000, seed=3)
    r1 = s1.collect()
    assert len(r1) == 1000
    assert sorted(map(str, r1)) == sorted(map(str, s2.collect()))
    assert A.sample_trips(spark, odd, n=n_rows + 10, seed=3).count() == n_rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_members_bounds(spark, scale):
    data_dir = f"{data_root()}/{scale}"
    got = A.approx_distinct_members_by_zone(spark, data_dir).toPandas()
    exact = duck(data_dir).execute(
        "SELECT create_date, start_geo_id, count(*) AS orders, count(DISTINCT member_id) AS m FROM trips "
        "WHERE start_geo_id IS NOT NULL AND member_id IS NOT NULL GROUP BY ALL"
    ).df()
    exact["create_date"] = exact["create_date"].astype(str)
    got["create_date"] = got["create_date"].astype(str)
    j = got.merge(exact, on=["create_date", "start_geo_id"])
    assert len(j) == len(exact) == len(got)
    assert (j["members"] <= j["orders_x"]).all()
    within = (abs(j["members"] - j["m"]) <= 0.05 * j["m"]).mean()
    assert within >= 0.95


def test_approx_quantile_rank_bounds(spark, sf01):
    got = {(r.start_geo_id, r.end_geo_id): r for r in A.approx_route_demand_quantiles(spark, sf01).collect()}
    cells = C.demand_counts(tables.trips(spark, sf01)).groupBy("start_geo_id", "end_geo_id").agg(
        F.sort_array(F.collect_list("demand_count")).alias("ys")
    )
    for r in cells.collect():
        g = got[(r.start_geo_id, r.end_geo_id)]
        ys = r.ys
        assert g.cells == len(ys)
        tol = max(1, 0.01 * len(ys))
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, y in enumerate(ys) if y == v]
            assert ranks, (r, v)
            assert min(abs(k - q * len(ys)) for k in ranks) <= tol + 1


def test_heavy_routes(spark, sf01):
    got = {(r[0], r[1]): r[2] for r in A.approx_heavy_routes(spark, sf01).collect()}
    exact = duck(sf01).execute(
        "WITH t AS (SELECT * FROM trips WHERE create_date IS NOT NULL AND create_hour IS NOT NULL AND "
        "start_geo_id IS NOT NULL AND end_geo_id IS NOT NULL) SELECT start_geo_id, end_geo_id, count(*) AS c, "
        "(SELECT count(*) FROM t) AS n FROM t GROUP BY ALL"
    ).fetchall()
    for s, e, c, n in exact:
        if c >= 0.01 * n:
            assert (s, e) in got and abs(got[(s, e)] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (s, e) not in got


def test_hand_worked_profiles(spark):
    df = spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (10.0, 1.0)], "v double, k double")
    h = {r.bin: r["count"] for r in PR.histogram(df, "v", 2).collect()}
    assert h == {1: 1, 2: 2}
    corr = {(r.x, r.y): r.r for r in PR.correlation_matrix(df, ["v", "k"]).collect()}
    assert corr[("v", "k")] is None and corr[("v", "v")] == pytest.approx(1.0)
    sk = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "y double")
    assert PR.skewness(sk, "y").first()["skew"] == pytest.approx(1.763633, rel=1e-6)
    assert PR.skewness(df, "k").first()["skew"] == 0.0


def test_skewness_shuffles_sums_not_values(spark):
    """Values are summed up before the few variable names are joined, so no task gets all values of a variable."""
    got = PR.skewness(spark.range(10).selectExpr("double(id) as a", "double(null) as b"), "a", "b")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    assert {(r.variable, r.n, r.skew) for r in got.collect()} == {("a", 10, 0.0), ("b", 0, None)}


def test_bootstrap_interval_holds_the_exact_one(spark):
    """Against resampling all rows themselves, and in a group of a single row."""
    rng = np.random.default_rng(4)
    y = rng.geometric(0.3, 300)
    group = np.where(np.arange(300) < 120, 1, 2)
    df = spark.createDataFrame([(int(g), int(v)) for g, v in zip(group, y)] + [(3, 7), (None, 5)], "g int, y int")
    got = {r.value: r for r in BS.bootstrap_means(df.repartition(4), ["g"], "y").collect()}
    picks = rng.integers(0, 300, (20_000, 300))
    for g in (1, 2):
        inside = group[picks] == g
        means = (y[picks] * inside).sum(1) / inside.sum(1)
        low, high = np.quantile(means, [[0.005, 0.06], [0.94, 0.995]])
        assert low[0] <= got[g].lower <= low[1] and high[0] <= got[g].upper <= high[1]
        assert got[g].mean == pytest.approx(y[group == g].mean()) and got[g].n == (group == g).sum()
    assert tuple(got[3])[2:] == (1, 7.0, 7.0, 7.0) and set(got) == {1, 2, 3}
    again = BS.bootstrap_means(df.repartition(2), ["g"], "y")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.values()))


def test_bootstrap_means_cover_all_cells(spark, odd):
    got = A.bootstrap_demand_means(spark, odd).toPandas()
    cells = C.demand_counts(tables.trips(spark, odd)).count()
    assert set(got.attribute) == {"create_hour", "day_of_week", "holiday", "hour_cls", "start_cluster", "end_cluster"}
    assert got[got.attribute == "create_hour"].n.sum() == cells
    assert ((got.lower <= got["mean"]) & (got["mean"] <= got.upper)).all()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weather_effect_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(W.weather_demand_effect(spark, data_dir), W.WEATHER_DEMAND_EFFECT_SQL, data_dir)


def test_heavy_routes_within_bounds(spark, odd):
    orders = C.keyed_rows(tables.trips(spark, odd)).groupBy("start_geo_id", "end_geo_id").count().collect()
    exact, n = {(r[0], r[1]): r[2] for r in orders}, sum(r[2] for r in orders)
    got = {(r[0], r[1]): r[2] for r in A.approx_heavy_routes(spark, odd).collect()}
    assert set(got) >= {k for k, v in exact.items() if v >= 0.01 * n}
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
