"""Training features against statistics fitted on the earlier dates alone, and recent demand against SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.operators import features as FT
from ridecast.operators import running as R
from ridecast.plans import training as PT
from ridecast.sources.files import written
from ridecast.sources.tables import CELL_KEYS

from conftest import assert_frames_match, assert_matches_sql


@pytest.fixture(scope="module")
def cells(spark, odd, tmp_path_factory):
    """The demand cube of the odd tables with calendar and cluster columns."""
    cal = PT.dim.holiday_calendar(PT.tables.holidays(spark, odd))
    cube = PT.C.demand_cube(PT.tables.trips(spark, odd))
    return written(spark, FT.with_attributes(cube, cal, PT.tables.zone_groups(spark, odd)), str(tmp_path_factory.mktemp("c") / "cells"))


def test_features_equal_those_fitted_on_earlier_dates(spark, odd, cells):
    got = PT.leak_free_training_table(spark, odd).persist()
    assert got.count() == cells.count() and len(R.FEATURES) == 37 and len(got.columns) == 45
    first = cells.agg(F.min("create_date")).first()[0]
    assert got.where(F.col("create_date") == first).select(F.count_if(F.coalesce(*[F.col(c).cast("double") for c in R.FEATURES]).isNotNull())).first()[0] == 0
    for day in ("2017-07-03", "2017-07-22", "2017-08-31"):
        target = cells.where(F.col("create_date") == day)
        expected = FT.feature_matrix(cells.where(F.col("create_date") < day), target)
        columns = [*CELL_KEYS, FT.Y, FT.HOL, FT.DOW, FT.HC, *R.FEATURES]
        assert target.count() > 50
        assert_frames_match(got.where(F.col("create_date") == day), expected.select(columns).toPandas())


def test_more_cells_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "CELLS_PER_TASK", 10)
    values = ["create_hour", FT.HOL, FT.DOW, FT.HC, FT.Y, "estimate_money_mean", "estimate_distance_mean", "estimate_term_mean"]
    rows = [(f"s{i}", f"e{i}", dt.date(2017, 7, 1 + i % 9), *[i % 7] * len(values)) for i in range(1000)]
    cells = spark.createDataFrame(rows, ["start_geo_id", "end_geo_id", "create_date", *values])
    assert R.route_features(cells).rdd.getNumPartitions() == 100


def test_orders_of_one_date_change_no_feature_up_to_it(cells):
    changed = cells.withColumn(FT.Y, F.when(F.col("create_date") == "2017-07-20", F.col(FT.Y) + 50).otherwise(F.col(FT.Y)))
    before, after = (R.leak_free_features(c).select(*CELL_KEYS, *R.FEATURES).where("create_date <= '2017-07-21'").persist() for c in (cells, changed))
    until = "create_date <= '2017-07-20'"
    assert before.where(until).exceptAll(after.where(until)).count() == 0
    assert before.exceptAll(after).count() > 0


def test_matrix_equals_its_families(spark, cells):
    """The nested route and cluster tables give what each family gives by itself."""
    history, target = cells.where("create_date < '2017-08-10'"), cells.where("create_date = '2017-08-10'").drop("estimate_money_mean")
    matrix = FT.feature_matrix(history, target).persist()
    for family in (FT.FARE_BY_HOUR, FT.ROUTE_STATS, FT.CLUSTER_STATS, FT.HOLIDAY_ROUTE, FT.WEEKDAY_ROUTE, FT.HOUR_CLUSTER, FT.DAYPART_ROUTE):
        columns = [*CELL_KEYS, *family.columns]
        assert_frames_match(matrix.select(columns), FT.attach_family(history, target, family).select(columns).toPandas())


def test_routes_are_looked_up_in_one_shuffle_of_the_target(spark, cells, tmp_path):
    tables = {name: (keys, written(spark, t, str(tmp_path / name))) for name, (keys, t) in FT.statistics(cells).items()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = max(sum(f.stat().st_size for f in (tmp_path / n).glob("*")) for n in tables if n != "routes")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(small))  # routes are too many to broadcast
    try:
        plan = FT.with_statistics(cells, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # the target and the routes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recent_demand_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(PT.recent_demand_features(spark, data_dir), PT.RECENT_DEMAND_FEATURES_SQL, data_dir)
