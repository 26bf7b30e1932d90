"""Lookup gaps, predictor coverage, cluster agreement and the decoding of encoded trips."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridecast.operators import features as FT
from ridecast.plans import coverage as PC
from ridecast.plans import encoding as PE
from ridecast.plans import features as PF
from ridecast.sources import tables

from conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lookup_gaps_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = PC.lookup_gaps(spark, data_dir)
    assert_matches_sql(found, PC.LOOKUP_GAPS_SQL, data_dir)
    assert found.count() == 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_predictor_coverage_agrees_with_single_features(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(r.profile, r.predictor): r for r in PC.predictor_coverage(spark, data_dir, start="2000-01-01").collect()}
    assert len(found) == sum(FT.PROFILE_SIZES.values())
    n = tables.requests(spark, data_dir).count()
    assert all(0 <= r.missing <= n and r.missing_share == r.missing / n for r in found.values())
    hour = PF.feat_hour_route(spark, data_dir)
    assert found["online", "demand_count_h_std"].missing == hour.where("demand_count_h_std is null").count()
    assert found["notebook", "demand_count_h_avg"].missing == hour.where("demand_count_h_avg is null").count()


def test_pair_agreement_equals_counting_all_pairs(spark):
    zones = [(i % 3, (i * i) % 4) for i in range(23)]
    got = PC.pair_agreement(spark.createDataFrame(zones, "given int, fitted int")).first()
    pairs = list(combinations(zones, 2))
    given, fitted = ([a[k] == b[k] for a, b in pairs] for k in (0, 1))
    both = sum(map(lambda x, y: x and y, given, fitted))
    assert tuple(got)[:5] == (23, len(pairs), sum(given), sum(fitted), both)
    assert got.rand_index == pytest.approx(sum(x == y for x, y in zip(given, fitted)) / len(pairs))
    chance = sum(given) * sum(fitted) / len(pairs)
    assert got.adjusted_rand_index == pytest.approx((both - chance) / ((sum(given) + sum(fitted)) / 2 - chance))


@pytest.mark.parametrize("zones", [[], [(1, 1)]])
def test_agreement_without_pairs_has_no_index(spark, zones):
    got = PC.pair_agreement(spark.createDataFrame(zones, "given int, fitted int")).first()
    assert tuple(got) == (len(zones), 0, 0, 0, 0, None, None)


def test_cluster_agreement_counts_zones_once(spark, odd):
    got = PC.cluster_agreement(spark, odd).first()
    complete = PC.cluster_zones(spark, odd).join(tables.zone_groups(spark, odd).dropna(), "location")
    assert got.zones == complete.select("location").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decoded_trips_equal_the_raw_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found, raw = PE.encoded_trips_decode_roundtrip(spark, data_dir), tables.raw_trips(spark, data_dir)
    assert found.columns == raw.columns
    assert found.exceptAll(raw).isEmpty() and raw.exceptAll(found).isEmpty()


def test_differing_rows_are_counted_with_their_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, float("nan"))], "a int, b double")
    b = a.where("a = 2").union(a.where("a = 1").limit(1))
    assert PE.differing_rows(a, a).isEmpty()
    assert [tuple(r) for r in PE.differing_rows(a, b).collect()] == [(1, None, 1)]
    assert [tuple(r) for r in PE.differing_rows(b, a).select(F.col("surplus")).collect()] == [(-1,)]
