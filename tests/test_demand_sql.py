"""Demand cell, report and cleaning jobs against the SQL that states their results, on the 0.01
scale tables and on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ridecast.plans import demand as D

from conftest import assert_matches_sql

CASES = [
    (D.demand_counts, D.DEMAND_COUNTS_SQL),
    (D.demand_cube, D.DEMAND_CUBE_SQL),
    (D.demand_cube_wide, D.DEMAND_CUBE_WIDE_SQL),
    (D.demand_by_hour, D.DEMAND_BY_HOUR_SQL),
    (D.active_cells_by_hour, D.ACTIVE_CELLS_BY_HOUR_SQL),
    (D.demand_std_by_hour, D.DEMAND_STD_BY_HOUR_SQL),
    (D.demand_by_cluster, D.DEMAND_BY_CLUSTER_SQL),
    (D.cluster_flow_matrix, D.CLUSTER_FLOW_MATRIX_SQL),
    (D.endpoint_hour_demand, D.ENDPOINT_HOUR_DEMAND_SQL),
    (D.driver_busy_days, D.DRIVER_BUSY_DAYS_SQL),
    (D.member_order_counts, D.MEMBER_ORDER_COUNTS_SQL),
    (D.trip_row_counts, D.TRIP_ROW_COUNTS_SQL),
    (D.top_routes, D.TOP_ROUTES_SQL),
    (D.busy_cells, D.BUSY_CELLS_SQL),
    (D.zone_hourly_net_flow, D.ZONE_HOURLY_NET_FLOW_SQL),
    (D.request_history_coverage, D.REQUEST_HISTORY_COVERAGE_SQL),
    (D.time_split_cells, D.TIME_SPLIT_CELLS_SQL),
    (D.clipped_history, D.CLIPPED_HISTORY_SQL),
    (D.clip_bounds_backfilled, D.CLIP_BOUNDS_BACKFILLED_SQL),
    (D.demand_before_after_clip, D.DEMAND_BEFORE_AFTER_CLIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
