"""One-pass approximate summaries: distinct riders, demand quantiles and heavy routes.

Each is a single aggregation with partial (map-side) aggregation, whose state per group is a
fixed-size sketch: a HyperLogLog++ register set for distinct counts and a quantile summary for
percentiles, a frequent-items sketch for routes. A group holding a large share of all rows therefore costs no more memory than a
small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.cells import keyed_rows
from ridecast.sources.tables import DATE, END, ROUTE_KEYS, START


def distinct_members_by_zone(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (date, origin zone): exact order count and estimated distinct riders (HyperLogLog++
    with relative standard deviation ``rsd``), never more than the order count.

    The default keeps 4,096 registers per group (a standard error of about 1.6%, so an error of
    5% is beyond three standard errors); a tighter ``rsd`` of 0.01 would hold four times the
    partial state per group and task for little gain."""
    rows = trips.where(F.col(START).isNotNull() & F.col("member_id").isNotNull())
    return rows.groupBy(DATE, START).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("member_id", rsd).alias("_members"),
    ).select(DATE, START, "orders", F.least(F.col("_members"), F.col("orders")).cast("long").alias("members"))


def route_demand_quantiles(cells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: cell count and approximate median and 90th percentile of cell demand; each
    returned value is a demand count that occurs among the route's cells."""
    q = F.percentile_approx("demand_count", [0.5, 0.9], accuracy)
    return cells.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("cells"), q.alias("_q")).select(
        *ROUTE_KEYS,
        "cells",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def heavy_routes(trips: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Routes carrying about ``share`` of all orders or more, with estimates of their order counts.

    One scan: every task keeps a sketch of at most ``tracked`` frequent routes, and the sketches are merged. An
    estimate is never too low, and too high by less than 4 / ``tracked`` of all orders, so every route above
    ``share`` is found. Both zones travel as one text, led by the length of the first."""
    route = F.concat(F.char_length(START).cast("string"), F.lit(" "), START, END)
    most = int(1 / share) + 1
    rows = keyed_rows(trips).select(route.alias("_route"))
    found = rows.agg(F.count("*").alias("_n"), F.expr(f"approx_top_k(_route, {most}, {tracked})").alias("_top"))
    routes = found.select("_n", F.inline("_top")).where(F.col("count") >= share * F.col("_n"))
    size, zones = F.substring_index("item", " ", 1).cast("int"), F.expr("substr(item, instr(item, ' ') + 1)")
    return routes.select(
        F.substr(zones, F.lit(1), size).alias(START), F.substr(zones, size + 1).alias(END), F.col("count").alias("orders")
    )
