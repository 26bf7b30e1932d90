"""Demand reports: totals and spreads by hour, cluster and zone, driver and member activity,
batch sizes, top routes, net flows and request coverage.

Reports that need a dimension lookup first reduce trips to route totals, so the join runs on
one row per route instead of one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.operators.cells import keyed_rows
from ridecast.sources.tables import CELL_KEYS, DATE, END, HOUR, ROUTE_KEYS, START, nan_to_null


def route_totals(trips: DataFrame) -> DataFrame:
    """Orders per route (start_geo_id, end_geo_id) over trips with a complete cell key."""
    return keyed_rows(trips).groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).alias("demand_count"))


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Orders per hour of day (rows with a complete cell key; repeats count)."""
    return keyed_rows(trips).groupBy(HOUR).agg(F.count(F.lit(1)).alias("demand_count"))


def active_cells_by_hour(cells: DataFrame) -> DataFrame:
    """Number of non-empty cells per hour of day."""
    return cells.groupBy(HOUR).agg(F.count(F.lit(1)).alias("active_cells"))


def demand_std_by_hour(cells: DataFrame) -> DataFrame:
    """Cells and the sample standard deviation of cell demand per hour of day."""
    return cells.groupBy(HOUR).agg(
        F.count(F.lit(1)).alias("cells"), F.stddev_samp("demand_count").alias("demand_std")
    )


def _with_clusters(routes: DataFrame, zone_groups: DataFrame) -> DataFrame:
    groups = zone_groups.select("location", "cluster")
    s = groups.select(F.col("location").alias("_s"), F.col("cluster").alias("start_cluster"))
    e = groups.select(F.col("location").alias("_e"), F.col("cluster").alias("end_cluster"))
    return (
        routes.join(s, routes[START] == s["_s"], "left")
        .join(e, routes[END] == e["_e"], "left")
        .drop("_s", "_e")
    )


def demand_by_cluster(trips: DataFrame, zone_groups: DataFrame) -> DataFrame:
    """Orders by origin cluster (side 'start') and by destination cluster (side 'end')."""
    routes = _with_clusters(route_totals(trips), zone_groups)
    start = (
        routes.where(F.col("start_cluster").isNotNull())
        .groupBy(F.col("start_cluster").alias("cluster"))
        .agg(F.sum("demand_count").alias("demand_count"))
        .select(F.lit("start").alias("side"), "cluster", "demand_count")
    )
    end = (
        routes.where(F.col("end_cluster").isNotNull())
        .groupBy(F.col("end_cluster").alias("cluster"))
        .agg(F.sum("demand_count").alias("demand_count"))
        .select(F.lit("end").alias("side"), "cluster", "demand_count")
    )
    return start.unionByName(end)


def cluster_flow_matrix(trips: DataFrame, zone_groups: DataFrame) -> DataFrame:
    """Orders per (start_cluster, end_cluster) pair, long form; zones without a cluster left out."""
    routes = _with_clusters(route_totals(trips), zone_groups)
    return (
        routes.where(F.col("start_cluster").isNotNull() & F.col("end_cluster").isNotNull())
        .groupBy("start_cluster", "end_cluster")
        .agg(F.sum("demand_count").alias("demand_count"))
    )


def endpoint_hour_demand(cells: DataFrame) -> DataFrame:
    """Mean cell demand and cell count per (hour, origin zone) and per (hour, destination zone)."""
    sides = cells.select(
        HOUR,
        "demand_count",
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("side"), F.col(START).alias("zone")),
                F.struct(F.lit("end").alias("side"), F.col(END).alias("zone")),
            )
        ),
    )
    return sides.groupBy("side", HOUR, "zone").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("demand_count").alias("mean_demand")
    )


def driver_busy_days(trips: DataFrame) -> DataFrame:
    """Per driver: orders and total estimated duration in days (minutes / 1440); 0 if none known."""
    return (
        trips.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.coalesce(F.sum(nan_to_null("estimate_term")), F.lit(0.0)) / F.lit(1440.0)).alias("busy_days"),
        )
    )


def member_order_counts(trips: DataFrame) -> DataFrame:
    """Orders per rider account."""
    return (
        trips.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def trip_row_counts(trips: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct order ids and exact repeated rows.

    Whole rows are first grouped with their multiplicity, so a single shuffle of distinct rows
    serves all three numbers."""
    whole = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return whole.groupBy("batch").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeats"),
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most orders, ranked 1..k; ties by start, then end zone."""
    order = [F.col("demand_count").desc(), F.col(START).asc(), F.col(END).asc()]
    top = route_totals(trips).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), START, END, "demand_count"
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Per (date, hour, zone): departures, arrivals and arrivals minus departures.

    Each order is expanded into its two endpoint events and counted in one aggregation, instead
    of joining separate departure and arrival tables."""
    events = keyed_rows(trips).select(
        DATE,
        HOUR,
        F.inline(
            F.array(
                F.struct(F.col(START).alias("zone"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col(END).alias("zone"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    return (
        events.groupBy(DATE, HOUR, "zone")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def request_history_coverage(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Per request date: requests, and how many have history for their route, for their hour and
    route, and for both zones."""
    hist = keyed_rows(trips)
    routes = hist.select(START, END).distinct().withColumn("_route", F.lit(1))
    hour_routes = hist.select(HOUR, START, END).distinct().withColumn("_hour_route", F.lit(1))
    zones = (
        hist.select(F.col(START).alias("_zone"))
        .unionByName(hist.select(F.col(END).alias("_zone")))
        .distinct()
    )
    zs = zones.select(F.col("_zone").alias("_zs"), F.lit(1).alias("_s_seen"))
    ze = zones.select(F.col("_zone").alias("_ze"), F.lit(1).alias("_e_seen"))
    r = (
        requests.join(routes, [START, END], "left")
        .join(hour_routes, [HOUR, START, END], "left")
        .join(zs, F.col(START) == F.col("_zs"), "left")
        .join(ze, F.col(END) == F.col("_ze"), "left")
    )
    return r.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_route").alias("route_seen"),
        F.count("_hour_route").alias("hour_route_seen"),
        F.count(F.when(F.col("_s_seen").isNotNull() & F.col("_e_seen").isNotNull(), 1)).alias("zones_seen"),
    )


__all__ = [
    "CELL_KEYS",
    "active_cells_by_hour",
    "cluster_flow_matrix",
    "demand_by_cluster",
    "demand_by_hour",
    "demand_std_by_hour",
    "driver_busy_days",
    "endpoint_hour_demand",
    "member_order_counts",
    "request_history_coverage",
    "route_totals",
    "top_routes",
    "trip_row_counts",
    "zone_hourly_net_flow",
]
