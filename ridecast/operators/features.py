"""Historical demand features: statistics fitted on history cells and attached to any target.

A *family* is declared as data: the key columns and the named aggregates. Fitting a family is
one ``groupBy(keys).agg(...)`` over history cells with null keys left out; applying it is a left
join on the keys, so every target row is kept and an unseen key gets nulls. Families that share
a key set are fused into one aggregate. The full matrix gathers the aggregates in four tables, one
of them by route, so that a target is shuffled once.

Exact medians use Spark's ``median``, whose buffer counts distinct values and merges partial
buffers, so a key holding a large share of all cells costs memory by distinct counts only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.calendar import day_of_week, daypart
from ridecast.functions.numeric import smoothed_ratio
from ridecast.operators import dimensions as dim
from ridecast.sources.tables import DATE, END, HOUR, START

Y = "demand_count"
SC, EC = "start_cluster", "end_cluster"
DOW, HOL, HC = "dayOfWeek", "holiday", "hour_cls"

Agg = Callable[[], Column]


def _stat4(prefix: str) -> tuple[tuple[str, Agg], ...]:
    """Mean, exact median, maximum and sample deviation of demand, as ``prefix_avg`` etc."""
    return (
        (f"{prefix}_avg", lambda: F.avg(Y)),
        (f"{prefix}_median", lambda: F.median(Y)),
        (f"{prefix}_max", lambda: F.max(Y)),
        (f"{prefix}_std", lambda: F.stddev_samp(Y)),
    )


def _mmmm(prefix: str) -> tuple[tuple[str, Agg], ...]:
    """Mean, exact median, maximum and minimum of demand."""
    return (
        (f"{prefix}_mean", lambda: F.avg(Y)),
        (f"{prefix}_median", lambda: F.median(Y)),
        (f"{prefix}_max", lambda: F.max(Y)),
        (f"{prefix}_min", lambda: F.min(Y)),
    )


@dataclass(frozen=True)
class Family:
    """Named aggregates of history cells per key set."""

    name: str
    keys: tuple[str, ...]
    aggs: tuple[tuple[str, Agg], ...]

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.aggs]


FARE_BY_HOUR = Family("fare_by_hour", (HOUR, START, END), (("money_hour_mean", lambda: F.avg("estimate_money_mean")),))
FARE_BY_WEEKDAY = Family("fare_by_weekday", (DOW, START, END), (("money_day_mean", lambda: F.avg("estimate_money_mean")),))
ROUTE_DISTANCE_TERM = Family(
    "route_distance_term",
    (START, END),
    (
        ("dis_hour_mean", lambda: F.avg("estimate_distance_mean")),
        ("term_hour_mean", lambda: F.avg("estimate_term_mean")),
    ),
)
ROUTE_STATS = Family("route_stats", (START, END), _mmmm("sloc_eloc"))
CLUSTER_STATS = Family("cluster_stats", (SC, EC), _mmmm("sloccl_eloccl"))
HOUR_ROUTE = Family("hour_route", (HOUR, START, END), _stat4("demand_count_h"))
WEEKDAY_ROUTE = Family("weekday_route", (DOW, START, END), _stat4("demand_count_weekday"))
HOLIDAY_ROUTE = Family("holiday_route", (HOL, START, END), _stat4("demand_count_hol"))
HOLIDAY_HOUR_ROUTE = Family("holiday_hour_route", (HOL, HOUR, START, END), _stat4("demand_count_hol_h"))
HOUR_CLUSTER = Family("hour_cluster", (HOUR, SC, EC), _stat4("demand_count_cls_h"))
DAYPART_ROUTE = Family("daypart_route", (HC, START, END), _stat4("demand_count_hc"))
HOUR_ZONE_START = Family("hour_zone_start", (HOUR, START), (("_start_mean", lambda: F.avg(Y)),))
HOUR_ZONE_END = Family("hour_zone_end", (HOUR, END), (("_end_mean", lambda: F.avg(Y)),))
HOUR_CLUSTER_START = Family("hour_cluster_start", (HOUR, SC), (("_start_mean", lambda: F.avg(Y)),))
HOUR_CLUSTER_END = Family("hour_cluster_end", (HOUR, EC), (("_end_mean", lambda: F.avg(Y)),))

RATE_EPS = 0.01


def fit(history: DataFrame, *families: Family) -> DataFrame:
    """One statistic table for families sharing a key set."""
    keys = families[0].keys
    assert all(f.keys == keys for f in families), "fused families must share their keys"
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [fn().alias(n) for f in families for n, fn in f.aggs]
    return history.where(cond).groupBy(*keys).agg(*aggs)


def attach(target: DataFrame, stats: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left join of a statistic table onto a target: rows kept, unseen keys give nulls."""
    return target.join(stats, list(keys), "left")


def with_attributes(df: DataFrame, calendar: DataFrame | None, zone_groups: DataFrame | None) -> DataFrame:
    """Adds the calendar (holiday, dayOfWeek, hour_cls) and zone-cluster columns of each row."""
    out = df
    if calendar is not None:
        out = dim.join_holiday(out, calendar)
    out = out.withColumns({DOW: day_of_week(DATE), HC: daypart(HOUR)})
    if zone_groups is not None:
        out = dim.join_clusters(out, zone_groups)
    return out


def route_shares(history: DataFrame) -> DataFrame:
    """Per route: its total over its origin's total and over its destination's total.

    Origin and destination totals are window sums over the route table (one row per route),
    which is already reduced from the cells."""
    t = fit(history, Family("route_total", (START, END), (("_t", lambda: F.sum(Y)),)))
    return t.select(
        START,
        END,
        smoothed_ratio(F.col("_t"), F.sum("_t").over(Window.partitionBy(START))).alias("se_start_ratio"),
        smoothed_ratio(F.col("_t"), F.sum("_t").over(Window.partitionBy(END))).alias("se_end_ratio"),
    )


def cluster_shares(history: DataFrame) -> DataFrame:
    """Per cluster pair: its total over the origin cluster's and the destination cluster's
    totals, counting only cells whose both clusters are known."""
    t = fit(history, Family("cluster_total", (SC, EC), (("_t", lambda: F.sum(Y)),)))
    return t.select(
        SC,
        EC,
        smoothed_ratio(F.col("_t"), F.sum("_t").over(Window.partitionBy(SC))).alias("se_start_cls_ratio"),
        smoothed_ratio(F.col("_t"), F.sum("_t").over(Window.partitionBy(EC))).alias("se_end_cls_ratio"),
    )


def _rates(target: DataFrame, hour_route: DataFrame, start: DataFrame, start_keys, end: DataFrame, end_keys) -> DataFrame:
    out = attach(target, hour_route, HOUR_ROUTE.keys)
    out = attach(out, start, start_keys)
    out = attach(out, end, end_keys)
    return out.withColumns(
        {
            "demand_count_start_h_rate": smoothed_ratio(F.col("_a"), F.col("_start_mean"), RATE_EPS),
            "demand_count_end_h_rate": smoothed_ratio(F.col("_a"), F.col("_end_mean"), RATE_EPS),
        }
    ).drop("_a", "_start_mean", "_end_mean")


def hour_zone_rates(history: DataFrame, target: DataFrame) -> DataFrame:
    """Route mean at the hour over the mean of cells leaving its origin, and of cells reaching
    its destination, at that hour (each + 0.01)."""
    a = fit(history, Family("a", HOUR_ROUTE.keys, (("_a", lambda: F.avg(Y)),)))
    return _rates(
        target, a, fit(history, HOUR_ZONE_START), HOUR_ZONE_START.keys, fit(history, HOUR_ZONE_END), HOUR_ZONE_END.keys
    )


def hour_cluster_rates(history: DataFrame, target: DataFrame) -> DataFrame:
    """Route mean at the hour over the mean of cells leaving its origin cluster, and of cells
    reaching its destination cluster, at that hour (each + 0.01)."""
    a = fit(history, Family("a", HOUR_ROUTE.keys, (("_a", lambda: F.avg(Y)),)))
    return _rates(
        target,
        a,
        fit(history, HOUR_CLUSTER_START),
        HOUR_CLUSTER_START.keys,
        fit(history, HOUR_CLUSTER_END),
        HOUR_CLUSTER_END.keys,
    )


def attach_family(history: DataFrame, target: DataFrame, family: Family) -> DataFrame:
    return attach(target, fit(history, family), family.keys)


# Feature columns added by the full matrix, in order.
FEATURE_COLUMNS = [
    HOL,
    DOW,
    "money_hour_mean",
    "money_day_mean",
    "dis_hour_mean",
    "term_hour_mean",
    SC,
    EC,
    *ROUTE_STATS.columns,
    *CLUSTER_STATS.columns,
    "se_start_ratio",
    "se_end_ratio",
    "se_start_cls_ratio",
    "se_end_cls_ratio",
    HC,
    *HOUR_ROUTE.columns,
    "demand_count_start_h_rate",
    "demand_count_end_h_rate",
    *HOLIDAY_ROUTE.columns,
    *WEEKDAY_ROUTE.columns,
    *HOUR_CLUSTER.columns,
    *DAYPART_ROUTE.columns,
]


def _by(history: DataFrame, keys: tuple[str, ...], extra: str, name: str, *families: Family) -> DataFrame:
    """One row per ``keys`` with a map ``name`` from each value of ``extra`` to the statistics of that key."""
    values = F.struct(*[c for f in families for c in f.columns])
    stats = fit(history, *families).select(*keys, F.struct(F.col(extra), values).alias("_entry"))
    return stats.groupBy(*keys).agg(F.map_from_entries(F.collect_list("_entry")).alias(name))


#: Statistics of a route at one hour, weekday, kind of day or part of the day, by the map that holds them.
ROUTE_MAPS = {
    "_by_hour": (HOUR, (FARE_BY_HOUR, HOUR_ROUTE)),
    "_by_weekday": (DOW, (FARE_BY_WEEKDAY, WEEKDAY_ROUTE)),
    "_by_holiday": (HOL, (HOLIDAY_ROUTE,)),
    "_by_daypart": (HC, (DAYPART_ROUTE,)),
}


def statistics(history: DataFrame) -> dict[str, tuple[tuple[str, ...], DataFrame]]:
    """Everything that the full matrix looks up, in four tables, each with its join keys.

    What depends on a route and the time is kept in the route's own row, in maps of at most 24 entries, so
    that a target is shuffled once for all of it. The three others have a row per cluster or pair of
    clusters."""
    route = fit(history, ROUTE_DISTANCE_TERM, ROUTE_STATS).join(route_shares(history), [START, END], "left")
    for name, (extra, families) in ROUTE_MAPS.items():
        route = route.join(_by(history, (START, END), extra, name, *families), [START, END], "left")
    clusters = fit(history, CLUSTER_STATS).join(cluster_shares(history), [SC, EC], "left")
    clusters = clusters.join(_by(history, (SC, EC), HOUR, "_clusters_by_hour", HOUR_CLUSTER), [SC, EC], "left")
    return {
        "routes": ((START, END), route),
        "clusters": ((SC, EC), clusters),
        "start_clusters": ((SC,), _by(history, (SC,), HOUR, "_start_by_hour", HOUR_CLUSTER_START)),
        "end_clusters": ((EC,), _by(history, (EC,), HOUR, "_end_by_hour", HOUR_CLUSTER_END)),
    }


def with_statistics(target: DataFrame, tables: dict[str, tuple[tuple[str, ...], DataFrame]]) -> DataFrame:
    """The target with its 43 calendar, cluster and historical demand features, looked up in the tables
    of :func:`statistics`."""
    out = target
    for keys, table in tables.values():
        out = attach(out, table, keys)
    maps = {**ROUTE_MAPS, "_clusters_by_hour": (HOUR, (HOUR_CLUSTER,))}
    out = out.withColumns({name: F.try_element_at(name, F.col(extra)) for name, (extra, _) in maps.items()})
    found = {c: F.col(f"{name}.{c}") for name, (_, families) in maps.items() for f in families for c in f.columns}
    for side in ("start", "end"):
        mean = F.try_element_at(f"_{side}_by_hour", F.col(HOUR))[f"_{side}_mean"]
        found[f"demand_count_{side}_h_rate"] = smoothed_ratio(found["demand_count_h_avg"], mean, RATE_EPS)
    base = [c for c in target.columns if c not in FEATURE_COLUMNS]
    return out.select(*base, *[found[c].alias(c) if c in found else c for c in FEATURE_COLUMNS])


def feature_matrix(history: DataFrame, target: DataFrame) -> DataFrame:
    """The target with the 43 calendar, cluster and historical demand features attached.

    ``history`` and ``target`` must already carry the attribute columns of
    :func:`with_attributes`. Statistics come from ``history`` only. The hour rates are the
    cluster-based ones (route mean over the mean at the hour of the origin and destination
    clusters)."""
    return with_statistics(target, statistics(history))


# Columns never used as predictors: the date, the label, the request id and the cell's own means.
BASE_EXCLUDED = [
    DATE,
    Y,
    "test_id",
    "estimate_money_mean",
    "estimate_distance_mean",
    "estimate_term_mean",
]

# Extra exclusions of each predictor profile.
PROFILE_EXCLUDED = {
    "online": ["demand_count_start_h_rate", SC, EC],
    "offline": ["demand_count_start_h_rate", "demand_count_weekday_max"],
    "notebook": [],
}

# Feature columns the notebook profile is built from (it never builds the rate, holiday,
# weekday, cluster-hour and daypart statistics).
NOTEBOOK_FEATURES = [
    HOL,
    DOW,
    "money_hour_mean",
    "money_day_mean",
    "dis_hour_mean",
    "term_hour_mean",
    SC,
    EC,
    *ROUTE_STATS.columns,
    *CLUSTER_STATS.columns,
    "se_start_ratio",
    "se_end_ratio",
    "se_start_cls_ratio",
    "se_end_cls_ratio",
    HC,
    *HOUR_ROUTE.columns,
]

PROFILE_SIZES = {"online": 43, "offline": 44, "notebook": 28}


def predictor_names(profile: str) -> list[str]:
    """Ordered predictor names of a profile: hour and both zone codes, then the features."""
    feats = NOTEBOOK_FEATURES if profile == "notebook" else FEATURE_COLUMNS
    names = [c for c in [HOUR, START, END, *feats] if c not in BASE_EXCLUDED + PROFILE_EXCLUDED[profile]]
    assert len(names) == PROFILE_SIZES[profile], (profile, len(names))
    return names


def select_predictors(features: DataFrame, profile: str = "online", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns and the ordered predictors of a profile; raises if one is missing."""
    names = predictor_names(profile)
    missing = [c for c in names if c not in features.columns]
    if missing:
        raise ValueError(f"feature frame lacks predictors {missing}")
    return features.select(*(keep or []), *names)
