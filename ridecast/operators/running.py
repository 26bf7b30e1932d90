"""Demand features of a cell that know earlier dates only.

Fitted on a whole history, a feature of a history cell contains the cell's own count. Here each cell sees what
was known the evening before: statistics run over the dates, in windows that end a day early.

Windows by route hold at most 24 cells a date, and share one shuffle by route. Clusters hold far more cells, so
their demand is first counted per date and value: a window then has a row per date and distinct count, however
many cells there are, and exact medians come from the counted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridecast.functions.numeric import smoothed_ratio
from ridecast.operators.features import DOW, EC, HC, HOL, RATE_EPS, SC, Y
from ridecast.sources.tables import DATE, END, HOUR, START

#: A task sorts its cells for five windows and holds them in memory meanwhile, so more cells take more tasks.
CELLS_PER_TASK = 100_000
#: Ends of the column names of each statistic.
SPREAD = {"avg": "mean", "median": "median", "max": "max", "std": "std"}
RANGE = {"mean": "mean", "median": "median", "max": "max", "min": "min"}


def before(*keys: str) -> WindowSpec:
    """All rows with the same keys and an earlier date."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(DATE)).rangeBetween(Window.unboundedPreceding, -1)


def _known(keys: tuple[str, ...], value: Column) -> Column:
    """``value``, or null where part of the key is."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.when(present, value)


def _statistics(keys: tuple[str, ...], prefix: str, names: dict[str, str]) -> dict[str, Column]:
    w = before(*keys)
    found = {
        "mean": F.avg(Y).over(w), "median": F.percentile(Y, 0.5).over(w), "max": F.max(Y).over(w), "min": F.min(Y).over(w),
        "std": F.stddev_samp(Y).over(w),
    }
    return {f"{prefix}_{end}": _known(keys, found[name]) for end, name in names.items()}


def _mean(column: str, *keys: str) -> Column:
    return _known(keys, F.avg(column).over(before(*keys)))


def route_features(cells: DataFrame) -> DataFrame:
    """Adds the running statistics of each cell's route, at any time and at its hour, weekday, kind of day and
    part of the day, and ``_route_total``, the route's orders so far. ``cells`` are counted first."""
    route = (START, END)
    by_time = {"h": HOUR, "hol": HOL, "weekday": DOW, "hc": HC}
    found = {
        "money_hour_mean": _mean("estimate_money_mean", HOUR, *route),
        "money_day_mean": _mean("estimate_money_mean", DOW, *route),
        "dis_hour_mean": _mean("estimate_distance_mean", *route),
        "term_hour_mean": _mean("estimate_term_mean", *route),
        "_route_total": F.sum(Y).over(before(*route)),
        **_statistics(route, "sloc_eloc", RANGE),
    }
    for name, time in by_time.items():
        found |= _statistics((time, *route), f"demand_count_{name}", SPREAD)
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, -(-cells.count() // CELLS_PER_TASK))
    return cells.repartition(tasks, *route).withColumns(found)


def running_values(cells: DataFrame, keys: tuple[str, ...], found: dict[str, Column]) -> DataFrame:
    """Aggregates over earlier dates for every key and date that has cells: one row each.

    Cells are counted by date and demand first; in ``found``, ``Y`` is a demand and ``n`` the number of its cells."""
    counted = cells.where(_known(keys, F.lit(1)).isNotNull()).groupBy(*keys, DATE, Y).agg(F.count("*").alias("n"))
    running = counted.select(*keys, DATE, *[value.over(before(*keys)).alias(name) for name, value in found.items()])
    return running.groupBy(*keys, DATE).agg(*[F.any_value(name).alias(name) for name in found])


def _total() -> Column:
    return F.sum(F.col(Y) * F.col("n"))


def cluster_features(cells: DataFrame) -> DataFrame:
    """Adds the running statistics between each cell's clusters, and of those alone that rates and shares need."""
    median, most, least = F.percentile(Y, 0.5, F.col("n")), F.max(Y), F.min(Y)
    both = cells.where(F.col(SC).isNotNull() & F.col(EC).isNotNull())
    pair = {
        "_n": F.sum("n"), "_pair_total": _total(), "sloccl_eloccl_median": median, "sloccl_eloccl_max": most, "sloccl_eloccl_min": least
    }
    squares = F.sum((F.col(Y) * F.col(Y) * F.col("n")).cast("decimal(38,0)"))
    hourly = {
        "_hour_n": F.sum("n"), "_hour_total": _total(), "_hour_squares": squares,
        "demand_count_cls_h_median": median, "demand_count_cls_h_max": most,
    }
    tables = [
        (both, (SC, EC), pair),
        (both, (HOUR, SC, EC), hourly),
        (both, (SC,), {"_start_total": _total()}),
        (both, (EC,), {"_end_total": _total()}),
        (cells, (HOUR, EC), {"_end_hour_n": F.sum("n"), "_end_hour_total": _total()}),
    ]
    out = cells
    for rows, keys, found in tables:
        out = out.join(running_values(rows, keys, found), [*keys, DATE], "left")
    n, total = F.col("_hour_n"), F.col("_hour_total")
    # Whole numbers up to the last step: the difference of two large squares loses nothing.
    deviation = (n * F.col("_hour_squares") - total.cast("decimal(38,0)") * total).cast("double") / (n.cast("double") * (n - 1))
    return out.withColumns(
        {
            "sloccl_eloccl_mean": F.try_divide("_pair_total", "_n"),
            "se_start_cls_ratio": smoothed_ratio("_pair_total", "_start_total"),
            "se_end_cls_ratio": smoothed_ratio("_pair_total", "_end_total"),
            "demand_count_cls_h_avg": F.try_divide(total, n),
            "demand_count_cls_h_std": F.when(n > 1, F.sqrt(deviation)),
            "demand_count_end_h_rate": smoothed_ratio(
                F.col("demand_count_h_avg"), F.try_divide("_end_hour_total", "_end_hour_n"), RATE_EPS
            ),
        }
    )


def zone_shares(cells: DataFrame) -> DataFrame:
    """Adds the route's share so far of all orders leaving its origin and reaching its destination."""
    out = cells
    for zone, name in ((START, "start"), (END, "end")):
        days = cells.groupBy(zone, DATE).agg(F.sum(Y).alias(f"_{name}"))
        days = days.select(zone, DATE, F.sum(f"_{name}").over(before(zone)).alias(f"_{name}"))
        out = out.join(days, [zone, DATE], "left").withColumn(f"se_{name}_ratio", smoothed_ratio("_route_total", f"_{name}"))
    return out


FEATURES = [
    "money_hour_mean", "money_day_mean", "dis_hour_mean", "term_hour_mean",
    *[f"{place}_{end}" for place in ("sloc_eloc", "sloccl_eloccl") for end in RANGE],
    "se_start_ratio", "se_end_ratio", "se_start_cls_ratio", "se_end_cls_ratio",
    *[f"demand_count_h_{end}" for end in SPREAD], "demand_count_end_h_rate",
    *[f"demand_count_{time}_{end}" for time in ("hol", "weekday", "cls_h", "hc") for end in SPREAD],
]


def leak_free_features(cells: DataFrame) -> DataFrame:
    """Every cell with the 37 ``FEATURES``, computed from cells of earlier dates; null where there are none.

    ``cells`` is a demand cube with calendar and cluster columns. Demand of one date changes no feature of that
    date or an earlier one."""
    return zone_shares(cluster_features(route_features(cells)))
