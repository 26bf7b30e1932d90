"""Hourly origin-destination cells: the demand cube every other analysis starts from.

A cell is one (create_date, create_hour, start_geo_id, end_geo_id). Only non-empty cells exist:
every statistic downstream is conditional on at least one order. Rows with a null key are left
out before grouping (Spark would otherwise keep a null group). Zone keys compare as exact text.

The grouping key is the whole cell, so even a zone holding a large share of all orders spreads
over many dates, hours and destinations, and Spark's partial (map-side) aggregation collapses
repeated cells before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.sources.tables import CELL_KEYS, DATE, ESTIMATES, nan_to_null

# Marker for "remove no driver" in demand_cube_wide; None means "remove rows without a driver".
KEEP_ALL_DRIVERS = object()


def keyed_rows(trips: DataFrame, keys: list[str] = CELL_KEYS) -> DataFrame:
    """Trip rows whose key columns are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return trips.where(cond)


def _mean(c: str) -> Column:
    return F.avg(nan_to_null(c))


def demand_counts(trips: DataFrame, keys: list[str] = CELL_KEYS) -> DataFrame:
    """Orders per cell as ``demand_count``; repeated rows and re-sends each count."""
    return keyed_rows(trips, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("demand_count"))


def demand_cube(trips: DataFrame) -> DataFrame:
    """Orders per cell with the mean estimated fare, distance and duration (null and NaN skipped)."""
    return (
        keyed_rows(trips)
        .groupBy(*CELL_KEYS)
        .agg(F.count(F.lit(1)).alias("demand_count"), *[_mean(c).alias(f"{c}_mean") for c in ESTIMATES])
    )


def without_driver(trips: DataFrame, driver) -> DataFrame:
    """Trips minus the orders of one driver; ``None`` removes the orders without a driver."""
    if driver is KEEP_ALL_DRIVERS:
        return trips
    return trips.where(~F.col("driver_id").eqNullSafe(F.lit(driver).cast("string")))


def demand_cube_wide(trips: DataFrame, exclude_driver=KEEP_ALL_DRIVERS) -> DataFrame:
    """Orders per cell with mean, exact median, maximum and minimum of each estimate.

    The exact median is Spark's ``median`` aggregate, whose buffer holds one counter per distinct
    value and merges partial buffers, so a busy cell costs memory by distinct values, not rows."""
    aggs = [F.count(F.lit(1)).alias("demand_count")]
    for c in ESTIMATES:
        v = nan_to_null(c)
        aggs += [
            F.avg(v).alias(f"{c}_mean"),
            F.median(v).alias(f"{c}_median"),
            F.max(v).alias(f"{c}_max"),
            F.min(v).alias(f"{c}_min"),
        ]
    return keyed_rows(without_driver(trips, exclude_driver)).groupBy(*CELL_KEYS).agg(*aggs)


def busy_cells(cells: DataFrame, above: int = 1) -> DataFrame:
    """Cells with more than ``above`` orders."""
    return cells.where(F.col("demand_count") > above)


def from_date(df: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Rows with ``start <= create_date`` (and ``create_date < end`` when given)."""
    out = df.where(F.col(DATE) >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col(DATE) < F.to_date(F.lit(end)))
    return out


def time_split(cells: DataFrame, cutoff: str) -> DataFrame:
    """Label each cell 'history' before the cutoff date and 'validation' from it on."""
    return cells.withColumn(
        "split", F.when(F.col(DATE) < F.to_date(F.lit(cutoff)), "history").otherwise("validation")
    )
