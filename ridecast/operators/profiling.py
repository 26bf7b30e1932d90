"""Data profiling: the numbers behind distinct-count tables, missingness maps, correlation
heat maps, histograms, skewness, densities and category means.

Every profile is one or two aggregations over the data, for all of its columns together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.calendar import is_weekend

_TYPE_NAMES = {
    T.StringType: "string",
    T.DateType: "date",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
}


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: exact number of distinct non-null values (NaN counted as null) and type name."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_distinct(_present(f)).alias(f.name) for f in fields])
    stack = ", ".join(
        f"'{f.name}', CAST(`{f.name}` AS BIGINT), '{_TYPE_NAMES.get(type(f.dataType), f.dataType.simpleString())}'"
        for f in fields
    )
    return counts.selectExpr(f"stack({len(fields)}, {stack}) AS (variable, levels, datatype)")


def missingness(df: DataFrame) -> DataFrame:
    """Missing counts and rates per column, and how often each set of missing columns occurs.

    One aggregation groups rows by their pattern of missing columns (at most 2^columns rows,
    in practice a handful); per-column counts and the total are sums over that small table."""
    fields = df.schema.fields
    flags = df.select(*[_missing(f).alias(f.name) for f in fields])
    patterns = flags.groupBy(*[f.name for f in fields]).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    item = F.concat_ws(",", *[F.when(F.col(f.name), F.lit(f.name)) for f in fields])
    pattern_rows = patterns.select(
        F.lit("pattern").alias("kind"),
        item.alias("item"),
        F.col("_n").cast("long").alias("rows_missing"),
        (F.col("_n") / total).alias("rate"),
    )
    per_col = patterns.agg(
        F.sum("_n").alias("_total"),
        *[F.sum(F.when(F.col(f.name), F.col("_n")).otherwise(0)).alias(f.name) for f in fields],
    )
    stack = ", ".join(f"'{f.name}', CAST(`{f.name}` AS BIGINT)" for f in fields)
    column_rows = per_col.selectExpr("_total", f"stack({len(fields)}, {stack}) AS (item, rows_missing)").select(
        F.lit("column").alias("kind"), "item", "rows_missing", (F.col("rows_missing") / F.col("_total")).alias("rate")
    )
    return column_rows.unionByName(pattern_rows)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``cols`` over rows where both are
    present; null when fewer than two rows or either column is constant there."""
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            k = f"{i}_{cols.index(y)}"
            aggs += [
                F.regr_count(F.col(y), F.col(x)).alias(f"n_{k}"),
                F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy_{k}"),
                F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx_{k}"),
                F.regr_syy(F.col(y), F.col(x)).alias(f"syy_{k}"),
            ]
            pairs.append((x, y, k))
    stats = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs)
    rows = []
    for x, y, k in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}_{k}") for p in ("n", "sxy", "sxx", "syy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        for a, b in {(x, y), (y, x)}:
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.cast("long").alias("n"), r.alias("r")))
    return stats.select(F.inline(F.array(*rows)))


def present_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``variable, v``: the values of several columns below one another, without null and NaN."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("v")) for c in cols]))
    return df.select(values).where(F.col("v").isNotNull() & ~F.isnan("v"))


def histograms(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """Equal-width histograms of the present values of ``cols``: bin b covers
    [lo + (b-1)w, lo + bw), the last bin also holds the maximum; all values fall in bin 1 when
    lo = hi. Every bin 1..bins is returned, empty ones with count 0.

    All columns share two scans: one finds their ranges, one counts."""
    values = present_values(df, cols)
    found = values.groupBy("variable").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    ranges = names.join(found, "variable", "left").na.fill(0.0, ["lo", "hi"]).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w, v = F.col("lo"), F.col("w"), F.col("v")
    b = F.least(F.greatest(F.floor(F.try_divide(v - lo, w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    b = (  # a rounded quotient may miss the bin whose bounds hold the value by one
        F.when((v < lo + (b - 1) * w) & (b > 1), b - 1).when((v >= lo + b * w) & (b < bins), b + 1).otherwise(b)
    )
    binned = values.join(F.broadcast(ranges), "variable").select("variable", F.when(w > 0, b).otherwise(1).alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count("*").alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, ["variable", "bin"], "left").select(
        "variable", "bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    return histograms(df, [col], bins).drop("variable")


def skewness(df: DataFrame, *cols: str) -> DataFrame:
    """Per column: n and bias-corrected sample skewness of the present values, null for n < 3,
    0 for a constant column. One scan; tasks sum their values up before anything is shuffled."""
    n = F.count("v")
    size = n.cast("double")  # a product of counts can exceed a long
    adj = F.sqrt(size * (size - 1)) / (size - 2)
    skew = F.when(n < 3, F.lit(None).cast("double")).when(F.min("v") == F.max("v"), F.lit(0.0)).otherwise(F.skewness("v") * adj)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    found = present_values(df, list(cols)).groupBy("variable").agg(n.cast("long").alias("n"), skew.alias("skew"))
    return names.join(found, "variable", "left").na.fill(0, ["n"])


def with_weekend_parity(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"weekend": is_weekend("create_date"), "hour_odd": (F.col("create_hour") % 2).cast("int")}
    )


def density_by_group(cells: DataFrame, value: str, groups: list[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` equally spaced points from 0 to
    the group's maximum, with bandwidth s * n^(-1/5). Groups with n < 2 or s = 0 are left out.

    Values are first reduced to (group, value, multiplicity); the grid is then evaluated against
    the distinct values of each group only, so the work grows with distinct values, not rows."""
    vc = cells.groupBy(*groups, F.col(value).cast("double").alias("_y")).agg(F.count(F.lit(1)).alias("_m"))
    stats = (
        cells.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp(F.col(value).cast("double")).alias("_s"),
            F.max(F.col(value).cast("double")).alias("_max"),
        )
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_bw", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    )
    grid = stats.select(
        *groups,
        "_n",
        "_bw",
        F.posexplode(
            F.sequence(F.lit(0), F.lit(points - 1))
        ).alias("point", "_k"),
        "_max",
    ).withColumn("x", F.col("_max") * F.col("_k") / F.lit(points - 1))
    z = (F.col("x") - F.col("_y")) / F.col("_bw")
    kern = F.col("_m") * F.exp(-0.5 * z * z) / (F.col("_bw") * F.lit(math.sqrt(2 * math.pi)))
    return (
        grid.join(vc, groups, "inner")
        .groupBy(*groups, "point", "x", "_n")
        .agg(F.sum(kern).alias("_sum"))
        .select(*groups, F.col("point").cast("int").alias("point"), "x", (F.col("_sum") / F.col("_n")).alias("density"))
    )


def category_means(cells: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Per group: n, mean of ``value`` and a normal 95% interval mean -/+ 1.96 s / sqrt(n)."""
    n = F.count(F.lit(1))
    m = F.avg(value)
    half = F.lit(1.96) * F.stddev_samp(value) / F.sqrt(n)
    return cells.groupBy(*groups).agg(
        n.cast("long").alias("n"), m.alias("mean"), (m - half).alias("lower"), (m + half).alias("upper")
    )
