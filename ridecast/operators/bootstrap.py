"""Bootstrap intervals of group means, from counted values.

A bootstrap gives every row a random weight in each resample. Weights that follow a Poisson distribution are
independent of one another, and those of ``n`` rows with one value add up to a single draw with mean ``n``. So the
rows are counted by value first, and what is resampled are the counts: as many numbers per group as it has distinct
values, however many rows there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000


def interval(values: np.ndarray, counts: np.ndarray, rng: np.random.Generator, resamples: int = RESAMPLES) -> tuple[float, float, float]:
    """The mean of counted values and the 2.5% and 97.5% points of its bootstrap distribution."""
    mean = float(values @ counts / counts.sum())
    means = []
    for _ in range(0, resamples, 100):  # a hundred at a time, so that many distinct values take little memory
        weights = rng.poisson(counts, (100, len(counts)))
        size = weights.sum(axis=1)
        means.append((weights @ values)[size > 0] / size[size > 0])  # a resample without rows has no mean
    means = np.concatenate(means)
    lower, upper = np.quantile(means, [0.025, 0.975]) if len(means) else (mean, mean)
    return mean, min(float(lower), mean), max(float(upper), mean)


def bootstrap_means(df: DataFrame, attributes: list[str], value: str, seed: int = 2017) -> DataFrame:
    """Per value of each (whole-number) attribute: rows, mean of ``value`` and its 95% bootstrap interval.

    Rows where the attribute is null are left out. Equal input gives equal intervals, in whatever order it comes."""
    pairs = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("value")) for a in attributes]))
    rows = df.select(F.col(value).cast("double").alias("y"), pairs).where("value is not null and y is not null")
    counted = rows.groupBy("attribute", "value", "y").agg(F.count("*").alias("n"))

    def resample(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("y")
        rng = np.random.default_rng([seed, zlib.crc32(key[0].encode()), int(key[1]) & 0xFFFFFFFF])
        found = interval(group["y"].to_numpy(), group["n"].to_numpy(), rng)
        return pd.DataFrame([(*key, group["n"].sum(), *found)], columns=["attribute", "value", "n", "mean", "lower", "upper"])

    schema = "attribute string, value int, n bigint, mean double, lower double, upper double"
    return counted.groupBy("attribute", "value").applyInPandas(resample, schema)
