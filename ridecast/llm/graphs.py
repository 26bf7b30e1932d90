"""Connected components over tables of links, and spanning forests of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import new_work_dir
from ridecast.sources.files import written


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i]: the smallest node that each node reaches.

    The pairs (node, label) where both differ span the same components as the links, with fewer
    rows than nodes, however many links there are."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _star(links: DataFrame) -> DataFrame:
    """Every ``high`` node and its lower neighbours, linked to the lowest of these."""
    lowest = links.groupBy("high").agg(F.min("low").alias("root"))
    return (
        links.join(lowest, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        .where("high <> low")
        .distinct()
    )


def _wide_star(links: DataFrame) -> DataFrame:
    """Every node's higher neighbours, linked to the lowest node in its neighbourhood."""
    both = links.select("high", "low").union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("root"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "root").alias("low"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (two columns of long node ids): one row ``node, root`` per
    node that is not itself the smallest of its component.

    Alternates two star contractions until the links no longer change. A hub with many links
    is only ever aggregated and joined, never gathered, and each round is a table in the shared
    folder, so a lost executor costs one round at most."""
    spark = links.sparkSession
    base = new_work_dir(spark, "components")
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    now = written(spark, now, f"{base}/links")
    state, turn = None, 0
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if seen == state or not seen[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state, turn = seen, turn + 1
        now = written(spark, _star(_wide_star(now)), f"{base}/{turn}")
