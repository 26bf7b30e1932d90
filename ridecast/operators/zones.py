"""Zone profiles from points of interest, and k-means grouping of zones by those profiles.

Profiles are one aggregation per zone; clustering is MLlib's distributed k-means. Centres are a
handful of short vectors, so distances to them are computed as plain column expressions with the
centres as literals.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.operators.sampling import sample_rows


def poi_profile(poi: DataFrame, counts: list[str], key: str = "location") -> DataFrame:
    """Per zone: the mean of each facility count over the zone's rows (nulls skipped)."""
    return poi.groupBy(key).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in counts])


def complete_profiles(profile: DataFrame, counts: list[str]) -> DataFrame:
    """Profiles with every mean present; k-means needs a full vector."""
    cond = F.lit(True)
    for c in counts:
        cond = cond & F.col(c).isNotNull()
    return profile.where(cond)


def _assembled(df: DataFrame, counts: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=counts, outputCol="_features").transform(df)


def fit_kmeans(profile: DataFrame, counts: list[str], k: int, seed: int, max_iter: int = 100):
    """A k-means model on unscaled profile vectors (k-means|| initialisation)."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster")
    return km.fit(_assembled(profile, counts))


def cluster_zones(
    profile: DataFrame,
    counts: list[str],
    k: int = 6,
    seed: int = 2017,
    sample_size: int = 500_000,
    key: str = "location",
) -> DataFrame:
    """``(key, cluster)`` for every zone with a complete profile: k-means fitted on a seeded
    sample of at most ``sample_size`` zones, then applied to all of them. The real zone key is
    carried through, never a row position."""
    full = complete_profiles(profile, counts)
    model = fit_kmeans(sample_rows(full, sample_size, seed), counts, k, seed)
    return model.transform(_assembled(full, counts)).select(key, F.col("_cluster").cast("int").alias("cluster"))


def cluster_zones_with_distance(
    profile: DataFrame, counts: list[str], k: int = 4, seed: int = 2017, key: str = "location"
) -> DataFrame:
    """``(key, cluster, distance)``: k-means on all complete profiles, with each zone's
    Euclidean distance to its centre."""
    full = complete_profiles(profile, counts)
    model = fit_kmeans(full, counts, k, seed)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(_assembled(full, counts)).withColumn("cluster", F.col("_cluster").cast("int"))
    centre = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    sq = None
    for i, c in enumerate(counts):
        d = F.col(c) - F.element_at(F.element_at(centre, F.col("cluster") + 1), i + 1)
        sq = d * d if sq is None else sq + d * d
    return assigned.select(key, "cluster", F.sqrt(sq).alias("distance"))
