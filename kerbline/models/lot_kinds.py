"""Cluster lots into usage types, such as commuter or evening lots, by hourly arrival profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.models.training import repartition_deterministically
from kerbline.operators.register import get_local_arrivals
from kerbline.parallel import run_concurrently
from kerbline.scratch import cached, materialize
from kerbline.sources.tables import read_table

NUM_CLUSTERS = 4
MIN_ENTRIES = 20
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 4
_MAX_ITERATIONS = 100


def build_arrival_profiles(events: DataFrame, lots: DataFrame) -> DataFrame:
    """Return each lot's ``entries`` count and ``profile``, its share of arrivals per local hour."""
    shares = [F.expr(f"count_if(local_hour = {hour}) / count(*)") for hour in range(24)]
    lot_arrivals = get_local_arrivals(events, lots).groupBy("lot_id")
    return lot_arrivals.agg(
        F.count("*").alias("entries"), F.array(*shares).alias("profile")
    )


def lot_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots with at least 20 arrivals into four clusters by arrival profile.

    Clusters are numbered in order of peak hour. ``distance`` is the Euclidean distance from a
    lot's profile to its cluster mean.
    """
    events, lots = (
        read_table(spark, data_dir, name) for name in ("slot_events", "lots")
    )
    profiles = materialize(
        build_arrival_profiles(events, lots).where(F.col("entries") >= MIN_ENTRIES)
    )
    candidates = [
        F.struct(
            _distance_to_centroid(F.lit(centroid)).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(_fit_centroids(profiles))
    ]
    assigned = profiles.withColumn(
        "cluster", F.array_min(F.array(*candidates))["cluster"]
    )
    # One row per cluster. K-means may stop just before its centroids reach these means.
    cluster_means = assigned.groupBy("cluster").agg(
        F.array(*[F.expr(f"avg(profile[{hour}])") for hour in range(24)]).alias("mean")
    )
    return assigned.join(F.broadcast(cluster_means), "cluster").select(
        "lot_id",
        "entries",
        "cluster",
        _distance_to_centroid(F.col("mean")).alias("distance"),
    )


def _fit_centroids(profiles: DataFrame) -> list[list[float]]:
    row_count = profiles.count()
    if not row_count:
        return [[0.0] * 24]
    features = repartition_deterministically(profiles, ["lot_id"], row_count).select(
        array_to_vector("profile").alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=NUM_CLUSTERS, seed=seed, maxIter=_MAX_ITERATIONS, solver="row"
        ).fit(features)

    with cached(features):
        fit_tasks = [partial(fit_kmeans, seed) for seed in range(_NUM_INITIALIZATIONS)]
        models = run_concurrently(profiles.sparkSession, *fit_tasks)
    # Runs with the same clustering differ only by floating-point noise; round so the first is kept.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return sorted(
        centroids, key=lambda centroid: (centroid.index(max(centroid)), centroid)
    )


def _distance_to_centroid(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: F.pow(share - mean, 2)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
