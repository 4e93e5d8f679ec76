"""Cluster stations by hourly departure profile to distinguish commuter, workplace and leisure stations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.analytics.seasons import departures
from ridelake.operators.lookup import Lookup
from ridelake.session import checkpointed

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 10
# K-means samples initial centroids per partition, so fixed partitioning makes seeded runs reproducible anywhere.
_NUM_PARTITIONS = 8


def build_hourly_profiles(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return hourly departure shares (`profile`) and the earliest peak hour for stations with at least `min_trips`."""
    hourly_counts_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0))" for hour in _HOURS
    )
    return (
        departures(trips)
        .groupBy("station_id", F.hour("starttime").alias("hour"))
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("num_trips"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .where(F.col("num_trips") >= min_trips)
        .selectExpr(
            "station_id",
            "num_trips",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, trips -> trips / num_trips) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Group stations into `k` clusters, or one per distinct profile if there are fewer than `k`.

    Adds `cluster_id` (the smallest station ID in the cluster) and the Euclidean distance to the cluster centroid.
    """
    stations = checkpointed(
        profiles.repartition(_NUM_PARTITIONS, "station_id").sortWithinPartitions(
            "station_id"
        )
    )
    clustered_df = _assign_clusters(
        stations, stations.select("profile").distinct().limit(k).count(), seed
    )
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = clustered_df.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"),
        F.expr(f"array({centroid_sql}) AS centre"),
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    )
    with_centroids = Lookup.of(centroids).join_to(
        clustered_df, ["cluster"], spread_by=["station_id"]
    )
    return with_centroids.selectExpr(
        "station_id",
        "num_trips",
        "peak_hour",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0d, (total, square) -> total + square)) AS centre_distance",
    )


def _assign_clusters(stations: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with the next seed if any cluster is empty."""
    if k < 2:
        return stations.withColumn("cluster", F.lit(0))
    features_df = stations.withColumn("features", array_to_vector(F.col("profile")))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(f"k-means left a cluster empty in {_MAX_ATTEMPTS} attempts")
