"""Cluster videos by content using k-means on L2-normalized vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import top_per_group
from reelkin.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    ensure_parallelism,
)


def cluster_vectors(
    vectors: DataFrame, num_clusters: int = 20, iterations: int = 10, seed: int = 42
) -> DataFrame:
    """Return ``(id, cluster_id, distance)`` for non-zero ``(id, features)`` rows.

    ``cluster_id`` is the lowest id in the cluster, and ``distance`` is the squared distance from
    the normalized vector to its centroid. Identical vectors share a cluster. There are fewer
    than ``num_clusters`` clusters only if there are fewer distinct unit vectors.
    """
    raw = ensure_parallelism(vectors, "id").select(
        "id", array_to_vector(F.col("features")).alias("raw")
    )
    normalized = (
        Normalizer(inputCol="raw", outputCol="features").transform(raw).drop("raw")
    )
    normalized, hash_range = checkpoint_with_metrics(
        normalized,
        low=F.min(F.xxhash64("features")),
        high=F.max(F.xxhash64("features")),
    )
    # MLlib needs at least two distinct points.
    if hash_range["low"] == hash_range["high"]:
        assignments = normalized.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, maxIter=iterations, seed=seed, predictionCol="cluster"
        )
        assignments = kmeans.fit(normalized).transform(normalized)
    assignments = assignments.withColumn(
        "direction", vector_to_array(F.col("features"))
    )
    centroids, num_found = checkpoint_with_count(_summarise_clusters(assignments))
    if num_found < num_clusters:
        assignments = _fill_empty_clusters(
            assignments, num_clusters - num_found, first_new=num_clusters
        )
        centroids = _summarise_clusters(assignments)

    squared_diffs = F.zip_with(
        "direction", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one row per cluster.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.select("id", "cluster_id", distance.alias("distance"))


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    return assignments.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"), centroid.alias("mean")
    )


def _fill_empty_clusters(
    assignments: DataFrame, num_missing: int, first_new: int
) -> DataFrame:
    """Move up to ``num_missing`` distinct vectors to their own clusters without emptying others."""
    distinct_vectors = assignments.select("cluster", "direction").distinct()
    candidates = top_per_group(
        distinct_vectors, ["cluster"], ["direction"], num_missing + 1
    ).filter("rank > 1")
    selected = candidates.orderBy("rank", "cluster").limit(num_missing)
    new_cluster = (first_new + F.monotonically_increasing_id()).alias("own_cluster")
    reassignments = checkpoint(selected.select("direction", new_cluster))
    joined = assignments.join(F.broadcast(reassignments), "direction", "left")
    return joined.withColumn("cluster", F.coalesce("own_cluster", "cluster")).drop(
        "own_cluster"
    )
