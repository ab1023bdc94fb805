"""Cluster tasks by alarm behaviour, such as healthy, flapping or persistently failing."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lag, max_by, struct

from tocsin.operators.rules import TEMPLATE_BOUND
from tocsin.operators.sequences import Sequences
from tocsin.session import materialize

MIN_MEASUREMENTS = 10
_FEATURES = ["high_share", "flip_share"]

Centroid = tuple[float, float]


def compute_task_features(measurements: DataFrame) -> DataFrame:
    """Compute, per task, the fraction of values above the bound and of consecutive pairs that cross it."""
    flagged = measurements.select(
        col("id").alias("task_id"), "seq", (col("value") > TEMPLATE_BOUND).alias("high")
    )
    transitions = Sequences.of(flagged, ["task_id"], ["seq"]).look_back(
        1, lambda window: {"flip": col("high") != lag("high").over(window)}
    )
    features = transitions.rows.groupBy("task_id").agg(
        count("*").alias("seen"),
        expr("avg(int(high)) AS high_share"),
        expr("avg(int(flip)) AS flip_share"),
    )
    return features.filter(col("seen") >= MIN_MEASUREMENTS).drop("seen")


def nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the squared ``distance`` and ``cluster_no`` of a task's nearest centroid."""
    distance_exprs = [
        f"struct(pow(high_share - {high!r}D, 2) + pow(flip_share - {flip!r}D, 2) AS distance, {index} AS cluster_no)"
        for index, (high, flip) in enumerate(centroids or [(0.0, 0.0)])
    ]
    return expr(f"array_min(array({', '.join(distance_exprs)}))")


def fit_centroids(features: DataFrame, clusters: int) -> list[Centroid]:
    """Fit k-means to the distinct feature vectors, weighted by task count.

    Centroids are sorted by ascending ``high_share``, then ``flip_share``. No cluster is empty.
    """
    points = materialize(features.groupBy(*_FEATURES).count())
    first_points = points.select(*_FEATURES).take(clusters + 1)
    if len(first_points) <= clusters:
        return sorted(map(tuple, first_points))
    k_means = KMeans(k=clusters, weightCol="count", maxIter=200, tol=1e-6, seed=0)
    model = k_means.fit(
        points.withColumn("features", array_to_vector(array(*_FEATURES)))
    )
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    while True:
        nonempty_clusters = (
            points.select(nearest_centroid(centroids)["cluster_no"])
            .distinct()
            .collect()
        )
        centroids = sorted(centroids[index] for (index,) in nonempty_clusters)
        if len(centroids) == clusters:
            return centroids
        # K-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
        farthest_point = points.select(
            max_by(struct(*_FEATURES), nearest_centroid(centroids)["distance"])
        )
        centroids.append(tuple(farthest_point.collect()[0][0]))
