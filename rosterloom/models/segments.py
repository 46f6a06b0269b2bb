"""Segment faculty with k-means on their event, sponsor, topic and chaired-event counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    struct,
)

from rosterloom.reports.facts import build_appearances, chaired
from rosterloom.workspace import materialize

FEATURE_COLUMNS = ("event_count", "sponsor_count", "topic_count", "chaired_count")

Centroid = list[float]


def segment_faculty(
    memberships: DataFrame, events: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each person's counts and ``segment``, numbered from 1 by ascending mean event count.

    The four counts are log-scaled for clustering. Most faculty share their feature vector with many
    others, so k-means runs on the distinct points, weighted by the number of people at each.
    """
    person_features = materialize(
        build_appearances(memberships, events, chaired())
        .groupBy("source_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("sponsor").alias("sponsor_count"),
            count_distinct("topic").alias("topic_count"),
            count_if("chaired").alias("chaired_count"),
        )
    ).withColumn("point", array(*map(log1p, FEATURE_COLUMNS)))
    points = materialize(
        person_features.groupBy("point", "event_count").agg(count("*").alias("people"))
    )
    if points.isEmpty():
        segment = lit(None).cast("int")
    else:
        segment = (
            _nearest_centroid(_fit_ordered_centroids(points, num_segments)).number + 1
        )
    return person_features.withColumn("segment", segment).drop("point")


def _fit_ordered_centroids(points: DataFrame, num_clusters: int) -> list[Centroid]:
    """Fit centroids for ``num_clusters`` non-empty clusters, or one per point if there are fewer."""
    centroids = [row.point for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        vectors = points.withColumn("features", array_to_vector(col("point")))
        model = KMeans(k=num_clusters, weightCol="people", maxIter=100, seed=1).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        clusters = _summarize_clusters(points, centroids)
        centroids = [centroids[cluster.number] for cluster in clusters]
        outlier = max(cluster.farthest for cluster in clusters)
        if len(centroids) == num_clusters or outlier.distance == 0:
            return centroids
        # k-means can yield too few clusters; seed another at the point farthest from its centroid.
        centroids.append(outlier.point)


def _summarize_clusters(points: DataFrame, centroids: list[Centroid]) -> list[Row]:
    """Return one summary row per non-empty cluster, ordered by ascending mean event count."""
    mean_events = F.sum(col("event_count") * col("people")) / F.sum("people")
    return (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.number")
        .agg(
            mean_events.alias("mean_events"),
            F.max(struct("nearest.distance", "point")).alias("farthest"),
        )
        .orderBy("mean_events", "number")
        .take(len(centroids))
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the index (``number``) and squared ``distance`` of the centroid nearest ``point``."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        distance = sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        # Break ties on coordinates so that cluster assignment does not depend on centroid order.
        tiebreaker = lit(centroid).alias("centre")
        return struct(
            distance.alias("distance"), tiebreaker, lit(index).alias("number")
        )

    return array_min(array(*(build_candidate(*item) for item in enumerate(centroids))))
