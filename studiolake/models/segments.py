"""Member engagement segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit, rint

from studiolake.plans.star import ReportInput, open_star
from studiolake.sources.folders import checkpoint

SCORES = (
    "booking_frequency_score",
    "attendance_consistency_score",
    "late_cancel_rate",
    "no_show_rate",
)
# Fixed, because partitioning affects the random initialisation of k-means.
PARTITIONS = 16


def engagement_segments(
    spark: SparkSession, source: ReportInput, count: int = 4
) -> DataFrame:
    """Return each member's engagement scores and segment, for retention targeting."""
    return segment_members(open_star(spark, source).member_engagement_features, count)


def segment_members(scores: DataFrame, count: int) -> DataFrame:
    """Add a ``segment`` from 1 to ``count``, ordered by ascending attendance. Null scores become 0.

    Scores have two decimal places, which bounds the number of distinct points. K-means runs on
    those points, weighted by member count. Using whole percentages in a fixed order makes every
    sum exact and the segments independent of how the input is partitioned.
    """
    members = scores.fillna(0.0, SCORES)
    points = members.groupBy(*SCORES).agg(F.count("*").alias("members"))
    count = min(count, points.count())
    if count < 2:
        return members.withColumn("segment", lit(1))
    points = checkpoint(
        points.repartition(PARTITIONS, *SCORES).sortWithinPartitions(*SCORES)
    )
    centroids = _centres(points, count)
    # Reinitialise each empty cluster at the point farthest from its nearest centroid. That point
    # is never reassigned, so the loop terminates within ``count`` iterations.
    while (
        len(
            ranked_ids := _rank_clusters_by_attendance(
                points, cluster := _nearest_centroid(centroids)
            )
        )
        < count
    ):
        centroids = [centroids[cluster_id - 1] for cluster_id in ranked_ids]
        centroids.append(_find_farthest_point(points, centroids))
    return members.withColumn(
        "segment", array_position(lit(ranked_ids), cluster).cast("int")
    )


def _to_percent(score: str) -> Column:
    return rint(col(score) * 100)


def _centres(points: DataFrame, count: int) -> list[list[float]]:
    features_df = points.withColumn(
        "features", array_to_vector(array(*map(_to_percent, SCORES)))
    )
    kmeans = KMeans(
        k=count, seed=0, weightCol="members", initSteps=count, tol=0.05, maxIter=200
    )
    return [centroid.tolist() for centroid in kmeans.fit(features_df).clusterCenters()]


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    return array(
        *[
            sum(
                (_to_percent(score) - coord) ** 2
                for score, coord in zip(SCORES, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a row's scores."""
    return array_position(
        _squared_distances(centroids), array_min(_squared_distances(centroids))
    )


def _find_farthest_point(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[float]:
    distance_and_coords = array(
        array_min(_squared_distances(centroids)), *map(_to_percent, SCORES)
    )
    return points.agg(F.max(distance_and_coords)).first()[0][1:]


def _rank_clusters_by_attendance(points: DataFrame, cluster: Column) -> list[int]:
    """Return the IDs of non-empty clusters in ascending order of mean member attendance."""
    attendance_sum = F.sum(_to_percent("attendance_consistency_score") * col("members"))
    means = (
        points.groupBy(cluster.alias("cluster"))
        .agg(attendance_sum / F.sum("members"))
        .collect()
    )
    return [
        cluster_id
        for _, cluster_id in sorted((mean, cluster_id) for cluster_id, mean in means)
    ]
