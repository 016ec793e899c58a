"""Weighted 2D k-means with explicit initial centroids, which MLlib's KMeans does not accept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.functions.columns import literal

Position = tuple[float, float]


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[Position], max_iterations: int
) -> DataFrame:
    """Run weighted k-means and return one row per cluster.

    Each row has the zero-based index (`centre`), the final centroid (`x`, `y`), and the point count
    (`points`) and total `weight` from the last assignment step.

    The input has `x`, `y` and `weight` and is scanned once per iteration, collecting only one row
    per cluster. Ties go to the lowest index, and an empty cluster keeps its previous centroid.
    """
    centroids = list(initial_centroids)
    for _ in range(max_iterations - 1):
        means = {
            row.centre: (row.x, row.y)
            for row in _cluster_means(points, centroids).collect()
        }
        new_centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    previous_centroids = points.sparkSession.tvf.posexplode(
        literal(centroids, "array<array<double>>")
    )
    return (
        previous_centroids.toDF("centre", "before")
        .join(_cluster_means(points, centroids), "centre", "left")
        .selectExpr(
            "centre",
            "coalesce(x, before[0]) AS x",
            "coalesce(y, before[1]) AS y",
            "zeroifnull(points) AS points",
            "zeroifnull(weight) AS weight",
        )
    )


def _cluster_means(points: DataFrame, centroids: Sequence[Position]) -> DataFrame:
    squared_distances = (
        "transform(centres, c -> (x - c[0]) * (x - c[0]) + (y - c[1]) * (y - c[1]))"
    )
    return (
        points.withColumn("centres", literal(centroids, "array<array<double>>"))
        .withColumn("squares", expr(squared_distances))
        .groupBy(
            expr("int(array_position(squares, array_min(squares))) - 1").alias("centre")
        )
        .agg(
            expr("sum(x * weight) / sum(weight) AS x"),
            expr("sum(y * weight) / sum(weight) AS y"),
            expr("count(*) AS points"),
            expr("sum(weight) AS weight"),
        )
    )
