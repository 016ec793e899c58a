"""Incrementally update zip code centroids from a stream of geolocation points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import ratio
from martwright.functions.geo import finite
from martwright.schema.live import SEEN_POINTS, ZIP_CENTROIDS
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import AVAILABLE_NOW, Trigger, apply_batches
from martwright.streaming.keyed_table import AppendOnlyTable, KeyedTable

_AXES = {"latitude": "geolocation_lat", "longitude": "geolocation_lng"}


def start_zip_centroids_stream(
    points: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the centroid, point count and exact distinct point count for each zip code.

    Duplicates are detected against a table of previously seen points. `dropDuplicates` would send
    every row of a hot key to one task; here duplicates are pre-aggregated before the shuffle.
    """
    seen_points = AppendOnlyTable(layer, SEEN_POINTS)
    centroids = KeyedTable(layer, ZIP_CENTROIDS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        point = struct(SEEN_POINTS.columns).alias("point")
        seen = seen_points.rows_for(batch_df).select(point, lit(False).alias("is_new"))
        point_counts = (
            batch_df.groupBy(SEEN_POINTS.columns).count().select(point, "count")
        )
        flagged_points = point_counts.join(seen, "point", "left").fillna(
            {"is_new": True}
        )
        flagged_points = materialize(
            flagged_points.select("point.*", "count", "is_new")
        )
        deltas = _compute_centroid_deltas(flagged_points)
        existing_totals = centroids.rows_for(deltas).select(deltas.columns)
        # Write totals first: a batch replayed between the writes must still see its points as new.
        centroids.add(_compute_centroids(existing_totals.union(deltas)), batch)
        seen_points.add(flagged_points.filter("is_new"), batch)

    points_with_zip = points.filter("geolocation_zip_code_prefix IS NOT NULL")
    return apply_batches(
        points_with_zip, process_batch, layer, ZIP_CENTROIDS.name, trigger
    )


def _compute_centroid_deltas(flagged_points: DataFrame) -> DataFrame:
    """Compute what each distinct point in a batch adds to its zip code's running totals."""
    count = col("count")
    axis_cols = []
    for axis, source_col in _AXES.items():
        value = finite(source_col)
        axis_cols.append((value * count).alias(f"{axis}_sum"))
        axis_cols.append(
            when(value.isNotNull(), count).otherwise(0).alias(f"{axis}_count")
        )
    return flagged_points.select(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        count.alias("points"),
        col("is_new").cast("long").alias("distinct_points"),
        *axis_cols,
    )


def _compute_centroids(contributions: DataFrame) -> DataFrame:
    key, *sum_cols = contributions.columns
    totals = contributions.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return totals.withColumns(
        {axis: ratio(f"{axis}_sum", f"{axis}_count") for axis in _AXES}
    )
