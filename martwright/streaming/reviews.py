"""Streaming jobs for the latest review per order and alerts on poor reviews of late deliveries.

Both use Spark's state store without a watermark, because late-arriving rows must never be
dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, pmod, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import seconds_between
from martwright.plans.orders import reviews_per_order
from martwright.plans.sales import with_order_dates
from martwright.schema.live import LATE_REVIEW_ALERTS, LATEST_REVIEWS
from martwright.schema.source import DELIVERED
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import AVAILABLE_NOW, Trigger, apply_batches
from martwright.streaming.keyed_table import AppendOnlyTable, KeyedTable

POOR_SCORES = (1, 2)
ALERT_WINDOW_HOURS = 14 * 24

# A stream-stream join cannot adapt to skew, so each order's reviews are salted over this many keys.
_JOIN_SALTS = 16


def start_latest_reviews_stream(
    reviews: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest review per order; a late-arriving older review never overwrites it."""
    latest = reviews_per_order(reviews).withColumnRenamed("reviews", "reviews_seen")
    upsert = KeyedTable(layer, LATEST_REVIEWS).add
    return apply_batches(
        latest, upsert, layer, LATEST_REVIEWS.name, trigger, mode="update"
    )


def start_late_review_alerts_stream(
    orders: DataFrame,
    reviews: DataFrame,
    layer: Layer,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one alert as soon as a late delivery and a poor review of it have both arrived.

    Matches are deduplicated against the stored alerts. `dropDuplicates` on the stream would send
    every row of a heavily duplicated review to one task.
    """
    layout = LATE_REVIEW_ALERTS
    alerts = AppendOnlyTable(layer, layout)

    def append_new_alerts(batch_df: DataFrame, batch: Batch) -> None:
        alert_key = struct(*layout.key).alias("alert")
        batch_df = materialize(batch_df.distinct())
        existing = alerts.rows_for(batch_df).select(alert_key)
        alerts.add(
            batch_df.select("*", alert_key).join(existing, "alert", "left_anti"), batch
        )

    matches = join_poor_reviews_to_late_orders(orders, reviews)
    return apply_batches(matches, append_new_alerts, layer, layout.name, trigger)


def join_poor_reviews_to_late_orders(
    orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return poor reviews answered within the alert window around their order's late delivery.

    Both sides are filtered before the join, so only late orders and poor reviews are kept in state.
    """
    late_orders = (
        with_order_dates(orders)
        .filter("is_late = 1")
        .selectExpr(
            "order_id",
            f"{DELIVERED} AS delivered_at",
            "delivery_delay_days AS delay_days",
            f"explode(sequence(0, {_JOIN_SALTS - 1})) AS salt",
        )
    )
    answered_at = "review_answer_timestamp"
    poor_reviews = reviews.filter(
        col("review_score").isin(*POOR_SCORES) & isnotnull(answered_at)
    )
    salt = pmod(F.hash("review_id", answered_at, spark_partition_id()), _JOIN_SALTS)
    return (
        poor_reviews.select(*LATE_REVIEW_ALERTS.key, salt.alias("salt"))
        .join(late_orders, ["order_id", "salt"])
        .filter(
            F.abs(seconds_between("delivered_at", answered_at))
            <= ALERT_WINDOW_HOURS * 3600
        )
        .select(LATE_REVIEW_ALERTS.columns)
    )
