"""Streaming jobs.

Each job streams the files available in `data_dir`, updates its table under `out_dir` and returns
it. When rerun with the same `out_dir`, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.facts import with_status_name
from martwright.plans.warehouse import Warehouse
from martwright.schema import live
from martwright.schema.star import DIM_ORDER_STATUS, FACT_ORDER_FULFILLMENT
from martwright.sources.extracts import Extracts
from martwright.sources.layer import Layer
from martwright.streaming.feeds import table_stream
from martwright.streaming.keyed_table import AppendOnlyTable, KeyedTable
from martwright.streaming.order_feed import (
    start_fulfillment_stream,
    start_status_history_stream,
)
from martwright.streaming.points import start_zip_centroids_stream
from martwright.streaming.reviews import (
    start_late_review_alerts_stream,
    start_latest_reviews_stream,
)
from martwright.streaming.sales import (
    start_address_history_stream,
    start_daily_revenue_stream,
)


def stream_fulfillment_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the nightly order feed into the fulfillment accumulating snapshot."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_fulfillment(Extracts(spark, data_dir)["market_orders"])
    start_fulfillment_stream(
        table_stream(spark, data_dir, "order_updates"), warehouse
    ).awaitTermination()
    snapshot = warehouse[FACT_ORDER_FULFILLMENT.name]
    return with_status_name(snapshot, warehouse[DIM_ORDER_STATUS.name])


def stream_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each order's time in each status from the order feed."""
    layer = Layer(spark, out_dir)
    start_status_history_stream(
        table_stream(spark, data_dir, "order_updates"), layer
    ).awaitTermination()
    return KeyedTable(layer, live.STATUS_HISTORY).read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily revenue per region as order items arrive."""
    layer = Layer(spark, out_dir)
    items = table_stream(spark, data_dir, "order_items")
    start_daily_revenue_stream(
        items, Extracts(spark, data_dir), layer
    ).awaitTermination()
    return layer[live.DAILY_REVENUE.name]


def stream_customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's address history from orders, handling out-of-order arrival."""
    layer = Layer(spark, out_dir)
    orders = table_stream(spark, data_dir, "market_orders")
    customers = Extracts(spark, data_dir)["order_customers"]
    start_address_history_stream(orders, customers, layer).awaitTermination()
    return KeyedTable(layer, live.ADDRESS_HISTORY).read()


def stream_latest_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest review for each order, handling out-of-order arrival."""
    layer = Layer(spark, out_dir)
    start_latest_reviews_stream(
        table_stream(spark, data_dir, "order_reviews"), layer
    ).awaitTermination()
    return KeyedTable(layer, live.LATEST_REVIEWS).read()


def stream_late_review_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the order and review streams to alert on late deliveries with poor reviews."""
    layer = Layer(spark, out_dir)
    orders = table_stream(spark, data_dir, "market_orders")
    reviews = table_stream(spark, data_dir, "order_reviews")
    start_late_review_alerts_stream(orders, reviews, layer).awaitTermination()
    return AppendOnlyTable(layer, live.LATE_REVIEW_ALERTS).read()


def stream_geo_centroid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the centroid and the total and distinct point counts for each zip code prefix."""
    layer = Layer(spark, out_dir)
    start_zip_centroids_stream(
        table_stream(spark, data_dir, "geolocation"), layer
    ).awaitTermination()
    centroids = KeyedTable(layer, live.ZIP_CENTROIDS).read()
    return centroids.select(
        "zip_code_prefix", "points", "distinct_points", "latitude", "longitude"
    )
