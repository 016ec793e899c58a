"""Incrementally update daily revenue and address history from item and order streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import total
from martwright.operators.buckets import semi_join_by_key
from martwright.plans.dimensions import (
    combine_versions,
    build_address_versions,
    with_validity_intervals,
)
from martwright.plans.sales import join_staged_items
from martwright.schema.live import ADDRESS_HISTORY, DAILY_REVENUE
from martwright.sources.extracts import Tables
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import AVAILABLE_NOW, Trigger, apply_batches
from martwright.streaming.keyed_table import KeyedTable


def start_daily_revenue_stream(
    items: DataFrame, tables: Tables, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate item revenue by purchase date and region, with no cutoff for late data.

    Each micro-batch joins only the rows of `tables` it references, so the rest are never shuffled.
    The totals table is small (bounded by dates and regions), so it is overwritten in full.
    """
    key_cols = DAILY_REVENUE.key
    layer.create(DAILY_REVENUE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        orders = materialize(
            semi_join_by_key(tables["market_orders"], batch_df, ["order_id"])
        )
        sources = {
            "order_items": batch_df,
            "market_orders": orders,
            "order_customers": semi_join_by_key(
                tables["order_customers"], orders, ["customer_id"]
            ),
            "products": semi_join_by_key(tables["products"], batch_df, ["product_id"]),
            "sellers": semi_join_by_key(tables["sellers"], batch_df, ["seller_id"]),
        }
        sales = join_staged_items(
            sources, *key_cols, "is_first_item", "price", "freight_value"
        )
        deltas = sales.selectExpr(
            *key_cols,
            "1 AS items",
            "int(is_first_item) AS orders",
            "price AS revenue",
            "freight_value AS freight",
        )
        totals = (
            layer[DAILY_REVENUE.name]
            .unionByName(deltas)
            .groupBy(*key_cols)
            .agg(
                *(F.sum(count).alias(count) for count in ("items", "orders")),
                *(total(amount).alias(amount) for amount in ("revenue", "freight")),
            )
        )
        layer.replace(DAILY_REVENUE.name, totals, batch)

    return apply_batches(items, process_batch, layer, DAILY_REVENUE.name, trigger)


def start_address_history_stream(
    orders: DataFrame,
    customers: DataFrame,
    layer: Layer,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each customer's address history from the order stream.

    A late-arriving order can reorder versions, so each micro-batch atomically rewrites all versions
    of the affected customers. Readers always see exactly one current version.
    """
    history = KeyedTable(layer, ADDRESS_HISTORY)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates = materialize(
            build_address_versions(
                semi_join_by_key(customers, batch_df, ["customer_id"]), batch_df
            )
        )
        versions = combine_versions(
            history.rows_for(updates).select(updates.columns).union(updates)
        )
        history.add(with_validity_intervals(versions), batch)

    return apply_batches(orders, process_batch, layer, ADDRESS_HISTORY.name, trigger)
