"""Aggregate and deduplicate tables to one row per order.

The top row is selected by taking the minimum of a struct that sorts it first. Unlike a ranking
window, this allows partial aggregation before the shuffle, can share a pass with counts and sums,
and works on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    isnull,
    max_by,
    negative,
    struct,
)

from martwright.functions.columns import total
from martwright.functions.text import clean_text
from martwright.operators.buckets import anti_join_by_key
from martwright.schema.source import ORDERS

REVIEW_COLUMNS = (
    "review_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Return each order's payment count and total, and its largest payment's type and installments.

    Ties are broken by lowest sequence number, then type, then installments.
    """
    sort_key = struct(
        isnull("payment_value"),
        negative("payment_value"),
        "payment_sequential",
        clean_text("payment_type").alias("payment_type"),
        "payment_installments",
    )
    return (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(sort_key).alias("largest"),
            count("*").alias("payments"),
            total("payment_value").alias("amount_paid"),
        )
        .selectExpr(
            "* EXCEPT (largest)", "largest.payment_type", "largest.payment_installments"
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Return each order's review count and latest review, by answer time then creation time.

    Null timestamps are treated as oldest. Ties are broken by lowest review ID, then score.
    """
    recency_sort_keys = [
        expr(sort_expr)
        for column in ("review_answer_timestamp", "review_creation_date")
        for sort_expr in (f"{column} IS NULL", f"TIMESTAMP_NTZ '1970-01-01' - {column}")
    ]
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(struct(*recency_sort_keys, *REVIEW_COLUMNS)).alias("latest"),
            count("*").alias("reviews"),
        )
        .select(
            "order_id", *(f"latest.{column}" for column in REVIEW_COLUMNS), "reviews"
        )
    )


def items_per_order(items: DataFrame) -> DataFrame:
    """Return the item count, distinct seller count, revenue and freight for each order."""
    return items.groupBy("order_id").agg(
        count("*").alias("items"),
        count_distinct("seller_id").alias("sellers"),
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
    )


def get_latest_order_states(updates: DataFrame) -> DataFrame:
    """Return the most recently extracted record for each order in the nightly feed."""
    order_struct = struct(*ORDERS.columns)
    latest_states = updates.groupBy("order_id").agg(
        max_by(order_struct, "extracted_at").alias("newest")
    )
    return latest_states.select("newest.*")


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `orders` with the latest records from the nightly feed upserted."""
    latest_states = get_latest_order_states(updates)
    return anti_join_by_key(orders, updates, ORDERS.key).unionByName(latest_states)
