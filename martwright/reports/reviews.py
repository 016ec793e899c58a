"""Customer review reports. An order's score is taken from its latest review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    size,
    when,
)

from martwright.functions.text import distinct_words
from martwright.operators.components import component_roots
from martwright.operators.joins import skew_safe_join
from martwright.plans.sales import with_order_dates, delivered_items, sold_items
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize, materialize_with_metrics

# Sentinel token for counting orders with at least one word. Real words are never empty.
ANY_WORD_SENTINEL = ""


def average_score_per_order(tables: Tables) -> DataFrame:
    """Return the average review score over orders, and the item-weighted average for comparison."""
    order_score = when(col("is_first_item"), col("review_score"))
    return sold_items(tables, "is_first_item", "review_score").agg(
        count_if("is_first_item").alias("orders"),
        count(order_score).alias("reviewed_orders"),
        avg(order_score).alias("avg_review"),
        avg("review_score").alias("item_weighted_review"),
    )


def average_score_by_lateness(tables: Tables) -> DataFrame:
    """Return the average review score for late and on-time deliveries, counting each order once."""
    return (
        delivered_items(tables, "order_id", "is_late", "review_score")
        .distinct()
        .groupBy("is_late")
        .agg(
            count("*").alias("orders"),
            count("review_score").alias("reviewed_orders"),
            avg("review_score").alias("avg_review"),
        )
    )


def tokenize_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct review words per delivered order, plus `ANY_WORD_SENTINEL` if it has any."""
    messages = reviews.filter("review_comment_message IS NOT NULL")
    return (
        skew_safe_join(
            messages,
            with_order_dates(orders).filter("is_delivered"),
            ["order_id"],
            "inner",
        )
        .withColumn("words", distinct_words("review_comment_message"))
        .withColumn(
            "words", when(size("words") > 0, array_append("words", ANY_WORD_SENTINEL))
        )
        .select(explode("words").alias("word"), "order_id", "is_late")
        .distinct()
    )


def terms_by_lateness(
    reviews: DataFrame, orders: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Compute each word's smoothed lift in reviews of late versus on-time deliveries."""
    is_sentinel = col("word") == ANY_WORD_SENTINEL
    counts, totals = materialize_with_metrics(
        tokenize_reviews(reviews, orders)
        .groupBy("word")
        .agg(
            F.sum("is_late").alias("late_orders"),
            expr("sum(1 - is_late) AS on_time_orders"),
        ),
        late_orders=F.sum(when(is_sentinel, col("late_orders"))),
        on_time_orders=F.sum(when(is_sentinel, col("on_time_orders"))),
    )
    late_rate, on_time_rate = (
        (col(name) + 1) / ((totals[name] or 0) + 2)
        for name in ("late_orders", "on_time_orders")
    )
    frequent = counts.filter(
        ~is_sentinel & (col("late_orders") + col("on_time_orders") >= min_orders)
    )
    return frequent.withColumn("late_lift", late_rate / on_time_rate)


def order_groups(reviews: DataFrame) -> DataFrame:
    """Group reviewed orders into connected components linked by shared review IDs.

    Orders that share a review are linked to their minimum order ID rather than pairwise, which
    keeps the edge list small for the connected components search.
    """
    pairs = reviews.select("order_id", "review_id").dropna().distinct()
    min_order_ids = pairs.groupBy("review_id").agg(
        F.min("order_id").alias("first_order")
    )
    pairs = materialize(skew_safe_join(pairs, min_order_ids, ["review_id"], "inner"))

    roots = component_roots(pairs.select("order_id", "first_order")).toDF(
        "order_id", "root"
    )
    orders = materialize(
        pairs.groupBy("order_id")
        .agg(count_if(col("order_id") == col("first_order")).alias("own_reviews"))
        .join(roots, "order_id", "left")
        .select(
            "order_id", coalesce("root", "order_id").alias("group_id"), "own_reviews"
        )
    )
    group_sizes = orders.groupBy("group_id").agg(
        count("*").alias("group_orders"), F.sum("own_reviews").alias("group_reviews")
    )
    grouped_orders = skew_safe_join(orders, group_sizes, ["group_id"], "inner")
    return grouped_orders.select(
        "order_id", "group_id", "group_orders", "group_reviews"
    )
