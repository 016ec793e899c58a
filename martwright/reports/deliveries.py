"""Delivery time and on-time performance reports by region, shipping lane, distance and seller."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    when,
    zip_with,
)

from martwright.functions.columns import mean_amount, ratio, total
from martwright.functions.dates import days_between, seconds_between
from martwright.functions.geo import great_circle_km
from martwright.operators.ordered import quantile_rank
from martwright.plans.sales import COORDINATE_COLUMNS, delivered_items, sold_items
from martwright.reports.revenue import revenue_and_items
from martwright.schema.source import APPROVED, DELIVERED, HANDED_OVER, PURCHASED
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

# Lower bounds of the distance bands in km, and the sentinel band for items without coordinates.
DISTANCE_BANDS_KM = (0, 100, 300, 1000, 2000)
UNKNOWN_BAND = -1

# Fulfillment stages in order, mapped to their start and end milestones.
STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
}


def performance_by_region(tables: Tables) -> DataFrame:
    """Return average delivery days and late rate per customer region, weighting items equally."""
    return (
        delivered_items(tables, "customer_region", "delivery_days", "is_late")
        .groupBy("customer_region")
        .agg(avg("delivery_days").alias("avg_days"), avg("is_late").alias("late_rate"))
    )


def late_orders_by_stage(tables: Tables) -> DataFrame:
    """Aggregate late orders, their revenue and review scores by region and most delayed stage.

    A stage's baseline is its lower median duration among the region's on-time orders that have all
    milestones. A late order is attributed to the stage that exceeds its baseline the most, with
    ties going to the earlier stage, or to 'unknown' if it lacks a milestone or a regional baseline.
    """
    stage_durations = array(
        *(days_between(*milestones) for milestones in STAGES.values())
    )
    complete_durations = when(
        size(array_compact(stage_durations)) == len(STAGES), stage_durations
    ).alias("lengths")
    orders = materialize(
        delivered_items(
            tables, "order_id", "customer_region", "is_late", "review_score", "price"
        )
        .groupBy("order_id", "customer_region", "is_late", "review_score")
        .agg(total("price").alias("revenue"))
        .join(
            tables["market_orders"].select("order_id", complete_durations), "order_id"
        )
    )
    stage_window = Window.partitionBy("customer_region", "stage")
    running_count, total_count = (
        F.sum("count").over(window)
        for window in (stage_window.orderBy("days"), stage_window)
    )
    medians = [
        expr(f"min(IF(stage = {n} AND is_half, days, NULL))")
        for n in range(len(STAGES))
    ]
    baselines = (
        orders.filter("is_late = 0")
        .select("customer_region", posexplode("lengths").alias("stage", "days"))
        .groupBy("customer_region", "stage", "days")
        .count()
        .withColumn("is_half", 2 * running_count >= total_count)
        .groupBy("customer_region")
        .agg(array(medians).alias("usual"))
    )
    stage_delays = zip_with(
        "lengths", "usual", lambda days, baseline_days: days - baseline_days
    )
    max_delay_position = array_position(stage_delays, array_max(stage_delays)).cast(
        "int"
    )
    most_delayed_stage = get(lit(list(STAGES)), max_delay_position - 1)
    return (
        orders.filter("is_late = 1")
        .join(baselines, "customer_region", "left")
        .groupBy(
            "customer_region",
            coalesce(most_delayed_stage, lit("unknown")).alias("stage"),
        )
        .agg(
            count("*").alias("late_orders"),
            total("revenue").alias("revenue"),
            avg(array_max(stage_delays)).alias("avg_excess_days"),
            avg("review_score").alias("avg_review"),
        )
    )


def lane_performance(tables: Tables) -> DataFrame:
    """Return freight, late rate and exact p50 and p90 delivery days per seller and customer state.

    Percentiles are computed from a histogram of whole days, which stays small even for the
    highest-volume lane.
    """
    lane_columns = ["seller_state", "customer_state"]
    lane_window = Window.partitionBy(*lane_columns)

    def compute_days_quantile(quantile: Fraction) -> Column:
        reaches_rank = col("so_far") >= quantile_rank(quantile)(col("all_timed"))
        return F.min(when(reaches_rank, col("delivery_days")))

    return (
        delivered_items(
            tables, *lane_columns, "delivery_days", "freight_value", "is_late"
        )
        .groupBy(*lane_columns, "delivery_days")
        .agg(
            count("*").alias("items"),
            count("delivery_days").alias("timed"),
            F.sum("freight_value").alias("freight"),
            F.sum("is_late").alias("late"),
        )
        .withColumn("so_far", F.sum("timed").over(lane_window.orderBy("delivery_days")))
        .withColumn("all_timed", F.sum("timed").over(lane_window))
        .groupBy(*lane_columns)
        .agg(
            F.sum("items").alias("items"),
            ratio(F.sum("freight"), F.sum("items")).alias("avg_freight"),
            ratio(F.sum("late"), F.sum("items")).alias("late_rate"),
            compute_days_quantile(Fraction(1, 2)).alias("median_days"),
            compute_days_quantile(Fraction(9, 10)).alias("p90_days"),
        )
    )


def freight_by_distance(tables: Tables) -> DataFrame:
    """Average freight and delivery days by weight class and seller-to-customer distance band."""
    when_clauses = " ".join(
        f"WHEN km >= {min_km} THEN {min_km}" for min_km in reversed(DISTANCE_BANDS_KM)
    )
    return (
        delivered_items(
            tables,
            *COORDINATE_COLUMNS,
            "weight_class",
            "freight_value",
            "delivery_days",
        )
        .withColumn("km", great_circle_km(*COORDINATE_COLUMNS))
        .groupBy(
            expr(f"CASE {when_clauses} ELSE {UNKNOWN_BAND} END").alias("band_km"),
            "weight_class",
        )
        .agg(
            count("*").alias("items"),
            mean_amount("freight_value").alias("avg_freight"),
            avg("delivery_days").alias("avg_days"),
        )
    )


def duration_percentiles(
    tables: Tables, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of seconds from purchase to delivery per region and weight class.

    The rank error is at most 0.1%.
    """
    group_columns = ["customer_region", "weight_class"]
    estimates = percentile_approx(
        "seconds", [percent / 100 for percent in percentiles], 1000
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)), "estimates")
    return (
        delivered_items(tables, *group_columns, PURCHASED, DELIVERED)
        .withColumn("seconds", seconds_between(PURCHASED, DELIVERED))
        .filter("seconds IS NOT NULL")
        .groupBy(*group_columns)
        .agg(count("*").alias("items"), estimates.alias("estimates"))
        .select("*", inline(percentile_pairs).alias("percentile", "delivery_seconds"))
        .select(*group_columns, "percentile", "items", "delivery_seconds")
    )


def seller_scorecard(tables: Tables) -> DataFrame:
    """Return each seller's sales, missed shipping deadlines, late orders and mean review per order."""
    order_columns = ["order_id", "is_delivered", "is_late", "review_score"]
    missed_deadline = col(HANDED_OVER) > col("shipping_limit_date")
    seller_metrics = (
        sold_items(
            tables,
            "seller_id",
            *order_columns,
            "price",
            HANDED_OVER,
            "shipping_limit_date",
        )
        .groupBy("seller_id", *order_columns)
        .agg(*revenue_and_items(), count_if(missed_deadline).alias("missed"))
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("items"),
            total("revenue").alias("revenue"),
            F.sum("missed").alias("missed_deadline_items"),
            count("*").alias("orders"),
            count_if("is_delivered").alias("delivered_orders"),
            F.sum("is_late").alias("late_orders"),
            avg("review_score").alias("avg_review"),
        )
    )
    all_sellers = (
        tables["sellers"].select("seller_id").join(seller_metrics, "seller_id", "left")
    )
    return all_sellers.fillna(
        0, [column for column in seller_metrics.columns if column != "avg_review"]
    )
