"""Customer segmentation, activity and retention reports, keyed by `customer_unique_id`.

Orders may be heavily skewed toward one customer. A customer's rows are therefore pre-aggregated to
one per day or month before they are shuffled to a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    unix_date,
)

from martwright.functions.columns import ratio, total
from martwright.functions.dates import days_between, month_label, month_number
from martwright.operators.ordered import quantile_rank, values_at_ranks
from martwright.operators.rollup import daily_balances
from martwright.plans.dimensions import (
    CUSTOMER_UNIQUE_ID,
    build_address_versions,
    with_next_version,
)
from martwright.plans.sales import get_dated_items, placed_orders
from martwright.schema.source import PURCHASED
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize_with_metrics

RFM_BUCKETS = 5

# 2^14 registers give a HyperLogLog sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def rfm_scores(tables: Tables) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by exact quintile.

    A score is 1 plus the number of quintile boundaries the value exceeds. Using twelve boundaries
    avoids three global rankings of all customers and gives tied values the same score.
    """
    customer_totals, date_bounds = materialize_with_metrics(
        get_dated_items(tables, CUSTOMER_UNIQUE_ID, "order_id", "price")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            unix_date(F.max("purchase_date")).alias("last_day"),
            count_distinct("order_id").alias("orders"),
            total("price").alias("revenue"),
        ),
        today=F.max("last_day"),
    )
    measures = {"last_day": "recency", "orders": "frequency", "revenue": "monetary"}
    measure_values = customer_totals.unpivot([], list(measures), "measure", "value")
    quintile_ranks = {
        f"q{bucket}": quantile_rank(Fraction(bucket, RFM_BUCKETS))
        for bucket in range(1, RFM_BUCKETS)
    }
    boundary_rows = values_at_ranks(
        measure_values, ["measure"], "value", quintile_ranks
    ).collect()
    boundaries = {measure: values for measure, *values in boundary_rows}

    def score_measure(measure: str) -> Column:
        exceeded_flags = (
            (col(measure) > boundary).cast("int")
            for boundary in boundaries.get(measure, [])
        )
        return sum(exceeded_flags, lit(1))

    return customer_totals.select(
        CUSTOMER_UNIQUE_ID,
        (lit(date_bounds["today"]) - col("last_day")).alias("recency_days"),
        "orders",
        "revenue",
        *(
            score_measure(measure).alias(f"{name}_score")
            for measure, name in measures.items()
        ),
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Return monthly active customers, retention and revenue per first-purchase month cohort."""
    return (
        get_dated_items(tables, CUSTOMER_UNIQUE_ID, "price")
        .groupBy(CUSTOMER_UNIQUE_ID, month_number("purchase_date").alias("month"))
        .agg(total("price").alias("revenue"))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            expr("month - cohort AS months_since"),
            "active_customers",
            "cohort_size",
            ratio("active_customers", "cohort_size").alias("retention"),
            "revenue",
        )
    )


def rolling_active_buyers(tables: Tables, window_days: int = 30) -> DataFrame:
    """Return exact distinct customers and revenue over the last `window_days`, per region and day.

    Each purchase date adds an active interval that ends when its window expires and starts no
    earlier than the end of the customer's previous one. The intervals never overlap, so a running
    sum gives the distinct customer count.
    """
    region = "customer_region"
    customer_window = Window.partitionBy(region, CUSTOMER_UNIQUE_ID).orderBy(
        "purchase_date"
    )
    events_sql = """stack(3,
        purchase_date,                          0, spent,
        greatest(purchase_date, previous_end),  1, NULL,
        own_end,                               -1, -spent
    ) AS (full_date, people, amount)"""
    daily_deltas, date_bounds = materialize_with_metrics(
        get_dated_items(tables, region, CUSTOMER_UNIQUE_ID, "price")
        .groupBy(region, CUSTOMER_UNIQUE_ID, "purchase_date")
        .agg(total("price").alias("spent"))
        .withColumn("own_end", date_add("purchase_date", window_days))
        .withColumn("previous_end", lag("own_end").over(customer_window))
        .selectExpr(region, "purchase_date", events_sql)
        .groupBy(region, "full_date")
        .agg(
            F.sum("people").alias("active_customers"),
            total("amount").alias(f"revenue_{window_days}_days"),
            F.max("purchase_date").alias("purchase_date"),
        ),
        first=F.min("full_date"),
        last=F.max("purchase_date"),
    )
    return daily_balances(daily_deltas.drop("purchase_date"), [region], **date_bounds)


def interstate_moves(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize moves between states from each customer's consecutive dated address versions."""
    versions = build_address_versions(customers, orders).filter(
        "start_date IS NOT NULL"
    )
    return (
        with_next_version(versions, "start_date", "city", "state")
        .filter("next IS NOT NULL")
        .groupBy(col("state").alias("from_state"), col("next.state").alias("to_state"))
        .agg(
            count("*").alias("moves"),
            count_distinct(CUSTOMER_UNIQUE_ID).alias("people"),
            count_if(col("city") != col("next.city")).alias("city_changes"),
            avg(days_between("start_date", "next.start_date")).alias(
                "avg_days_before_move"
            ),
        )
    )


def repurchase_by_lateness(tables: Tables, window_days: int = 90) -> DataFrame:
    """Return the repurchase rate within `window_days` of first delivery, by whether it was late.

    Customers whose first delivery is too recent for a full observation window are excluded.
    """
    first_order = F.min(struct(PURCHASED, "order_id", "delivered_date", "is_late"))
    # A delivery may be dated before its purchase, so exclude the first order itself explicitly.
    has_repurchased_sql = f"""exists(days, day ->
        datediff(day.purchase_date, first.delivered_date) BETWEEN 1 AND {window_days}
        AND (day.orders > 1 OR day.purchase_date > date(first.{PURCHASED})))"""
    counts_by_delivery_date, date_bounds = materialize_with_metrics(
        placed_orders(tables)
        .filter("purchase_date IS NOT NULL")
        .groupBy(CUSTOMER_UNIQUE_ID, "purchase_date")
        .agg(first_order.alias("first"), count("*").alias("orders"))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min("first").alias("first"),
            collect_list(struct("purchase_date", "orders")).alias("days"),
        )
        .groupBy("first.is_late", "first.delivered_date")
        .agg(
            count("*").alias("people"),
            count_if(expr(has_repurchased_sql)).alias("repeat_buyers"),
            F.max(array_max("days.purchase_date")).alias("last_purchase"),
        ),
        today=F.max("last_purchase"),
    )
    return (
        counts_by_delivery_date.filter(
            days_between("delivered_date", lit(date_bounds["today"])) >= window_days
        )
        .groupBy("is_late")
        .agg(
            F.sum("people").alias("people"),
            F.sum("repeat_buyers").alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", ratio("repeat_buyers", "people"))
    )


def buyer_sketches(tables: Tables) -> DataFrame:
    """Return the item count and a mergeable HLL sketch of customers per month and region."""
    sketch = hll_sketch_agg(CUSTOMER_UNIQUE_ID, SKETCH_PRECISION)
    return (
        get_dated_items(tables, "customer_region", CUSTOMER_UNIQUE_ID)
        .groupBy(month_number("purchase_date").alias("month"), "customer_region")
        .agg(count("*").alias("items"), sketch.alias("buyers"))
        .select(
            month_label("month").alias("year_month"),
            "customer_region",
            "items",
            "buyers",
        )
    )


def buyer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct customers by month, by region, by both and overall."""
    customer_estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        sketches.cube("year_month", "customer_region")
        .agg(F.sum("items").alias("items"), customer_estimate.alias("customers"))
        .fillna("all")
    )
