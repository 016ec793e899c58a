"""Order-level reports: order summary, fulfillment funnel and backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, unix_date

from martwright.functions.columns import ratio
from martwright.functions.dates import month_label, month_number
from martwright.operators.rollup import daily_balances
from martwright.plans.facts import with_milestones
from martwright.plans.orders import (
    items_per_order,
    payments_per_order,
    reviews_per_order,
)
from martwright.plans.sales import placed_orders
from martwright.schema.source import APPROVED, DELIVERED, HANDED_OVER, PURCHASED
from martwright.schema.star import UNKNOWN
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize_with_metrics

# Orders with these statuses will never be delivered, so they are excluded from the backlog.
ABANDONED_STATUSES = ("canceled", "unavailable")


def summarize_orders(tables: Tables) -> DataFrame:
    """Return one row per order, pre-aggregating items, payments and reviews to avoid join fan-out."""
    measure_columns = [
        "items",
        "sellers",
        "revenue",
        "freight",
        "payments",
        "amount_paid",
    ]
    return (
        tables["market_orders"]
        .join(items_per_order(tables["order_items"]), "order_id", "left")
        .join(payments_per_order(tables["order_payments"]), "order_id", "left")
        .join(reviews_per_order(tables["order_reviews"]), "order_id", "left")
        .select("order_id", *measure_columns, "payment_type", "reviews", "review_score")
        .fillna(0, [*measure_columns, "reviews"])
        .fillna({"payment_type": UNKNOWN})
    )


def fulfillment_funnel(orders: DataFrame) -> DataFrame:
    """Return order counts per milestone and average days per stage, by purchase month."""
    duration_columns = [
        "days_to_approve",
        "days_to_carrier",
        "days_carrier_to_customer",
        "days_total",
    ]
    return (
        with_milestones(orders)
        .groupBy(month_number(PURCHASED).alias("year_month"))
        .agg(
            count("*").alias("orders"),
            count(APPROVED).alias("approved"),
            count(HANDED_OVER).alias("handed_over"),
            count(DELIVERED).alias("delivered"),
            *(avg(column).alias(f"avg_{column}") for column in duration_columns),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def open_backlog(tables: Tables) -> DataFrame:
    """Return open and overdue order counts and average open order age per customer region and day.

    Each order emits a delta when it is placed, becomes overdue and is delivered. Average age is
    derived from a running sum of the open orders' purchase dates, in epoch days.
    """
    region = "customer_region"
    orders = (
        placed_orders(tables)
        .filter(
            isnotnull("purchase_date") & ~col("order_status").isin(*ABANDONED_STATUSES)
        )
        .selectExpr(
            region,
            "purchase_date",
            "delivered_date",
            "int(delivered_date IS NULL OR delivered_date > purchase_date) AS opens",
            "greatest(purchase_date, estimated_date + 1) AS overdue_from",
            """int(estimated_date IS NOT NULL
                   AND (delivered_date IS NULL OR delivered_date > overdue_from)) AS falls_due""",
        )
    )
    events_sql = """stack(3,
        purchase_date,   opens, 0,
        overdue_from,    0,     falls_due,
        delivered_date, -opens, -falls_due
    ) AS (full_date, opened, overdue)"""
    daily_deltas, date_bounds = materialize_with_metrics(
        orders.selectExpr(region, "purchase_date", events_sql)
        .groupBy(region, "full_date")
        .agg(
            F.sum("opened").alias("open_orders"),
            F.sum("overdue").alias("overdue_orders"),
            F.sum(col("opened") * unix_date("purchase_date")).alias("purchase_days"),
            F.min("purchase_date").alias("first"),
            F.max("purchase_date").alias("last"),
        ),
        first=F.min("first"),
        last=F.max("last"),
    )
    total_age_days = col("open_orders") * unix_date("full_date") - col("purchase_days")
    balances = daily_balances(
        daily_deltas.drop("first", "last"), [region], **date_bounds
    )
    return balances.withColumn(
        "avg_age_days", ratio(total_age_days, "open_orders")
    ).drop("purchase_days")
