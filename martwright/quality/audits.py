"""Audits that flag orders and addresses for manual review."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    desc,
    expr,
    inline,
    levenshtein,
    lit,
    struct,
    zeroifnull,
)

from martwright.functions.columns import TOTAL_TYPE, total
from martwright.functions.dates import seconds_between
from martwright.functions.text import clean_text
from martwright.operators.joins import skew_safe_join
from martwright.operators.ordered import top_n_per_group
from martwright.operators.sampling import stratified_sample
from martwright.plans.dimensions import CUSTOMER_UNIQUE_ID, clean_customer_addresses
from martwright.plans.sales import placed_orders
from martwright.schema.source import APPROVED, DELIVERED, HANDED_OVER, PURCHASED
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

# Violation name -> (milestone, the milestone it must not precede).
SEQUENCE_VIOLATION_RULES = {
    "approved_before_purchase": (APPROVED, PURCHASED),
    "carrier_before_approval": (HANDED_OVER, APPROVED),
    "delivered_before_carrier": (DELIVERED, HANDED_OVER),
    "delivered_before_purchase": (DELIVERED, PURCHASED),
}
STATUS_VIOLATION_RULES = {
    "no_purchase_time": f"{PURCHASED} IS NULL",
    "delivered_without_time": f"order_status = 'delivered' AND {DELIVERED} IS NULL",
    "time_without_delivered": f"order_status != 'delivered' AND {DELIVERED} IS NOT NULL",
}


def find_milestone_violations(orders: DataFrame) -> DataFrame:
    """Return order milestones that are missing, out of sequence or inconsistent with the status."""
    checks = []
    for violation, (milestone, predecessor) in SEQUENCE_VIOLATION_RULES.items():
        seconds_early = seconds_between(milestone, predecessor)
        checks.append(struct(lit(violation), seconds_early > 0, seconds_early))
    for violation, condition in STATUS_VIOLATION_RULES.items():
        checks.append(struct(lit(violation), expr(condition), lit(None)))
    return (
        orders.withColumn("order_status", clean_text("order_status"))
        .select(
            "order_id", inline(array(checks)).alias("fault", "applies", "seconds_early")
        )
        .filter("applies")
        .drop("applies")
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments do not equal the total price and freight of their items.

    The tables are unioned and aggregated together to avoid join fan-out.
    """
    charges = items.selectExpr(
        "order_id", "true AS is_item", "price + freight_value AS amount"
    )
    receipts = payments.selectExpr(
        "order_id", "false AS is_item", "payment_value AS amount"
    )
    outcome_expr = """CASE
        WHEN NOT has_items THEN 'no_items'
        WHEN only_items THEN 'no_payment'
        WHEN amount_paid > amount_due THEN 'overpaid'
        WHEN amount_paid < amount_due THEN 'underpaid'
    END"""
    return (
        charges.union(receipts)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            zeroifnull(total(expr("IF(is_item, amount, NULL)"))).alias("amount_due"),
            zeroifnull(total(expr("IF(is_item, NULL, amount)"))).alias("amount_paid"),
            bool_or("is_item").alias("has_items"),
            bool_and("is_item").alias("only_items"),
        )
        .selectExpr(
            "order_id",
            "amount_due",
            "amount_paid",
            f"CAST(amount_paid - amount_due AS {TOTAL_TYPE}) AS difference",
            f"{outcome_expr} AS outcome",
        )
        .filter("outcome IS NOT NULL")
    )


def find_version_mismatches(tables: Tables) -> DataFrame:
    """Return orders whose address differs from the version valid on their purchase date.

    The valid version is the running maximum of the versions a customer has used. Orders are
    pre-aggregated to one row per customer and day, so the size of each window partition is
    bounded by the number of calendar days, even for skewed customers.
    """
    address_cols = ["customer_zip", "customer_city", "customer_state"]
    orders = placed_orders(tables).filter("purchase_date IS NOT NULL")
    orders = materialize(
        orders.select("order_id", CUSTOMER_UNIQUE_ID, "purchase_date", *address_cols)
    )
    start_dates = orders.groupBy(CUSTOMER_UNIQUE_ID, *address_cols).agg(
        F.min("purchase_date").alias("start_date")
    )
    versioned_orders = skew_safe_join(
        orders, start_dates, [CUSTOMER_UNIQUE_ID, *address_cols], "inner"
    ).select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        "purchase_date",
        struct("start_date", *address_cols).alias("own"),
    )
    running_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("purchase_date")
    mismatch_days = (
        versioned_orders.groupBy(CUSTOMER_UNIQUE_ID, "purchase_date")
        .agg(F.min("own").alias("oldest"), F.max("own").alias("newest"))
        .withColumn("valid", F.max("newest").over(running_window))
        .filter("oldest != valid")
    )
    return (
        skew_safe_join(
            versioned_orders,
            mismatch_days,
            [CUSTOMER_UNIQUE_ID, "purchase_date"],
            "inner",
        )
        .filter("own != valid")
        .selectExpr(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            "purchase_date",
            "own.customer_zip AS own_zip",
            "own.start_date AS own_start_date",
            "valid.customer_zip AS valid_zip",
            "valid.customer_city AS valid_city",
            "valid.customer_state AS valid_state",
            "valid.start_date AS valid_start_date",
        )
    )


def find_city_misspellings(
    customers: DataFrame, geolocation: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Return customer cities 1 to `max_edits` edits from their zip's most frequent spelling."""
    spelling_counts = (
        geolocation.groupBy(
            col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            clean_text("geolocation_city").alias("usual_city"),
        )
        .count()
        .filter("usual_city != ''")
    )
    top_spellings = top_n_per_group(
        spelling_counts, ["zip_code_prefix"], [desc("count"), "usual_city"], 1
    )
    customer_cities = (
        clean_customer_addresses(customers)
        .groupBy("zip_code_prefix", "city")
        .agg(count("*").alias("customer_records"))
    )
    edit_distance = levenshtein("city", "usual_city").alias("edit_distance")
    return (
        skew_safe_join(customer_cities, top_spellings, ["zip_code_prefix"], "inner")
        .select(
            "zip_code_prefix", "city", "usual_city", edit_distance, "customer_records"
        )
        .filter(col("edit_distance").between(1, max_edits))
    )


def sample_orders(tables: Tables, fraction: Fraction = Fraction(1, 100)) -> DataFrame:
    """Return a deterministic sample of orders, stratified by region and status, with weights."""
    strata = ["customer_region", "order_status"]
    orders = placed_orders(tables).select("order_id", *strata)
    sample = stratified_sample(orders, strata, "order_id", fraction)
    return sample.withColumnRenamed("stratum_rows", "stratum_orders")
