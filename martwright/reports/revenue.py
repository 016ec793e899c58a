"""Revenue reports by date, geography and product. Revenue sums item prices across all statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    month,
    negative,
    posexplode,
    quarter,
    sequence,
    sort_array,
    struct,
    year,
)

from martwright.functions.columns import TOTAL_TYPE, ratio, total
from martwright.functions.dates import date_key, day_name, month_label, month_number
from martwright.operators.rollup import hierarchy_rollup
from martwright.operators.sets import union_with_label
from martwright.plans.sales import get_dated_items, sold_items
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize, materialize_with_metrics


def revenue_and_items() -> list[Column]:
    """Return the revenue and item count aggregations shared by most reports."""
    return [total("price").alias("revenue"), count("*").alias("items")]


def yearly_revenue(tables: Tables) -> DataFrame:
    """Return revenue by ascending purchase year. Items with no purchase time have a null year."""
    items = sold_items(tables, "year", "price")
    return items.groupBy("year").agg(total("price").alias("revenue")).orderBy("year")


def top_categories(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the top categories by revenue, breaking ties by ascending category name."""
    sort_key = struct(negative("revenue"), "product_category", "revenue")
    return (
        sold_items(tables, "product_category", "price")
        .groupBy("product_category")
        .agg(total("price").alias("revenue"))
        .orderBy(desc("revenue"), "product_category")
        .limit(top_n)
        .select(posexplode(sort_array(collect_list(sort_key))).alias("index", "top"))
        .selectExpr("top.product_category", "index + 1 AS position", "top.revenue")
    )


def date_rollup(tables: Tables) -> DataFrame:
    """Roll up revenue, freight, items and orders by day, month, quarter, year and grand total."""
    daily_totals = (
        sold_items(tables, "purchase_date", "price", "freight_value", "is_first_item")
        .groupBy(col("purchase_date").alias("full_date"))
        .agg(
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
            count("*").alias("items"),
            count_if("is_first_item").alias("orders"),
        )
        .withColumns(
            {
                "year": year("full_date"),
                "quarter_no": quarter("full_date"),
                "month_no": month("full_date"),
            }
        )
    )
    levels = {
        "year": "year",
        "quarter": "quarter_no",
        "month": "month_no",
        "day": "full_date",
    }
    return hierarchy_rollup(daily_totals, levels)


def geography_rollup(tables: Tables) -> DataFrame:
    """Roll up revenue, items and distinct orders by customer and seller region, state and city.

    An order has one customer address, so order counts are additive on the customer side. It may
    have several sellers, so the seller side counts distinct orders at each rollup level.
    """
    levels = {"region": "region", "state": "state", "city": "city"}
    geo_columns = [
        f"{side}_{level}" for side in ("customer", "seller") for level in levels
    ]
    items = sold_items(tables, "order_id", *geo_columns, "price")
    order_routes = materialize(
        items.groupBy("order_id", *geo_columns).agg(*revenue_and_items())
    )

    def select_side(side: str) -> DataFrame:
        side_columns = [col(f"{side}_{level}").alias(level) for level in levels]
        return order_routes.select(*side_columns, "order_id", "revenue", "items")

    measures = [
        total("revenue").alias("revenue"),
        F.sum("items").alias("items"),
        count_distinct("order_id").alias("orders"),
    ]
    rollups_by_side = {
        "customer": hierarchy_rollup(
            select_side("customer").groupBy(*levels).agg(*measures), levels
        ),
        "seller": hierarchy_rollup(select_side("seller"), levels, measures),
    }
    return union_with_label("side", rollups_by_side)


def product_rollup(tables: Tables) -> DataFrame:
    """Roll up revenue and items by product, category and total, with share of parent revenue."""
    levels = {"category": "product_category", "product": "product_id"}
    items = sold_items(tables, *levels.values(), "price")
    product_totals = items.groupBy(*levels.values()).agg(*revenue_and_items())
    totals = materialize(hierarchy_rollup(product_totals, levels))
    parent_totals = totals.filter("level != 'product'").selectExpr(
        "IF(level = 'total', 'category', 'product') AS child_level",
        "product_category AS parent",
        "revenue AS parent_revenue",
    )
    join_expr = "level = child_level AND IF(level = 'product', product_category, NULL) <=> parent"
    share = ratio("revenue", "parent_revenue").alias("share_of_parent")
    return totals.join(parent_totals, expr(join_expr), "left").select(
        *totals.columns, share
    )


def drill_down(tables: Tables, path: Sequence[str]) -> DataFrame:
    """Roll up revenue and items along a drill path of mart columns, including a grand total."""
    leaf_totals = (
        sold_items(tables, *path, "price").groupBy(*path).agg(*revenue_and_items())
    )
    return hierarchy_rollup(leaf_totals, {column: column for column in path})


def category_region_trend(tables: Tables) -> DataFrame:
    """Return gap-filled monthly revenue by category and region, with running totals and growth."""
    keys = ["product_category", "customer_region"]
    monthly, metrics = materialize_with_metrics(
        get_dated_items(tables, *keys, "price")
        .groupBy(*keys, month_number("purchase_date").alias("month"))
        .agg(total("price").alias("revenue")),
        last=F.max("month"),
    )
    months = explode(sequence("month", lit(metrics["last"]).cast("int")))
    spine = (
        monthly.groupBy(*keys)
        .agg(F.min("month").alias("month"))
        .withColumn("month", months)
    )
    window = Window.partitionBy(*keys).orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(window)
        return ratio(col("revenue") - prior_revenue, prior_revenue)

    gap_filled = spine.join(monthly, [*keys, "month"], "left").fillna(0)
    return gap_filled.select(
        *keys,
        month_label("month").alias("year_month"),
        "revenue",
        F.sum("revenue").over(window).cast(TOTAL_TYPE).alias("running_revenue"),
        F.sum("revenue")
        .over(window.rowsBetween(-2, 0))
        .cast(TOTAL_TYPE)
        .alias("revenue_3_months"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def payment_mix_by_region(tables: Tables) -> DataFrame:
    """Return the order count and share of each payment type within each customer region."""
    region_orders = F.sum("orders").over(Window.partitionBy("customer_region"))
    return (
        sold_items(tables, "customer_region", "payment_type", "is_first_item")
        .filter("is_first_item")
        .groupBy("customer_region", "payment_type")
        .agg(count("*").alias("orders"))
        .withColumn("share", ratio("orders", region_orders))
    )


def date_role_activity(tables: Tables) -> DataFrame:
    """Count the items purchased, delivered and due on each day in a single scan."""
    roles = {
        "purchase_date": "purchased_items",
        "delivered_date": "delivered_items",
        "estimated_date": "due_items",
    }
    return (
        sold_items(tables, *roles)
        .unpivot([], list(roles), "role", "full_date")
        .groupBy("full_date")
        .agg(
            *(count_if(col("role") == role).alias(name) for role, name in roles.items())
        )
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            day_name("full_date").alias("day_name"),
            *roles.values(),
        )
    )
