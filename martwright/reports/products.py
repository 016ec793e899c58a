"""Product reports: top products, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit

from martwright.functions.columns import TOTAL_TYPE, total
from martwright.operators.ordered import top_n_per_group, with_running_totals
from martwright.operators.pairs import find_frequent_pairs
from martwright.plans.sales import sold_items
from martwright.reports.revenue import revenue_and_items
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

# A product gets the first class whose threshold (in percent) exceeds the cumulative revenue share
# of the products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue per category and customer region."""
    group_columns = ["customer_region", "product_category"]
    items = sold_items(tables, *group_columns, "product_id", "price")
    product_sales = items.groupBy(*group_columns, "product_id").agg(
        *revenue_and_items()
    )
    top_ranked = top_n_per_group(
        product_sales, group_columns, [desc("revenue"), "product_id"], top_n
    )
    return top_ranked.select(
        *group_columns, "position", "product_id", "revenue", "items"
    )


def abc_classes(tables: Tables) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes by cumulative revenue share."""
    items = sold_items(tables, "product_id", "price")
    ranked = with_running_totals(
        items.groupBy("product_id").agg(total("price").alias("revenue")),
        group=[],
        order=[desc("revenue"), "product_id"],
        amounts={"position": lit(1), "running": "revenue"},
    )
    when_clauses = " ".join(
        f"WHEN (running - revenue) * 100 < running_total * {percent} THEN '{name}'"
        for name, percent in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        "product_id",
        "position",
        "revenue",
        f"CAST(running AS {TOTAL_TYPE}) AS running_revenue",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def basket_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    baskets = materialize(
        items.select("order_id", "product_id").toDF("group", "member").distinct()
    )
    basket_count = baskets.agg(count_distinct("group")).scalar()
    support_counts = materialize(baskets.groupBy("member").count().filter("count > 1"))
    lift = col("orders_both") / col("orders_a") * basket_count / col("orders_b")
    return (
        find_frequent_pairs(baskets)
        .toDF("product_a", "product_b", "orders_both")
        .join(support_counts.toDF("product_a", "orders_a"), "product_a")
        .join(support_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_both",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )
