"""Next-purchase category recommendations for each buyer.

A buyer's preferences are a distribution over categories, estimated from their recency-weighted
orders with overall popularity as the prior. The prior breaks ties and provides fallback
recommendations for buyers with little history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
)

from martwright.functions.columns import literal
from martwright.operators.ordered import top_n_per_group
from martwright.plans.dimensions import CUSTOMER_UNIQUE_ID
from martwright.plans.sales import get_dated_items
from martwright.schema.star import UNKNOWN
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize, materialize_with_metrics

CATEGORY = "product_category"

# Half-life of a purchase's weight in the buyer's category preferences.
TASTE_HALF_LIFE_DAYS = 365


def recommend(purchases: DataFrame, as_of_date: date, top_n: int = 3) -> DataFrame:
    """Return each buyer's `top_n` categories, ranked by `position`.

    Expects one row per buyer, category and day. Candidates are limited to the buyer's own
    categories and the `top_n` most popular, since no other category can rank high enough.
    """
    weight = F.pow(
        0.5, datediff(lit(as_of_date), "purchase_date") / TASTE_HALF_LIFE_DAYS
    )
    preferences = materialize(
        purchases.groupBy(CUSTOMER_UNIQUE_ID, CATEGORY).agg(
            F.sum(weight).alias("taste")
        )
    )
    popularity, totals = materialize_with_metrics(
        preferences.groupBy(CATEGORY).agg(count("*").alias("buyers")),
        buyers=F.sum("buyers"),
    )
    most_popular = [
        row[0] for row in popularity.orderBy(desc("buyers"), CATEGORY).take(top_n)
    ]
    candidate_category = explode(
        array_union(array(CATEGORY), literal(most_popular, "array<string>"))
    )
    candidates = (
        preferences.withColumn("offered", candidate_category)
        .groupBy(CUSTOMER_UNIQUE_ID, "offered")
        .agg(expr(f"max(IF(offered = {CATEGORY}, taste, 0)) AS taste"))
        .withColumnRenamed("offered", CATEGORY)
        .join(popularity, CATEGORY)
        .withColumn("score", col("taste") + col("buyers") / lit(totals["buyers"]))
    )
    ranked = top_n_per_group(
        candidates, [CUSTOMER_UNIQUE_ID], [desc("score"), CATEGORY], top_n
    )
    return ranked.select(CUSTOMER_UNIQUE_ID, "position", CATEGORY)


def backtest(tables: Tables, cutoff: date) -> DataFrame:
    """Recommend categories from purchases before `cutoff` and flag hits in `bought_later`."""
    items = get_dated_items(tables, CUSTOMER_UNIQUE_ID, CATEGORY)
    purchases = materialize(items.filter(col(CATEGORY) != UNKNOWN).distinct())
    is_before_cutoff = col("purchase_date") < cutoff
    held_out = purchases.filter(~is_before_cutoff).select(
        CUSTOMER_UNIQUE_ID, CATEGORY, lit(True).alias("bought_later")
    )
    return (
        recommend(purchases.filter(is_before_cutoff), cutoff)
        .join(held_out.distinct(), [CUSTOMER_UNIQUE_ID, CATEGORY], "left")
        .select(
            CUSTOMER_UNIQUE_ID,
            "position",
            CATEGORY,
            isnotnull("bought_later").alias("bought_later"),
        )
    )
