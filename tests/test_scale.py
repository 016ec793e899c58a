"""Test query plans for skew handling and pushdown, mostly with automatic broadcast joins disabled."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from martwright.operators.joins import skew_safe_join
from martwright.plans.sales import sold_items
from martwright.quality.profiles import grain_breaks
from martwright.reports import geography, jobs, reviews
from martwright.schema.source import DELIVERED, PURCHASED
from martwright.sources.extracts import Extracts
from tests.support import final_plan, collect_sorted, write_tables


@pytest.fixture
def cramped(tuned) -> SparkSession:
    """Return a session with default planning and size thresholds lowered for a few thousand rows."""
    return tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )


def test_skew_join_applies_between_aggregations_on_join_key(cramped):
    skewed_df = cramped.range(9000, numPartitions=8).selectExpr(
        "IF(id < 8990, 0, id) AS key", "id"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").sum("id", "count")
    assert "skew=true" in final_plan(totals_df)
    assert collect_sorted(totals_df)[0] == (0, sum(range(8990)), 8990**2)


def test_all_sold_items_joins_handle_skew(cramped, tmp_path):
    tables = {
        "order_customers": [("c", "u", "01042", "rio", "RJ")],
        "sellers": [("s", "01042", "rio", "RJ")],
        "products": [{"product_id": "p"}],
        "market_orders": [
            {"order_id": "o", "customer_id": "c", PURCHASED: datetime(2018, 1, 1)}
        ],
        "order_items": [
            ("o", n, "p", "s", None, Decimal(n), Decimal(1)) for n in range(9000)
        ],
        "order_reviews": [{"order_id": "o", "review_score": 5}] * 9000,
    }
    extracts = Extracts(cramped, write_tables(tmp_path, tables))
    extracts = extracts.replacing(
        order_items=extracts["order_items"].repartition(8, "order_item_id")
    )
    plan = final_plan(sold_items(extracts, "price", "review_score"))
    assert plan.count("skew=true") == 4


def test_zip_outliers_median_join_handles_skew(cramped):
    geolocation_df = cramped.range(9000, numPartitions=8).selectExpr(
        "IF(id < 8990, '01042', string(id)) AS geolocation_zip_code_prefix",
        "id / 1e6 AS geolocation_lat",
        "-id / 1e6 AS geolocation_lng",
    )
    assert "skew=true" in final_plan(geography.zip_outliers(geolocation_df))


def test_order_and_count_joins_handle_skew_from_duplicate_reviews(cramped, tmp_path):
    review = {"order_id": "o", "review_id": "r", "review_comment_message": "chegou bem"}
    tables = {
        "market_orders": [{"order_id": "o", DELIVERED: datetime(2018, 1, 1)}],
        "order_reviews": [review] * 30_000,
    }
    extracts = Extracts(cramped, write_tables(tmp_path, tables))
    extracts = extracts.replacing(
        order_reviews=extracts["order_reviews"].repartition(8)
    )
    tokens_df = reviews.tokenize_reviews(
        extracts["order_reviews"], extracts["market_orders"]
    )
    assert "skew=true" in final_plan(tokens_df)
    assert "skew=true" in final_plan(grain_breaks(extracts))


def test_report_scan_uses_column_pruning_and_predicate_pushdown(tuned, awkward_dir):
    spark = tuned({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(jobs.delivery_by_region(spark, awkward_dir))
    assert f"IsNotNull({DELIVERED})" in plan
    assert set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    ) == {
        *("order_id", "product_id", "seller_id", "customer_id", "customer_state"),
        *(PURCHASED, DELIVERED, "order_estimated_delivery_date"),
    }


def test_top_n_reports_apply_limit_before_shuffle(cramped, awkward_dir):
    assert "TakeOrderedAndProject" in final_plan(
        jobs.top_categories(cramped, awkward_dir)
    )
    plan = final_plan(jobs.top_products_per_category(cramped, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
