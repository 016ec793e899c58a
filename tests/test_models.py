"""Tests that models score the expected rows, beat baselines on holdout data and avoid data leakage."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, lit, log1p, upper

from martwright.catalog import JOB_GROUPS
from martwright.models import categories, delivery, jobs, segments, sentiment
from martwright.plain_sql import build_query
from martwright.schema.source import APPROVED, DELIVERED, HANDED_OVER, PURCHASED
from martwright.sources.extracts import Extracts
from martwright.sources.layer import Layer
from tests.brute_force import area_under_curve
from tests.support import assert_same_table, collect_sorted, run_sql

CUTOFF = f"DATE '{jobs.TRAINING_CUTOFF}'"


def query_sold_items(data_dir: str, columns: str, clauses: str) -> list[tuple]:
    return collect_sorted(
        run_sql(
            data_dir, f"SELECT {columns} FROM ({build_query('sold_items')}) {clauses}"
        )
    )


def test_late_delivery_model_meets_auc_threshold(spark, sample_dir):
    predictions = collect_sorted(jobs.late_delivery_model(spark, sample_dir))
    assert [row[:2] for row in predictions] == query_sold_items(
        sample_dir,
        "DISTINCT order_id, if(delivered_date IS NULL, NULL, is_late)",
        f"WHERE purchase_date >= {CUTOFF} AND estimated_date IS NOT NULL",
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    assert area_under_curve([row[1:] for row in predictions]) >= 0.7


def test_delivery_days_model_beats_median_baseline(spark, sample_dir):
    predictions = collect_sorted(jobs.delivery_days_model(spark, sample_dir))
    columns = "DISTINCT order_id, delivery_days"
    assert [row[:2] for row in predictions] == query_sold_items(
        sample_dir, columns, f"WHERE purchase_date >= {CUTOFF}"
    )
    train_filter = f"WHERE purchase_date < {CUTOFF} AND delivered_date < {CUTOFF}"
    median = statistics.median(
        days for _, days in query_sold_items(sample_dir, columns, train_filter)
    )
    delivered = [row[1:] for row in predictions if row[1] is not None]
    total_abs_error = sum(abs(days - predicted) for days, predicted in delivered)
    assert total_abs_error <= 0.8 * sum(abs(days - median) for days, _ in delivered)


@pytest.mark.parametrize(
    "target", [delivery.LATENESS, delivery.DURATION], ids=["late", "days"]
)
def test_saved_model_predictions_match_without_post_purchase_data(
    spark, awkward_dir, target
):
    tables = Extracts(spark, awkward_dir)
    model_store = Layer(spark)
    backtest_df = delivery.backtest(tables, target, jobs.TRAINING_CUTOFF, model_store)

    null_timestamps = dict.fromkeys(
        [APPROVED, HANDED_OVER, DELIVERED], lit(None).cast("timestamp_ntz")
    )
    new_orders_df = tables["market_orders"].filter(f"{PURCHASED} >= {CUTOFF}")
    new_orders_df = new_orders_df.withColumns(
        null_timestamps | {"order_status": lit("created")}
    )
    model = delivery.DeliveryModel.load(target, Layer(spark, model_store.root))
    rescored_df = model.predict(
        delivery.build_shipments(tables.replacing(market_orders=new_orders_df))
    )

    expected = backtest_df.drop(target.outcome).toArrow()
    assert_same_table(rescored_df.drop(target.outcome).toArrow(), expected)
    assert len(expected) and all(
        0 <= value < math.inf for _, value in collect_sorted(expected)
    )


def test_low_review_model_meets_auc_threshold(spark, sample_dir):
    predictions = collect_sorted(
        jobs.low_review_model(spark, sample_dir), "is_low", "low_probability"
    )
    assert area_under_curve(predictions) >= 0.8


def test_distinct_reviews_outside_training_set_are_scored_on_text_only(
    spark, awkward_dir
):
    predictions = jobs.low_review_model(spark, awkward_dir).toArrow()
    sql = f"""
        SELECT review_id, order_id,
               if(review_score BETWEEN 1 AND 5, (review_score <= 2)::INT, NULL) AS is_low
        FROM (SELECT DISTINCT * FROM order_reviews WHERE trim(review_comment_message, ' ') != '')
        WHERE is_low IS NULL OR coalesce(review_creation_date >= {CUTOFF}, true)"""
    assert_same_table(
        predictions.drop_columns("low_probability"), run_sql(awkward_dir, sql)
    )
    assert all(
        0 <= probability <= 1
        for probability in predictions["low_probability"].to_pylist()
    )

    reviews_df = Extracts(spark, awkward_dir)["order_reviews"]
    uppercase_df = reviews_df.withColumn(
        "review_comment_message", upper("review_comment_message")
    )
    assert_same_table(
        sentiment.backtest(uppercase_df, jobs.TRAINING_CUTOFF).toArrow(), predictions
    )


def test_category_imputation_meets_holdout_accuracy_threshold(spark, sample_dir):
    predictions = collect_sorted(jobs.category_imputation(spark, sample_dir))
    sql = """
        SELECT product_id, nullif(lower(trim(product_category_name, ' ')), '') AS known
        FROM products WHERE known IS NULL OR right(product_id, 1) IN ('0', '1', '2')"""
    assert [row[:2] for row in predictions] == collect_sorted(run_sql(sample_dir, sql))
    assert (
        statistics.mean(
            label == predicted for _, label, predicted in predictions if label
        )
        >= 0.65
    )


def test_multi_pass_category_prediction_matches_single_pass(spark, awkward_dir):
    features_df = categories.build_product_features(
        Extracts(spark, awkward_dir)["products"]
    )
    train_df = features_df.filter("known_category IS NOT NULL")
    model = categories.CategoryModel.train(train_df)
    single_pass_rows = collect_sorted(
        model.predict(features_df), "product_id", "predicted_category"
    )
    multi_pass_df = model.predict(features_df, per_pass=2)
    assert (
        collect_sorted(multi_pass_df, "product_id", "predicted_category")
        == single_pass_rows
    )
    assert {(predicted,) for _, predicted in single_pass_rows} <= set(
        collect_sorted(train_df, "known_category")
    )


def test_forecast_daily_totals_are_within_error_threshold(spark, large_sample_dir):
    forecasts = collect_sorted(jobs.order_volume_forecast(spark, large_sample_dir))
    sql = f"""
        SELECT customer_region, purchase_date, count(*) FROM ({build_query("placed_orders")})
        GROUP BY 1, 2 QUALIFY purchase_date > max(purchase_date) OVER () - 28"""
    assert [row[:3] for row in forecasts if row[2]] == collect_sorted(
        run_sql(large_sample_dir, sql)
    )
    assert set(Counter(region for region, *_ in forecasts).values()) == {28}
    daily_errors = defaultdict(float)
    for _, day, actual, forecast in forecasts:
        assert 0 <= forecast < math.inf
        daily_errors[day] += forecast - actual
    assert sum(map(abs, daily_errors.values())) <= 0.15 * sum(
        row[2] for row in forecasts
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, category, is_before_cutoff in query_sold_items(
        sample_dir,
        f"customer_unique_id, product_category, purchase_date < {CUTOFF}",
        "WHERE purchase_date IS NOT NULL AND product_category != 'unknown'",
    ):
        (history if is_before_cutoff else holdout)[customer].add(category)

    result_df = jobs.category_recommendations(spark, sample_dir)
    recommended = defaultdict(list)
    for customer, rank, category, hit in collect_sorted(result_df):
        recommended[customer].append(category)
        assert rank == len(recommended[customer]) and hit == (
            category in holdout.get(customer, ())
        )
    assert {
        customer: len(set(names)) for customer, names in recommended.items()
    } == dict.fromkeys(history, 3)

    top_categories = dict(
        Counter(name for names in history.values() for name in names).most_common(3)
    )
    repeat_customers = history.keys() & holdout.keys()
    hits = sum(
        not holdout[customer].isdisjoint(recommended[customer])
        for customer in repeat_customers
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(top_categories)
        for customer in repeat_customers
    )
    assert (hits - baseline_hits) / len(repeat_customers) >= 0.1


def test_segments_cover_every_buyer_and_differ_in_spending_and_reviews(
    spark, sample_dir
):
    segments_df = jobs.customer_segments(spark, sample_dir)
    columns = "customer_unique_id, sum(price), count(DISTINCT order_id)"
    buyers = query_sold_items(sample_dir, columns, "GROUP BY ALL")
    assert (
        collect_sorted(segments_df, "customer_unique_id", "revenue", "orders") == buyers
    )

    stats_df = segments_df.groupBy("segment").agg(
        avg(log1p("revenue")), avg("avg_review")
    )
    segment_ids, spending, review_scores = zip(*collect_sorted(stats_df), strict=True)
    assert segment_ids == (1, 2, 3, 4, 5, 6)
    assert (
        spending[0] > spending[-1] + 1 and max(review_scores) > min(review_scores) + 2
    )


def test_single_buyer_produces_one_segment(spark, awkward_dir):
    buyer_df = segments.build_buyer_features(Extracts(spark, awkward_dir)).filter(
        "customer_unique_id = 'u0'"
    )
    assert collect_sorted(segments.assign_segments(buyer_df), "segment") == [(1,)]


@pytest.mark.parametrize("job", JOB_GROUPS["models"])
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert JOB_GROUPS["models"][job](spark, empty_dir).collect() == []
