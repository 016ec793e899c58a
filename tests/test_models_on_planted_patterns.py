"""Tests that each model recovers a known pattern from a small synthetic dataset with edge cases."""

from datetime import datetime, timedelta

import pytest

from martwright.models import jobs, segments
from martwright.sources.extracts import Extracts
from tests.support import collect_sorted, write_tables

MONDAY = datetime(2018, 1, 1)
AFTER_CUTOFF = datetime(2018, 6, 1)


@pytest.mark.parametrize("job", [jobs.late_delivery_model, jobs.delivery_days_model])
def test_unseen_seller_scores_between_fast_and_slow_sellers(spark, shop, job):
    for day in range(30):
        shop.sell(MONDAY + timedelta(day), seller="fast", days=3 + day % 2)
        shop.sell(MONDAY + timedelta(day), seller="slow", days=20 + day % 3)
    shop.sell(MONDAY, seller="fast", days=-2)
    shop.sell(None, seller="slow")
    new_order_ids = [
        shop.sell(AFTER_CUTOFF, seller=name, state="??")
        for name in ("fast", "unseen", "slow")
    ]

    order_ids, outcomes, (fast, unseen, slow) = zip(
        *collect_sorted(job(spark, shop.write())), strict=True
    )
    assert list(order_ids) == new_order_ids and outcomes == (None,) * 3
    assert 0 <= fast < unseen < slow


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark, shop):
    for day in range(7 * 12):
        for _ in range(20 if day % 7 == 0 else 5 if day % 7 < 6 else 0):
            shop.sell(MONDAY + timedelta(day))
    last_day = MONDAY + timedelta(7 * 16 - 1)
    for state in ["SP"] * 99 + ["AM"]:
        shop.sell(last_day, state=state)
    shop.sell(None)

    rows = collect_sorted(jobs.order_volume_forecast(spark, shop.write()))
    regions, _, actual, forecast = zip(*rows, strict=True)
    assert regions == ("Southeast",) * 28 and actual == (0,) * 27 + (99,)
    assert forecast == pytest.approx((20, 5, 5, 5, 5, 5, 0) * 4, abs=2)


def test_recommendations_rank_past_purchases_first_and_are_limited_to_known_categories(
    spark, shop
):
    for customer, product in [
        ("a", "lamps"),
        ("b", "tents"),
        ("c", "tents"),
        ("d", "unknown"),
    ]:
        shop.sell(MONDAY, person=customer, product=product)
    shop.sell(None, person="a", product="skates")
    shop.sell(AFTER_CUTOFF, person="a", product="tents")
    shop.sell(AFTER_CUTOFF, person="e", product="mirrors")
    assert collect_sorted(jobs.category_recommendations(spark, shop.write())) == [
        ("a", 1, "lamps", False),
        ("a", 2, "tents", True),
        ("b", 1, "tents", False),
        ("b", 2, "lamps", False),
        ("c", 1, "tents", False),
        ("c", 2, "lamps", False),
    ]


def test_category_imputation_works_with_one_feature_and_falls_back_to_mode(
    spark, tmp_path
):
    weights = [
        ("Tents ", 9000),
        ("tents", 11000),
        ("pins", 4),
        ("pins", 6),
        ("PINS", None),
    ]
    weights += [(None, 8000), (" ", 5), ("", None), (None, -7)]
    products = [
        {
            "product_id": f"{n}x",
            "product_category_name": name,
            "product_weight_g": grams,
        }
        for n, (name, grams) in enumerate(weights)
    ]
    predictions = collect_sorted(
        jobs.category_imputation(spark, write_tables(tmp_path, {"products": products}))
    )
    assert [category for *_, category in predictions] == [
        "tents",
        "pins",
        "pins",
        "pins",
    ]


def test_predictive_word_at_end_of_long_review_affects_score(spark, tmp_path):
    def make_review(review_id, score, message, created_at=MONDAY):
        return review_id, None, score, None, message, created_at, None

    reviews = [make_review(f"r{n}", 1, "veio quebrado") for n in range(5)]
    reviews += [make_review(f"r{n}", 5, "veio perfeito") for n in range(5)]
    reviews += [make_review("a", 10, "Perfeito!"), make_review("b", 1, "???", None)]
    reviews += [make_review("c", None, "então " * 20_000 + "QUEBRADO")] * 2
    predictions_df = jobs.low_review_model(
        spark, write_tables(tmp_path, {"order_reviews": reviews})
    )
    assert [
        probability for *_, probability in collect_sorted(predictions_df)
    ] == pytest.approx([1 / 7, 1 / 2, 6 / 7])


def test_high_and_low_spenders_are_assigned_different_segments(spark, shop):
    for index in range(10):
        shop.sell(MONDAY, person=f"big {index}", product="tents", price=900 + index)
        shop.sell(None, person=f"small {index}", product="pins", price=index)
    features_df = segments.build_buyer_features(Extracts(spark, shop.write()))
    segments_df = segments.assign_segments(features_df, segments=2)
    favourites = collect_sorted(segments_df, "segment", "favourite_category")
    assert favourites == [(1, "tents")] * 10 + [(2, "pins")] * 10
    assert collect_sorted(segments_df, "segment", "segment_traits")[0][1].startswith(
        "high spending"
    )
