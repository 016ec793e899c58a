"""Test reports against hand-calculated results for small sets of orders."""

from datetime import date, datetime, timedelta

from martwright.reports import jobs
from tests.support import collect_sorted

NEW_YEAR = datetime(2018, 1, 1)


def day(offset: int) -> datetime:
    return NEW_YEAR + timedelta(offset)


def test_rolling_active_customers_counts_distinct_customers_over_30_days(spark, shop):
    for customer, offset in [("a", 0), ("a", 10), ("b", 10), ("b", 40), ("c", 41)]:
        shop.sell(day(offset), person=customer)
    actual = collect_sorted(jobs.rolling_active_customers(spark, shop.write()))
    assert [row[2:] for row in actual] == (
        [(1, 10)] * 10 + [(2, 30)] * 20 + [(2, 20)] * 10 + [(1, 10), (2, 20)]
    )


def test_order_is_overdue_from_day_after_estimate_until_delivery(spark, shop):
    shop.sell(day(0), days=13)
    shop.sell(day(14), days=-1)
    actual = collect_sorted(jobs.open_order_backlog(spark, shop.write()))
    assert actual[0][:2] == ("Southeast", date(2018, 1, 1))
    assert [row[2:] for row in actual] == (
        [(1, 0, age) for age in range(11)]
        + [(1, 1, 11), (1, 1, 12)]
        + [(0, 0, None)] * 2
    )


def test_repurchase_window_is_1_to_90_days_after_first_delivery(spark, shop):
    for customer, repurchase_offset in [
        ("same day", 5),
        ("last day", 95),
        ("too late", 96),
    ]:
        shop.sell(day(0), person=customer, days=5)
        shop.sell(day(repurchase_offset), person=customer)
    shop.sell(day(0), person="delivered before it was bought", days=-3)
    shop.sell(day(0), person="late, and too recent to tell", days=11)
    assert collect_sorted(jobs.repurchase_after_late_delivery(spark, shop.write())) == [
        (0, 4, 1, 0.25)
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, shop):
    for product, price in [("d", 5), ("c", 15), ("b", 40), ("a", 40)]:
        shop.sell(day(0), product=product, price=price)
    assert collect_sorted(jobs.product_abc_classes(spark, shop.write())) == [
        ("a", 1, 40, 40, "A"),
        ("b", 2, 40, 80, "A"),
        ("c", 3, 15, 95, "B"),
        ("d", 4, 5, 100, "C"),
    ]


def test_rfm_assigns_equal_scores_to_ties(spark, shop):
    for index, price in enumerate([10, 10, 10, 20, 30]):
        shop.sell(day(index), person=f"u{index}", price=price)
    score_columns = ["recency_score", "frequency_score", "monetary_score"]
    actual = collect_sorted(jobs.customer_rfm(spark, shop.write()), *score_columns)
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 1, 5)]


def test_sales_cube_distinguishes_null_year_and_special_characters_from_totals(
    spark, shop
):
    shop.sell(day(0), person="a", product="*")
    shop.sell(day(0), person="a", product="*|*")
    shop.sell(None, person="b", product="*|*")
    cube_df = jobs.sales_cube(spark, shop.write()).filter("rolled_up IN (7, 13, 15)")
    assert collect_sorted(
        cube_df, "rolled_up", "year", "product_category", "orders", "customers"
    ) == [
        (7, None, None, 1, 1),
        (7, 2018, None, 2, 1),
        (13, None, "*", 1, 1),
        (13, None, "*|*", 2, 2),
        (15, None, None, 3, 2),
    ]
