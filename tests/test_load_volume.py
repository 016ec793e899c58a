"""Tests that loads and marts shuffle only the rows and bytes they need."""

import re
from datetime import datetime

import pytest

from martwright.operators import buckets
from martwright.operators.constraints import may_violate_grain
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.plans import dimensions, facts, marts, orders
from martwright.plans.load_reports import summarize_by_category
from martwright.plans.warehouse import load_warehouse
from martwright.schema import source
from martwright.sources.extracts import Extracts
from tests.support import final_plan, create_df, collect_sorted


def generate_sequential_rows(session, table_spec, *bounds):
    """Generate one row per number in a range, with that number in ID columns and nulls elsewhere."""
    select_exprs = [
        f"CAST({'id' if field.name.endswith('_id') else 'NULL'}"
        f" AS {field.stored_type.simpleString()}) AS {field.name}"
        for field in table_spec.fields
    ]
    return session.range(*bounds).selectExpr(*select_exprs)


@pytest.fixture
def largest_shuffle(capsys):
    """Provide a helper that runs a query and returns the row count of its largest shuffle."""

    def measure(df) -> float:
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return max(map(float, row_counts))

    return measure


def test_packed_ids_round_trip_without_collisions(spark):
    ids = [
        None,
        "",
        "0",
        "00",
        "0a",
        "0A",
        "a",
        "\n",
        "0a\n",
        " 0a",
        "\x01\n",
        "pão",
        "ab" * 16,
    ]
    df = create_df(spark, "order_id string, original string", zip(ids, ids))
    packed_df = pack_ids(df)
    packed_by_id = dict(collect_sorted(packed_df, "original", "order_id"))
    assert (
        len(set(packed_by_id.values())) == len(ids)
        and len(packed_by_id["ab" * 16]) == 17
    )
    assert packed_by_id[None] is None and collect_sorted(
        unpack_ids(packed_df)
    ) == collect_sorted(df)


def test_hash_check_detects_every_grain_violation(spark):
    def is_flagged(row) -> bool:
        df = create_df(spark, "id string, line int, price int", [("a", 1, 5), row])
        return may_violate_grain(df, ["id", "line"], ["price"])

    assert not is_flagged(("a", 2, 5))
    assert all(map(is_flagged, [("a", 1, 6), ("a", None, 5), ("a", 2, None)]))


def test_skewed_customer_is_not_shuffled_to_a_single_partition(scattered, monkeypatch):
    monkeypatch.setattr(buckets, "SMALL_GROUP_ROWS", 20)
    customers_df, orders_df = (
        generate_sequential_rows(scattered, spec, 99)
        for spec in (source.CUSTOMERS, source.ORDERS)
    )
    skewed_df = customers_df.withColumn(
        dimensions.CUSTOMER_UNIQUE_ID, customers_df["customer_state"]
    )
    assert not buckets.has_small_groups(skewed_df, [dimensions.CUSTOMER_UNIQUE_ID])
    assert buckets.has_small_groups(customers_df, [dimensions.CUSTOMER_UNIQUE_ID])
    by_customer_df, sliced_df = (
        dimensions.with_validity_intervals(
            dimensions.build_address_versions(customers_df, orders_df, by_customer)
        )
        for by_customer in (True, False)
    )
    assert (
        final_plan(by_customer_df).count(
            f"Exchange hashpartitioning({dimensions.CUSTOMER_UNIQUE_ID}"
        )
        == 1
    )
    assert collect_sorted(by_customer_df) == collect_sorted(sliced_df)


def test_published_mart_prunes_unused_dimension_joins(spark, scattered, shop):
    shop.sell(datetime(2018, 1, 1), days=3)
    warehouse = load_warehouse(spark, shop.write())
    database = f"{warehouse.namespace}_mart"
    marts.publish_marts(warehouse, database)
    for mart, view in marts.MARTS.items():
        plan = final_plan(summarize_by_category(scattered.table(f"{database}.{mart}")))
        assert (
            "product_key" in plan
            and "customer_key" not in plan
            and "seller_key" not in plan
        )
        assert collect_sorted(spark.table(f"{database}.{mart}")) == collect_sorted(
            view.read(warehouse)
        )


@pytest.mark.parametrize("words", [1, buckets.FILTER_WORDS])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(buckets, "FILTER_WORDS", words)
    existing_df = create_df(
        spark, "key int", [(None,), *((n // 2,) for n in range(600))]
    )
    incoming_df = create_df(
        spark, "key long", [(None,), (0,), *((n,) for n in range(0, 900, 3))]
    )
    expected = collect_sorted(existing_df.join(incoming_df, "key", "left_anti"))
    assert (
        collect_sorted(buckets.anti_join_by_key(existing_df, incoming_df, ["key"]))
        == expected
    )


def test_semi_join_above_broadcast_limit_avoids_full_table_shuffle(
    scattered, monkeypatch, largest_shuffle
):
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", 10)
    existing_df, incoming_df = (
        scattered.range(n).selectExpr("nullif(id, 0) AS key") for n in (9000, 50)
    )
    matched_df = buckets.semi_join_by_key(existing_df, incoming_df, ["key"])
    assert largest_shuffle(matched_df) < 100
    assert collect_sorted(matched_df) == collect_sorted(incoming_df)


def test_partial_reload_prunes_rows_of_unstaged_orders(spark, shop):
    _, expected_id = [shop.sell(datetime(year, 1, 1)) for year in (2017, 2018)]
    staged = Extracts(spark, shop.write())
    orders_2018_df = staged["market_orders"].filter(facts.purchase_year() == 2018)
    pruned = facts.prune_to_staged_orders(
        staged.replacing(market_orders=orders_2018_df)
    )
    assert collect_sorted(pruned["order_items"], "order_id") == [(expected_id,)]
    assert collect_sorted(pruned["order_customers"], "customer_id") == [(expected_id,)]


def test_orders_without_updates_are_not_shuffled(scattered, largest_shuffle):
    feed_df = generate_sequential_rows(
        scattered, source.ORDER_UPDATES, 8980, 9020
    ).selectExpr(
        "* EXCEPT (extracted_at)", "TIMESTAMP_NTZ '2018-10-01' AS extracted_at"
    )
    updated_df = orders.apply_order_updates(
        generate_sequential_rows(scattered, source.ORDERS, 9000), feed_df
    )
    assert largest_shuffle(updated_df) < 100
    assert sorted(
        int(order_id) for (order_id,) in collect_sorted(updated_df, "order_id")
    ) == list(range(9020))
