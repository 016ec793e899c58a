"""Tests that sketches and iterative algorithms stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.catalog import JOBS
from martwright.plain_sql import build_query
from martwright.quality.profiles import SKEW_PRONE_COLUMNS, find_heavy_hitters
from tests.brute_force import kmeans, min_mean_distance
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_approx_customer_counts_are_within_five_percent_at_every_rollup_level(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT coalesce(year_month, 'all'), coalesce(customer_region, 'all'), count(*),
               count(DISTINCT customer_unique_id)
        FROM ({build_query("sold_items")}) WHERE purchase_date IS NOT NULL
        GROUP BY CUBE (year_month, customer_region)"""
    exact = collect_sorted(run_sql(data_dir, sql))
    approx_df = JOBS["approx_customers_rollup"](spark, data_dir)
    for (*cell, estimate), (*exact_cell, exact_count) in zip(
        collect_sorted(approx_df), exact, strict=True
    ):
        assert cell == exact_cell
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_delivery_percentiles_are_within_one_percent_rank_error(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT customer_region, weight_class,
               list(epoch(order_delivered_customer_date - order_purchase_timestamp))
        FROM ({build_query("sold_items")}) WHERE delivery_days IS NOT NULL GROUP BY ALL"""
    groups = {
        (region, weight_class): np.array(values)
        for region, weight_class, values in collect_sorted(run_sql(data_dir, sql))
    }
    actual = collect_sorted(JOBS["approx_delivery_percentiles"](spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group, pct) for group in groups for pct in (50, 90, 99)
    ]
    for region, weight_class, percentile, item_count, seconds in actual:
        durations = groups[region, weight_class]
        assert item_count == len(durations) and seconds in durations
        assert 100 * np.mean(durations < seconds) <= percentile + 1
        assert 100 * np.mean(durations <= seconds) >= percentile - 1


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    actual = collect_sorted(JOBS["approx_heavy_keys"](spark, folder))
    for table, column in SKEW_PRONE_COLUMNS:
        exact = Counter(
            pq.read_table(f"{folder}/{table}.parquet")[column].drop_null().to_pylist()
        )
        row_count = exact.total()
        reported = {value: counts for name, value, *counts in actual if name == column}
        assert {
            value for value in exact if exact[value] >= 0.01 * row_count
        } <= reported.keys()
        for value, (total, estimate) in reported.items():
            assert total == row_count and exact[value] >= 0.005 * row_count
            assert abs(estimate - exact[value]) <= 0.005 * row_count


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "IF(id < 2000, 'one percent', IF(id % 201 = 0, 'rare', string(id)))"
    columns = [f"{value_expr} AS {column}" for _, column in SKEW_PRONE_COLUMNS]
    df = spark.range(200_000, numPartitions=8).selectExpr(*columns)
    actual = collect_sorted(
        find_heavy_hitters(
            {table: df for table, _ in SKEW_PRONE_COLUMNS}, tasks_per_shard=2
        )
    )
    expected = ("one percent", 200_000, pytest.approx(2000, abs=400))
    assert [row[1:] for row in actual] == [expected] * len(columns)


def test_zip_geometric_medians_are_within_tolerance_of_optimum(spark, folder):
    sql = """
        SELECT geolocation_zip_code_prefix AS zip, list([geolocation_lat, geolocation_lng])
        FROM geolocation
        WHERE zip IS NOT NULL AND isfinite(geolocation_lat) AND isfinite(geolocation_lng)
        GROUP BY ALL"""
    zip_points = dict(collect_sorted(run_sql(folder, sql)))
    medians_df = JOBS["zip_geometric_median"](spark, folder)
    assert collect_sorted(medians_df, "zip_code_prefix", "points") == [
        (prefix, len(zip_points[prefix])) for prefix in zip_points
    ]
    for prefix, _, *position, mean_distance in collect_sorted(medians_df):
        assert mean_distance == pytest.approx(
            np.linalg.norm(np.array(zip_points[prefix]) - position, axis=1).mean()
        )
        assert mean_distance <= min_mean_distance(zip_points[prefix]) * 1.001 + 1e-6


def test_hubs_match_twenty_kmeans_iterations_seeded_with_top_zips(spark, folder):
    sql = f"""
        SELECT -count(*), customer_zip, latitude, longitude
        FROM ({build_query("placed_orders")})
        JOIN ({build_query("geo_centroid")}) ON zip_code_prefix = customer_zip
        WHERE latitude + longitude IS NOT NULL GROUP BY ALL"""
    points = [
        (lat, lng, -neg_count)
        for neg_count, _, lat, lng in collect_sorted(run_sql(folder, sql))
    ]
    centroids = kmeans(points, [point[:2] for point in points[:12]], 20)
    expected = [(hub_id, *hub) for hub_id, hub in enumerate(centroids, start=1)]
    np.testing.assert_allclose(
        collect_sorted(JOBS["delivery_hubs"](spark, folder)), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        *(name for name in JOBS if "approx" in name),
        "zip_geometric_median",
        "delivery_hubs",
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
