"""Tests that compare generic operators with brute-force results on data spanning many partitions."""

import hashlib
import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from martwright.operators import ordered
from martwright.operators import pairs
from martwright.operators.components import component_roots
from martwright.operators.geometric_median import geometric_medians
from martwright.operators.kmeans import weighted_kmeans
from martwright.operators.pairs import find_frequent_pairs
from martwright.operators.sampling import stratified_sample
from tests.brute_force import kmeans, min_mean_distance
from tests.support import create_df, collect_sorted


def test_next_row_is_found_across_slices_including_null_slices(scattered):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.choice([None, 1, 2, 5]), n) for n in range(60)]
    rows.append(("c", 1, 99))
    expected = []
    for group in "abc":
        sorted_rows = sorted((day or 0, n) for name, day, n in rows if name == group)
        expected += pairwise([n for _, n in sorted_rows] + [None])

    df = create_df(scattered, "name string, day int, n int", rows)
    result_df = ordered.with_next_row(df, ["name"], "day", ["n"], ["n"])
    assert collect_sorted(result_df.selectExpr("n", "next.n AS following")) == sorted(
        expected
    )


def test_running_totals_accumulate_across_slices_and_ties(scattered):
    rng = random.Random(2)
    rows = sorted((rng.choice([5, 5, 5, -1, 70]), n) for n in range(200))
    df = create_df(scattered, "amount int, n int", rng.sample(rows, len(rows)))
    result_df = ordered.with_running_totals(df, [], ["amount", "n"], {"sum": "amount"})
    running_totals = list(accumulate(amount for amount, _ in rows))
    assert collect_sorted(result_df, "amount", "n", "sum", "sum_total") == [
        (*row, total, running_totals[-1])
        for row, total in zip(rows, running_totals, strict=True)
    ]


def test_quantiles_are_exact_for_skewed_and_small_groups(scattered):
    rng = random.Random(3)
    hot_key_values = [rng.choice([rng.randrange(300), 20]) for _ in range(1000)]
    groups = {
        "hot": sorted(hot_key_values),
        "one": [4],
        "ten": range(10),
        "two": [1, 2],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(scattered, "name string, v int", rng.sample(rows, len(rows)))
    quantiles = [Fraction(tenths, 10) for tenths in range(1, 11)]
    ranks = {
        f"q{n}": ordered.quantile_rank(quantile) for n, quantile in enumerate(quantiles)
    }
    assert collect_sorted(ordered.values_at_ranks(df, ["name"], "v", ranks)) == [
        (
            name,
            *(values[math.ceil(len(values) * quantile) - 1] for quantile in quantiles),
        )
        for name, values in groups.items()
    ]


def test_stratified_sample_selects_smallest_hashes_per_stratum(scattered):
    strata = {"hot": [f"h{n}" for n in range(9001)], "lone": ["é"]}
    rows = [(name, member) for name, members in strata.items() for member in members]
    df = create_df(scattered, "name string, id string", rows)
    expected = []
    for name, members in strata.items():
        sample_size = math.ceil(len(members) / 100)
        sampled = sorted(members, key=lambda x: hashlib.md5(x.encode()).hexdigest())[
            :sample_size
        ]
        expected += [
            (name, member, len(members), len(members) / sample_size)
            for member in sampled
        ]
    assert collect_sorted(
        stratified_sample(df, ["name"], "id", Fraction(1, 100))
    ) == sorted(expected)


@pytest.mark.parametrize("tile_side", [3, 256])
def test_frequent_pairs_match_brute_force_counts(scattered, tile_side):
    rng = random.Random(4)
    groups = [rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 5])) for _ in range(80)]
    groups += [range(30), range(20, 45), range(20, 45)]
    counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    pairs_df = find_frequent_pairs(
        create_df(scattered, "group int, member int", rows), tile_side
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n > 1
    )


def test_large_group_is_not_exploded_into_all_pairs(spark):
    """Enumerating the large group's 20 billion pairs would not finish in a reasonable time."""
    large_group_df = spark.range(200_000).selectExpr("-1 AS group", "id AS member")
    small_groups_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS group", "id AS member"
    )
    pairs_df = find_frequent_pairs(large_group_df.union(small_groups_df))
    assert collect_sorted(pairs_df.groupBy(expr("b - a"), "shared").count()) == [
        (1, 2, 100_000)
    ]


@pytest.mark.parametrize("others_sold", [1, 2])
def test_candidate_pair_count_is_bounded_when_a_basket_overlaps_larger_baskets(
    spark, monkeypatch, others_sold
):
    candidate_counts = []
    original_tiled_pairs = pairs._tiled_pairs

    def tiled_pairs_spy(*args):
        candidate_counts.append(original_tiled_pairs(*args).count())
        return original_tiled_pairs(*args)

    monkeypatch.setattr(pairs, "_tiled_pairs", tiled_pairs_spy)
    overlap_df = spark.range(2000).selectExpr(
        "explode(array(-1, id % 100)) AS group", "id AS member"
    )
    group_expr = f"explode(slice(array(id % 100, id), 1, {others_sold}))"
    other_members_df = spark.range(2000, 202_000).selectExpr(group_expr, "id")
    assert collect_sorted(
        find_frequent_pairs(overlap_df.union(other_members_df))
        .groupBy("shared")
        .count()
    ) == [(2, 19_000)]
    assert sum(candidate_counts) < 2 * 19_000


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 200))]
    edges += [(701, 702), (702, 700), (700, 701), (700, 701), (900, 900)]
    expected = [(node, 0) for node in range(1, 60)]
    expected += [(node, 100) for node in [*range(101, 200), 500]] + [
        (701, 700),
        (702, 700),
    ]
    assert (
        collect_sorted(component_roots(create_df(spark, "a int, b int", edges)))
        == expected
    )


def test_kmeans_stops_at_iteration_limit_and_preserves_empty_cluster_centroid(spark):
    rng = random.Random(6)
    points = [(rng.random(), rng.random(), rng.randint(1, 9)) for _ in range(200)]
    initial_centroids = [(0.0, 0.0), (0.0, 0.0), (0.1, 0.0), (50.0, 50.0)]
    actual = weighted_kmeans(
        create_df(spark, "x double, y double, weight long", points),
        initial_centroids,
        3,
    )
    np.testing.assert_allclose(
        [row[1:] for row in collect_sorted(actual)],
        kmeans(points, initial_centroids, 3),
    )


def _point_clouds() -> dict[str, list[tuple[float, float]]]:
    rng = random.Random(7)
    cluster = [(rng.gauss(-23, 0.01), rng.gauss(-46, 0.01)) for _ in range(200)]
    return {
        "one place": [(1.5, 2.5)] * 3,
        "two points": [(0.0, 0.0), (3.0, 4.0)],
        "on a line": [(0.0, 9.0)] * 50 + [(9.0, 0.0)] * 51,
        "wide triangle": [(0.0, 1.0), (10.0, 0.0), (-10.0, 0.0)],
        "town with strays": [*cluster, (0.0, 0.0), (-46.0, -23.0), (23.0, -46.0)],
        "absurd stray": [(1.0, 1.0), (2.0, 1.5), (1e15, -1e15)],
        "coarser than a degree": [(1e16, 1e16), (1e16 + 2, 1e16), (1e16, 1e16 + 2)],
        "mostly copies": cluster + [(-23.02, -45.98)] * 200,
    }


@pytest.mark.parametrize("in_row_points", [4096, 100], ids=["in rows", "distributed"])
def test_geometric_medians_are_within_tolerance_of_optimum(spark, in_row_points):
    point_clouds = _point_clouds()
    rows = [(name, *point) for name, points in point_clouds.items() for point in points]
    df = create_df(spark, "name string, x double, y double", rows)
    actual = collect_sorted(geometric_medians(df, "name", in_row_points))
    for name, count, x, y, mean_distance in actual:
        assert count == len(point_clouds[name])
        assert mean_distance == pytest.approx(
            statistics.mean(math.dist(p, (x, y)) for p in point_clouds[name])
        )
        assert mean_distance <= min_mean_distance(point_clouds[name]) * 1.001 + 1e-6
    assert [name for name, *_ in actual] == sorted(point_clouds)
    assert ("one place", 3, 1.5, 2.5, 0) in actual
