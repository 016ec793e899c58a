"""Tests for merge operators and surrogate key assignment."""

import pytest

from martwright.errors import ConstraintError
from martwright.operators.merge import (
    insert_if_new,
    accumulating_snapshot_merge,
    scd1_merge,
)
from martwright.schema.layout import INT, LONG, TEXT, Field, TableSpec
from tests.support import create_df, collect_sorted

PARTS = TableSpec(
    "parts",
    (
        Field("part", TEXT, required=True),
        Field("part_key", LONG, required=True),
        Field("colour", TEXT, required=True),
        Field("grams", INT),
    ),
    key=("part",),
    surrogate="part_key",
)
EXTRACT_SCHEMA = "part string, colour string, grams int"


@pytest.fixture
def stored(spark):
    return create_df(
        spark, PARTS, [("a", 1, "red", 10), ("b", 7, "red", None), ("c", 3, "red", 30)]
    )


@pytest.fixture
def extract(spark):
    return create_df(
        spark,
        EXTRACT_SCHEMA,
        [("a", "blue", None), ("b", "red", None), ("d", "grey", 40)],
    )


def test_scd1_merge_overwrites_with_nulls_and_never_deletes(stored, extract):
    result = scd1_merge(stored, extract, PARTS)
    assert collect_sorted(result.report(result.after)) == [
        ("a", 1, 1, "blue", None, "updated"),
        ("b", 7, 7, "red", None, "unchanged"),
        ("c", 3, 3, "red", 30, "kept"),
        ("d", 8, None, "grey", 40, "inserted"),
    ]
    rerun = scd1_merge(result.after, extract, PARTS)
    assert (result.inserts, result.updates, rerun.inserts, rerun.updates) == (
        1,
        1,
        0,
        0,
    )


def test_insert_if_new_does_not_update_existing_rows(stored, extract):
    merged_df = insert_if_new(stored, extract, PARTS).after
    assert collect_sorted(merged_df) == [*collect_sorted(stored), ("d", 8, "grey", 40)]


def test_accumulating_snapshot_merge_preserves_fixed_columns(stored, extract):
    changes_df = accumulating_snapshot_merge(
        stored, extract, PARTS, fixed=["colour"]
    ).changes
    assert collect_sorted(changes_df) == [
        ("a", "red", None, "updated"),
        ("d", "grey", 40, "inserted"),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [("a", "red", 10), ("a", "red", 10)],
        [("x", "red", 1), ("x", "red", 2)],
        [(None, "red", 1)],
        [("x", None, 1)],
    ],
    ids=["stored key twice", "new key twice", "null key", "null in a required column"],
)
def test_invalid_source_raises_constraint_error(spark, stored, rows):
    with pytest.raises(ConstraintError):
        scd1_merge(stored, create_df(spark, EXTRACT_SCHEMA, rows), PARTS)


def test_constraint_error_reports_key_and_column(spark, stored):
    with pytest.raises(
        ConstraintError, match="'part': 'x', 'rows': 1, 'null_in': 'colour'"
    ):
        scd1_merge(
            stored,
            create_df(spark, EXTRACT_SCHEMA, [("x", None, 1), ("y", "red", None)]),
            PARTS,
        )


def test_surrogate_keys_are_consecutive_from_1_regardless_of_partitioning(tuned):
    def assign_keys(num_partitions: int) -> list[tuple]:
        session = tuned({"spark.sql.shuffle.partitions": str(num_partitions)})
        unknown_member_df = create_df(session, PARTS, [("unknown", -1, "none", None)])
        parts_df = create_df(
            session, EXTRACT_SCHEMA, [(f"part {n}", "red", n) for n in range(500)]
        )
        result = insert_if_new(
            unknown_member_df, parts_df.repartition(num_partitions), PARTS
        )
        return collect_sorted(result.inserted, "part_key", "part")

    single_partition_rows = assign_keys(1)
    multi_partition_rows = assign_keys(40)
    assert single_partition_rows == multi_partition_rows
    assert [key for key, _ in single_partition_rows] == list(range(1, 501))
