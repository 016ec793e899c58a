"""Checks for not-null, unique and foreign key constraints, which Parquet does not enforce."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, get, when, xxhash64

from martwright.errors import ConstraintError, LoadError
from martwright.functions.columns import literal
from martwright.operators.sets import union_all
from martwright.schema.layout import TableSpec

MAX_ERROR_EXAMPLES = 5

# A child (table, column) and the parent (table, column) it references.
ForeignKey = tuple[tuple[str, str], tuple[str, str]]


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated key values with their `row_count`."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `null_count` per `column_name` for the given columns in a single scan."""
    counts = df.selectExpr(
        *(f"count_if({column} IS NULL) AS {column}" for column in columns)
    )
    return counts.unpivot([], list(columns), "column_name", "null_count")


def count_value_references(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return `row_count` and `is_orphan` for each non-null `value` of each foreign key (`link`).

    Uses a single aggregation instead of one join per foreign key. Each table is scanned once,
    and partial aggregation reduces a hot value to one row per task before the shuffle.
    """
    columns = sorted(
        {column for foreign_key in foreign_keys.values() for column in foreign_key}
    )
    structs_by_table = defaultdict(list)
    for index, (table, column) in enumerate(columns):
        structs_by_table[table].append(f"({column} AS value, {index} AS origin)")
    values = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
    count_exprs = {
        column: f"count_if(origin = {index})" for index, column in enumerate(columns)
    }
    stats_sql = ", ".join(
        f"('{name}', {count_exprs[child]}, {count_exprs[parent]} = 0)"
        for name, (child, parent) in foreign_keys.items()
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(expr(f"array({stats_sql}) AS links"))
        .selectExpr("value", "inline(links) AS (link, row_count, is_orphan)")
        .filter("row_count > 0")
    )


def foreign_key_links(layout: TableSpec) -> dict[str, ForeignKey]:
    """Return a table's foreign keys as (child, parent) pairs, keyed by column name."""
    return {
        key.column: ((layout.name, key.column), (key.parent.name, key.parent_column))
        for key in layout.foreign_keys
    }


def require_no_violations(
    violations: DataFrame, message: str, error_class: type[LoadError] = ConstraintError
) -> None:
    """Raise `error_class` with a few example rows if there are any violations."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise error_class(
            f"{message}, for example {[example.asDict() for example in examples]}"
        )


def find_grain_violations(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that are duplicated or have a null in a key or required column."""
    not_null_columns = list(dict.fromkeys([*key, *required]))
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN {index}"
        for index, name in enumerate(not_null_columns)
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("rows"), expr(f"min(CASE {null_cases} END) AS null_in"))
        .filter("rows > 1 OR null_in IS NOT NULL")
        .withColumn(
            "null_in", get(literal(not_null_columns, "array<string>"), "null_in")
        )
    )


def may_violate_grain(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> bool:
    """Check for grain violations, shuffling only key hashes. Collisions cause rare false positives."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in [*key, *required])
    hashes = df.select(when(expr(not_null_sql), xxhash64(*key)).alias("key_hash"))
    return not find_grain_violations(hashes, ["key_hash"]).isEmpty()


def validate_grain(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise `ConstraintError` on duplicate keys or on nulls in key or required columns."""
    message = f"the key ({', '.join(key)}) repeats or a required column is null"
    require_no_violations(find_grain_violations(df, key, required), message)
