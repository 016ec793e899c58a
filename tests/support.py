"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.schema.layout import TableSpec
from martwright.schema.source import LAYOUTS

# Rows are tuples in column order, or dicts whose missing columns are null.
Rows = Iterable[Sequence | Mapping]


def arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    def to_mapping(row: Sequence | Mapping) -> Mapping:
        return (
            row
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=True))
        )

    return pa.Table.from_pylist(
        [to_mapping(row) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, schema: TableSpec | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows using a TableSpec or a DDL schema string."""
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    )
    return spark.createDataFrame(arrow_table(spark_schema, rows), spark_schema)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every source table as `<table>.parquet`, empty unless rows are given."""
    for name, spec in LAYOUTS.items():
        pq.write_table(
            arrow_table(spec.schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as deterministically sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = LAYOUTS) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key that compares floats last, so rounding errors do not change row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]
