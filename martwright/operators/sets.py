"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_all(dfs: Iterable[DataFrame], ragged: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `ragged` is set, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=ragged), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)
