"""Access by name to the input tables in a job's data folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MissingTableError, SchemaError
from martwright.schema.source import LAYOUTS
from martwright.sources.files import Files
from martwright.sources.layer import Layer, empty_table

Tables = Mapping[str, DataFrame]


class Extracts(Mapping[str, DataFrame]):
    """The tables in a folder, stored as a layer or as one `<table>.parquet` per source table.

    Plain Parquet is read with the declared schema, which avoids a schema inference job per table.
    A missing declared column raises `SchemaError`. Pass `as_found=True` to infer the schema instead.
    """

    def __init__(self, spark: SparkSession, folder: str, as_found: bool = False):
        self._layer = Layer(spark, folder)
        self._files = Files(spark)
        self._as_found = as_found
        self._replaced: Tables = {}
        self._checked: set[str] = set()

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._replaced:
            return self._replaced[table]
        if table in self._layer:
            return self._layer[table]
        if not self._has_parquet(table):
            raise MissingTableError(f"no table {table} in {self._layer.root}")
        reader = self._layer.spark.read
        path = self._parquet_path(table)
        if self._as_found:
            return reader.parquet(path)
        layout = LAYOUTS[table]
        if table not in self._checked and self._files.parquet_lacks(
            path, layout.columns
        ):
            # Unlike the footer check, Spark discovers partition columns and is case-insensitive.
            actual_columns = {column.lower() for column in reader.parquet(path).columns}
            if missing := [
                column for column in layout.columns if column not in actual_columns
            ]:
                raise SchemaError(f"{path} has no column {', '.join(missing)}")
        self._checked.add(table)
        return reader.schema(layout.schema).parquet(path)

    def __contains__(self, table: object) -> bool:
        return (
            table in self._replaced
            or table in self._layer
            or self._has_parquet(str(table))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(
            {*self._replaced, *self._layer, *filter(self._has_parquet, LAYOUTS)}
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def replacing(self, **overrides: DataFrame) -> Extracts:
        """Return a copy in which the given DataFrames override tables of the same name."""
        updated = copy(self)
        updated._replaced = {**self._replaced, **overrides}
        return updated

    def without(self, *tables: str) -> Extracts:
        """Return a copy in which the named tables are empty and their files are never read."""
        spark = self._layer.spark
        return self.replacing(
            **{name: empty_table(spark, LAYOUTS[name].schema) for name in tables}
        )

    def _has_parquet(self, table: str) -> bool:
        return table in LAYOUTS and self._files.exists(self._parquet_path(table))

    def _parquet_path(self, table: str) -> str:
        return f"{self._layer.root}/{table}.parquet"
