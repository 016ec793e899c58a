"""Plain Parquet sinks whose cost scales with batch size rather than table size.

Rows are partitioned by key bucket. A batch writes only its own rows, and looks up existing rows
for its keys by scanning only the matching partitions, without shuffling unrelated rows.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.operators.buckets import KEY_BUCKET, key_bucket, semi_join_by_key
from martwright.operators.joins import skew_safe_join
from martwright.schema.layout import LONG, TableSpec
from martwright.schema.live import KEYED_TABLES
from martwright.sources.files import Files
from martwright.sources.layer import Batch, Layer, empty_table

WRITES_BEFORE_COMPACTION = 16


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table to which each micro-batch appends rows."""

    layer: Layer
    layout: TableSpec
    compact_after: int = WRITES_BEFORE_COMPACTION

    @property
    def stored_as(self) -> str:
        return self.layout.name

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        if self.stored_as not in self.layer:
            return empty_table(self.layer.spark, self.layout.schema)
        return self._all_current().select(self.layout.columns)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `batch_df`."""
        if self.stored_as not in self.layer:
            return self.read()
        matched_df = semi_join_by_key(
            self.layer[self.stored_as], batch_df, self.layout.key
        )
        return self._current(matched_df).select(self.layout.columns)

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Write a batch's rows idempotently: replaying a batch does not change the data."""
        batch_col = lit(batch.number).cast(LONG).alias("batch")
        output_df = df.select(
            *self.layout.columns, batch_col, key_bucket(self.layout.key)
        )
        output_df = output_df.hint("rebalance", KEY_BUCKET)
        self.layer.draft(self.stored_as, output_df, [KEY_BUCKET]).publish(
            append=True, batch=batch
        )
        compact(self.layer, self.stored_as, self.compact_after, self._current)

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _all_current(self) -> DataFrame:
        return self.layer[self.stored_as]


class KeyedTable(AppendOnlyTable):
    """An upsert table in which each micro-batch replaces all rows for the keys it contains.

    It is stored as `<table>_log` and merged on read, taking each key's rows from its latest batch.
    """

    @property
    def stored_as(self) -> str:
        return f"{self.layout.name}_log"

    def _current(self, df: DataFrame, changes: DataFrame | None = None) -> DataFrame:
        latest = (
            (changes or df)
            .groupBy(*self.layout.key)
            .agg(F.max("batch").alias("latest"))
        )
        current_df = skew_safe_join(df, latest, self.layout.key).filter(
            "latest IS NULL OR batch = latest"
        )
        return current_df.select(df.columns)

    def _all_current(self) -> DataFrame:
        # Only keys in the small writes after the first can be superseded, so aggregate only those.
        version = self.layer.version(self.stored_as)
        deltas = [
            folder
            for folders in list(version.writes.values())[1:]
            for folder in folders
        ]
        changes = self.layer.read(self.stored_as, replace(version, folders=deltas))
        return self._current(self.layer.read(self.stored_as, version), changes)


def compact(
    layer: Layer,
    table: str,
    most_writes: int = WRITES_BEFORE_COMPACTION,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact the most recent writes into one if the table has more than `most_writes`.

    Beyond the latest two, a write is included only if the newer ones total at least half its size,
    so write amplification grows logarithmically with table size.
    """
    version = layer.version(table)
    if len(version.writes) <= most_writes:
        return
    files = Files(layer.spark)
    sizes = {
        write: files.size(f"{layer.root}/{table}/{write}") for write in version.writes
    }
    writes_to_compact: list[str] = []
    for write in reversed(sizes):
        if len(writes_to_compact) > 1 and sizes[write] > 2 * sum(
            map(sizes.get, writes_to_compact)
        ):
            break
        writes_to_compact.append(write)
    folders = [
        folder for write in writes_to_compact for folder in version.writes[write]
    ]
    merged_df = merge_fn(layer.read(table, replace(version, folders=folders)))
    partition_by = [KEY_BUCKET] if version.partitioned else []
    pending_write = layer.draft(
        table, merged_df.hint("rebalance", *partition_by), partition_by
    )
    pending_write.publish(append=True, replacing=writes_to_compact)


def read_current_tables(layer: Layer) -> dict[str, DataFrame]:
    """Return a layer's tables, replacing each change log with its table's current state."""
    tables = dict(layer)
    for table in (KeyedTable(layer, layout) for layout in KEYED_TABLES):
        if tables.pop(table.stored_as, None):
            tables[table.layout.name] = table.read()
    return tables
