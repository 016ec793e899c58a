"""A folder of versioned Parquet tables with separate write and publish steps.

Overwriting a Parquet folder in place destroys the table if the job fails, or if the job reads
that same table. So every write goes to a new folder, and a small numbered JSON version file then
lists the folders that make up the table::

    <root>/<table>/data-<id>/part-*.parquet
    <root>/<table>/_versions/0000000003.json

A partitioned table lists each partition's folder, so a load can overwrite individual partitions.
Readers use the latest version and therefore never see a partial write. A table supports one
writer at a time. Nothing is deleted here: `unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.errors import ForeignStreamError, MissingTableError
from martwright.operators.sets import union_all
from martwright.schema.layout import TableSpec
from martwright.sources.files import Files
from martwright.sources.scratch import scratch_path


class Batch(NamedTuple):
    """A micro-batch identifier: the stream ID and the batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot. `batch` is the last micro-batch that `stream` committed to the table."""

    schema: dict
    folders: list[str]
    partitioned: bool = False
    batch: int | None = None
    number: int = 0
    stream: str | None = None

    def holds(self, batch: Batch | None) -> bool:
        """Check whether the batch is already committed.

        Raises if another stream wrote the table, as batch numbers are only comparable per stream.
        """
        if batch is None or self.batch is None:
            return False
        if self.stream not in (None, batch.stream):
            raise ForeignStreamError(
                f"the table was filled by stream {self.stream}, not {batch.stream};"
                " restore that stream's checkpoint, or write to a new folder"
            )
        return batch.number <= self.batch

    @property
    def writes(self) -> dict[str, list[str]]:
        """The data folders grouped by the write that created them, oldest first."""
        writes: dict[str, list[str]] = {}
        for folder in self.folders:
            writes.setdefault(folder.partition("/")[0], []).append(folder)
        return writes


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write that can be validated before it becomes visible to readers."""

    layer: Layer
    table: str
    content: Version

    def read(self) -> DataFrame:
        return self.layer.read(self.table, self.content)

    def publish(
        self,
        append: bool = False,
        batch: Batch | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Commit the write, overwriting the table unless `append` is set.

        An append supersedes the writes or partitions (e.g. `year=2017`) listed in `replacing`.
        Streams pass their micro-batch as `batch`. An already committed batch is skipped, so one
        that is replayed after a restart is applied exactly once.
        """
        current = self.layer.version(self.table) or Version({}, [])
        if current.holds(batch):
            return
        base = current if append else Version({}, [])
        retained = [
            path
            for path in base.folders
            if set(replacing).isdisjoint(path.split("/", 1))
        ]
        stream_id, batch_id = batch or (current.stream, current.batch)
        next_version = replace(
            self.content,
            folders=retained + self.content.folders,
            partitioned=base.partitioned or self.content.partitioned,
            stream=stream_id,
            batch=batch_id,
            number=current.number + 1,
        )
        self.layer.add_version(self.table, next_version)


class Layer(Mapping[str, DataFrame]):
    """The tables under `root`, by name. Without a root, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_path(spark, "layer")).rstrip("/")
        self._files = Files(spark)
        # Version files are immutable, so they are safe to cache.
        self._read_text = lru_cache(maxsize=64)(self._files.read_text)

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table's current snapshot, which is unaffected by later writes."""
        return self.read(table, self._published(table))

    def __contains__(self, table: object) -> bool:
        return self.version(str(table)) is not None

    def __iter__(self) -> Iterator[str]:
        return (
            path.split("/")[-2]
            for path in self._files.matches(f"{self.root}/*/_versions")
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stored(self, layout: TableSpec) -> DataFrame:
        """Return the table, creating it if it does not exist."""
        self.create(layout)
        return self[layout.name]

    def create(self, layout: TableSpec) -> None:
        """Create an empty table if it does not exist."""
        if layout.name not in self:
            self.reset(layout)

    def reset(self, layout: TableSpec) -> None:
        """Publish an empty version of the table, creating or truncating it."""
        PendingWrite(
            self, layout.name, Version(layout.schema.jsonValue(), [])
        ).publish()

    def replace(
        self, table: str, df: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Overwrite or create the table, and return the written rows read back from storage."""
        pending_write = self.draft(table, df)
        pending_write.publish(batch=batch)
        return pending_write.read()

    def append(self, table: str, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows without rewriting existing data, creating the table if needed."""
        self.draft(table, df).publish(append=True, batch=batch)

    def draft(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> PendingWrite:
        """Write rows for a table without publishing them."""
        folder = f"data-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{folder}"
        # Snappy, the default codec, cannot compress IDs, which make up most of a table's size.
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        folders = self._folders(table, folder + "/*=*" * len(partition_by))
        return PendingWrite(
            self, table, Version(df.schema.jsonValue(), folders, bool(partition_by))
        )

    def version(self, table: str) -> Version | None:
        """Return the table's current version, or None if it was never published."""
        latest_path = self._files.last_match(f"{self.root}/{table}/_versions/*.json")
        return (
            Version(**json.loads(self._read_text(latest_path))) if latest_path else None
        )

    def add_version(self, table: str, version: Version) -> None:
        """Write a version file; raises if another writer already committed that version number."""
        path = f"{self.root}/{table}/_versions/{version.number:010d}.json"
        self._files.create_text(path, json.dumps(asdict(version)))

    def read(self, table: str, version: Version) -> DataFrame:
        """Read the given version of a table."""
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        prefix = f"{self.root}/{table}/"
        if not version.partitioned:
            return reader.parquet(*(prefix + folder for folder in version.folders))
        # Partition discovery supports only one base path per read.
        return union_all(
            reader.option("basePath", prefix + write).parquet(
                *(prefix + path for path in folders)
            )
            for write, folders in version.writes.items()
        )

    def table_sql(self, table: str) -> str:
        """Return a SQL subquery for the table's current snapshot that any session can run."""
        version = self._published(table)
        schema = StructType.fromJson(version.schema)
        columns = ", ".join(schema.names)
        folder = self._files.last_match(f"{self.root}/{table}")
        queries = [
            f"SELECT {columns} FROM parquet.`{folder}/{write}` WHERE "
            + partition_predicate(
                [path.partition("/")[2] or "true" for path in folders]
            )
            for write, folders in version.writes.items()
        ]
        return f"({' UNION ALL '.join(queries) or _empty_table_sql(schema)})"

    def unused_folders(self, table: str) -> list[str]:
        """List data folders not in the current version: superseded, failed or still in progress."""
        current = self.version(table) or Version({}, [])
        unused = []
        for write in self._folders(table, "data-*"):
            depth = current.writes.get(write, [write])[0].count("/")
            unused += set(self._folders(table, write + "/*=*" * depth)) - set(
                current.folders
            )
        return [f"{self.root}/{table}/{folder}" for folder in sorted(unused)]

    def _folders(self, table: str, pattern: str) -> list[str]:
        paths = self._files.matches(f"{self.root}/{table}/{pattern}")
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def _published(self, table: str) -> Version:
        version = self.version(table)
        if version is None:
            raise MissingTableError(f"no table {table} in {self.root}")
        return version


def partition_predicate(partitions: Collection[str]) -> str:
    """Build a SQL predicate from partition paths such as `year=2017/bucket=3`."""
    return (
        " OR ".join(partition.replace("/", " AND ") for partition in partitions)
        or "false"
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins to it are optimized away."""
    return spark.sql(_empty_table_sql(schema))


def _empty_table_sql(schema: StructType) -> str:
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"SELECT {', '.join(nulls)} LIMIT 0"
