"""Helpers for reading tables as streams and applying micro-batches to a layer."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martwright.errors import MissingTableError
from martwright.schema.source import LAYOUTS
from martwright.session import STATE_STORE_SETTINGS
from martwright.sources.files import Files
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import scratch_step

# Keyword arguments for `DataStreamWriter.trigger`, for example {"processingTime": "5 minutes"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Process a backlog in micro-batches of about 1 TiB.
MAX_BATCH_BYTES = 2**40


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a streaming file reader that never skips files because of their age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


def table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream `<table>.parquet`, either a single file or a folder that receives new files."""
    if not Files(spark).exists(f"{folder}/{table}.parquet"):
        raise MissingTableError(f"no {table}.parquet to follow in {folder}")
    # The braces make the path a glob, which unlike a plain path may also match a single file.
    return (
        file_stream(spark)
        .schema(LAYOUTS[table].schema)
        .parquet(f"{folder}/{{{table}}}.parquet")
    )


def apply_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    layer: Layer,
    checkpoint_name: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch's rows and identifier.

    The checkpoint is stored in the target layer, so it is kept, moved or deleted together with the
    tables, and a restarted stream resumes from it. A new checkpoint restarts batch IDs at 0, so
    tables written under the old one reject its batches. The state store defaults to RocksDB
    unless the session configures another provider.
    """
    checkpoint = f"{layer.root}/_progress/{checkpoint_name}"
    files = Files(layer.spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(f"{checkpoint}/metadata"))["id"]
        with scratch_step(layer.spark):
            batch_handler(batch_df, Batch(stream_id, batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    with _default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return (
            writer.trigger(**trigger)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
