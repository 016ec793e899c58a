"""Exactly-once streaming ingestion of CSV files into staging."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.sets import union_all, union_with_label
from martwright.schema.layout import TEXT, Field, TableSpec
from martwright.schema.live import LOAD_LOG
from martwright.schema.source import STAGED_TABLES
from martwright.session import run_all
from martwright.sources.csv_dialect import parse_records
from martwright.sources.csv_files import (
    DEFAULT_MANIFEST,
    Manifest,
    lines_to_records,
    get_file_globs,
    read_lines,
)
from martwright.sources.layer import Batch, Layer
from martwright.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    apply_batches,
    file_stream,
)
from martwright.streaming.keyed_table import compact

QUARANTINE = "quarantine"


def start_file_ingest(
    landing_dir: str,
    staging: Layer,
    manifest: Manifest = DEFAULT_MANIFEST,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append valid records from incoming files to staging and quarantine invalid ones.

    Every staged row keeps its `file_name`, and the load log gets one row per file. Required
    columns, keys and foreign keys are validated later, by the warehouse load.
    """
    spark = staging.spark
    layouts = [LOAD_LOG, *map(_with_file_name, STAGED_TABLES)]
    run_all(spark, (partial(staging.create, layout) for layout in layouts))
    lines = union_all(
        read_lines(file_stream(spark), f"{landing_dir}/{pattern}", table)
        for table in manifest
        for pattern in get_file_globs(manifest, table)
    )
    return apply_batches(
        lines, partial(_stage_batch, staging), staging, LOAD_LOG.name, trigger
    )


def _stage_batch(staging: Layer, lines: DataFrame, batch: Batch) -> None:
    if staging.version(LOAD_LOG.name).holds(batch):
        return
    records = lines_to_records(lines)
    targets = {
        row.target_table for row in records.select("target_table").distinct().collect()
    }
    parsed = {
        spec: parse_records(records, spec)
        for spec in STAGED_TABLES
        if spec.name in targets
    }
    if not parsed:
        return
    tables = {
        spec.name: df.filter("conforms").select(_with_file_name(spec).columns)
        for spec, df in parsed.items()
    }
    tables[QUARANTINE] = union_all(
        df.filter("NOT conforms").drop("conforms", *spec.columns)
        for spec, df in parsed.items()
    )
    writes = run_all(
        staging.spark, (partial(staging.draft, *table) for table in tables.items())
    )
    *accepted, rejected = writes
    staged = {write.table: write.read().select("file_name") for write in accepted}
    log_write = staging.draft(
        LOAD_LOG.name,
        _build_load_log(union_with_label("target_table", staged), rejected.read()),
    )
    for write in [*writes, log_write]:
        write.publish(append=True, batch=batch)
        compact(staging, write.table)


def _build_load_log(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    outcomes = {"staged": staged, "rejected": rejected.select(staged.columns)}
    return (
        union_with_label("outcome", outcomes)
        .groupBy("file_name", "target_table")
        .agg(
            count("*").alias("records_read"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
        )
    )


def _with_file_name(layout: TableSpec) -> TableSpec:
    return replace(layout, fields=(*layout.fields, Field("file_name", TEXT)))
