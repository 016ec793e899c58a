"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside this application's own folder under `spark.checkpoint.dir`."""
    folder = _step_folder.get() or _application_folder(_shared_folder(spark))
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when it exits, rather than at application exit."""
    with Files(spark).temporary_folder(
        _application_folder(_shared_folder(spark))
    ) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage, freezes non-deterministic columns, and gives the optimizer accurate
    size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(shared_folder: str) -> str:
    return Files(SparkSession.active()).folder_until_exit(shared_folder)
