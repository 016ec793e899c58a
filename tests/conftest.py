"""Shared fixtures: a local Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from martwright.catalog import Job
from martwright.session import build_session
from tests.marketplace import generate_edge_case_tables
from tests.shop import OrderDataBuilder
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # The tests run thousands of tiny stages, which are fastest with only the C1 JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        # DST skipped midnight here in the data's date range; results must not depend on the zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tuned(spark: SparkSession) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for sessions with isolated SQL settings."""

    def create_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def scattered(tuned) -> SparkSession:
    """A session that spreads even a few rows over many tasks, as a cluster would."""
    return tuned(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def results(request, spark: SparkSession) -> Iterator[dict[tuple[Job, str], Future]]:
    """Map each selected (`job`, `data`) case in the module to a future of its Arrow result.

    Cases are submitted up front and run concurrently, since a single case leaves most cores idle.
    """

    def run_job(job: Job, data_dir: str) -> pa.Table:
        return job(spark.newSession(), data_dir).toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def shop(tmp_path: Path) -> OrderDataBuilder:
    return OrderDataBuilder(tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset with a few thousand orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample dataset ten times the size of `sample_dir`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case dataset with many ties, nulls, duplicates and orphan rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
