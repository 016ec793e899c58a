"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
import re
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.catalog import JOBS
from martwright.errors import MissingTableError
from martwright.plain_sql import build_query
from martwright.plans.project import Project
from martwright.schema.layout import INT, TEXT, Field, TableSpec
from martwright.schema.source import DELIVERED, LAYOUTS, PURCHASED, STAGED_TABLES
from martwright.session import STATE_STORE_SETTINGS
from martwright.sources.layer import Batch, PendingWrite, Layer
from martwright.streaming.file_ingest import QUARANTINE, start_file_ingest
from martwright.streaming.keyed_table import AppendOnlyTable, KeyedTable, compact
from tests.support import (
    arrow_table,
    assert_same_table,
    final_plan,
    create_df,
    collect_sorted,
    run_sql,
)

STREAMED_TABLES = {
    "stream_fulfillment_upsert": ["order_updates"],
    "stream_status_history": ["order_updates"],
    "stream_daily_revenue": ["order_items"],
    "stream_customer_history": ["market_orders"],
    "stream_latest_review": ["order_reviews"],
    "stream_late_review_alerts": ["market_orders", "order_reviews"],
    "stream_geo_centroid": ["geolocation"],
}


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail a stream once, after batch 1 publishes a table but before Spark commits the batch."""
    original_publish = PendingWrite.publish

    def publish_then_fail(pending_write, append=False, batch=None, replacing=()):
        original_publish(pending_write, append, batch, replacing)
        if (
            pending_write.layer.spark.sparkContext.getLocalProperty(
                "streaming.sql.batchId"
            )
            == "1"
        ):
            monkeypatch.undo()
            raise RuntimeError("power cut")

    monkeypatch.setattr(PendingWrite, "publish", publish_then_fail)


@pytest.mark.usefixtures("crash_in_second_batch")
@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_rows_and_crash(
    tuned, awkward_dir, tmp_path, job
):
    spark = tuned({"spark.sql.shuffle.partitions": "2"})
    pending_rows = {}
    for name in LAYOUTS:
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
        if name in STREAMED_TABLES[job]:
            rows = rows.take(random.Random(name).sample(range(len(rows)), len(rows)))
            rows, pending_rows[name] = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(rows, tmp_path / f"{name}.parquet" / "first.parquet")

    def run_job():
        return JOBS[job](spark, str(tmp_path), str(tmp_path / "out"))

    run_job()
    for name, rows in pending_rows.items():
        pq.write_table(rows, tmp_path / f"{name}.parquet" / "second.parquet")
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job()
    assert_same_table(run_job().toArrow(), run_sql(awkward_dir, build_query(job)))


@pytest.mark.usefixtures("crash_in_second_batch")
def test_file_ingest_stages_each_file_exactly_once(spark, tmp_path):
    def run_ingest() -> Layer:
        staging = Layer(spark, str(tmp_path / "staging"))
        start_file_ingest(str(tmp_path / "landing"), staging).awaitTermination()
        return staging

    # Synthetic test records, one of which is deliberately malformed.
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "sellers_1.csv").write_text(
        "header\ns,1,rio,RJ\ns,1,rio,RJ\n"
    )
    run_ingest()
    (tmp_path / "landing" / "sellers_2.csv").write_text("header\nt,,,\nt,1,rio\n")
    (tmp_path / "landing" / "order_reviews.csv").write_text(
        'header\nr,o,5,,"two\nlines",,\n'
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_ingest()
    staging = run_ingest()

    log = [
        (path.rpartition("/")[2], *counts)
        for path, _, *counts in collect_sorted(staging["load_log"])
    ]
    assert log == [
        ("order_reviews.csv", 1, 1, 0),
        ("sellers_1.csv", 2, 2, 0),
        ("sellers_2.csv", 2, 1, 1),
    ]
    row_counts = Counter(
        {spec.name: staging[spec.name].count() for spec in STAGED_TABLES}
    )
    assert row_counts == Counter(sellers=3, order_reviews=1)
    assert collect_sorted(staging[QUARANTINE], "line_no", "record_text") == [
        (3, "t,1,rio")
    ]


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="order_reviews.parquet"):
        JOBS["stream_latest_review"](spark, str(tmp_path))


def test_keyed_table_replaces_all_rows_per_key_across_compaction(spark):
    spec = TableSpec("tags", (Field("item", TEXT), Field("tag", INT)), key=("item",))
    table = KeyedTable(Layer(spark), spec, compact_after=2)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        [("a", 3)],
        [("b", 4), ("b", 5)],
        [("a", 6)],
    ]
    for batch_id, rows in enumerate(batches):
        table.add(create_df(spark, spec, rows), Batch("feed", batch_id))
    table.add(create_df(spark, spec, batches[1]), Batch("feed", 1))
    assert collect_sorted(table.read()) == [("a", 6), ("b", 4), ("b", 5), ("c", 1)]
    assert collect_sorted(table.rows_for(create_df(spark, spec, [("b", 0)]))) == [
        ("b", 4),
        ("b", 5),
    ]
    assert len(table.layer.version("tags_log").writes) == 2


def test_small_batch_reads_one_partition_without_shuffling_or_rewriting_history(
    scattered,
):
    spec = TableSpec("seen", (Field("item", TEXT),), key=("item",))
    table = AppendOnlyTable(Layer(scattered), spec, compact_after=2)
    table.add(
        scattered.range(20_000).selectExpr("string(id) AS item"), Batch("feed", 0)
    )
    [initial_write] = table.layer.version("seen").writes
    matched_df = table.rows_for(create_df(scattered, spec, [("7",)]))
    plan = final_plan(matched_df)
    assert re.search(r"PartitionFilters: \[.*\(key_bucket#\d+ = \d+\)", plan)
    assert "Exchange hashpartitioning" not in plan and collect_sorted(matched_df) == [
        ("7",)
    ]
    for batch_id in range(1, 4):
        table.add(create_df(scattered, spec, [(None,)]), Batch("feed", batch_id))
    assert list(table.layer.version("seen").writes)[:-1] == [initial_write]
    assert table.rows_for(create_df(scattered, spec, [(None,)])).count() == 3


def test_compacting_unkeyed_table_preserves_rows_and_last_batch_id(spark):
    layer = Layer(spark)
    for batch_id in range(3):
        layer.append("numbers", spark.range(1), Batch("feed", batch_id))
    compact(layer, "numbers", most_writes=2)
    version = layer.version("numbers")
    assert (layer["numbers"].count(), len(version.writes), version.batch) == (3, 1, 2)


def append_stream_file(source_dir: Path, table_name: str, *rows: dict) -> None:
    """Write the rows to a new Parquet file in a streaming source table."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(LAYOUTS[table_name].schema, rows), table_dir / file_name)


def test_stream_and_batch_load_upsert_into_same_snapshot(spark, tmp_path):
    project = Project(spark, str(tmp_path / "dw"))

    def make_order(order_id: str, year: int, **fields) -> dict:
        return {
            "order_id": order_id,
            "order_status": "x",
            PURCHASED: datetime(year, 1, 1),
            **fields,
        }

    def run_upsert() -> list[tuple]:
        JOBS["stream_fulfillment_upsert"](spark, str(tmp_path), project.warehouse.root)
        snapshot_df = project.warehouse["fact_order_fulfillment"]
        return collect_sorted(
            snapshot_df, "order_id", "purchase_date_key", "delivered_date_key"
        )

    def get_2016_partition_files() -> set[str]:
        files = project.warehouse["fact_order_fulfillment"].inputFiles()
        return {file for file in files if "purchase_year=2016" in file}

    update = {DELIVERED: datetime(2018, 1, 5), "extracted_at": datetime(2018, 1, 6)}
    append_stream_file(
        tmp_path, "market_orders", make_order("a", 2018), make_order("old", 2016)
    )
    append_stream_file(
        tmp_path,
        "order_updates",
        make_order("a", 2018, **update),
        make_order("b", 2018, **update),
    )
    assert run_upsert() == [
        ("a", 20180101, 20180105),
        ("b", 20180101, 20180105),
        ("old", 20160101, -1),
    ]
    original_files = get_2016_partition_files()
    append_stream_file(
        tmp_path, "market_orders", make_order("b", 2017), make_order("c", 2018)
    )
    assert run_upsert()[:3] == [
        ("a", 20180101, 20180105),
        ("b", 20170101, 20180105),
        ("c", 20180101, -1),
    ]
    assert get_2016_partition_files() == original_files != set()


def test_view_excludes_superseded_rows_and_new_checkpoint_is_rejected(tuned, tmp_path):
    spark = tuned({"spark.sql.shuffle.partitions": "2"})
    for config_key in STATE_STORE_SETTINGS:
        spark.conf.unset(config_key)
    project = Project(spark, str(tmp_path / "dw"))
    for score in (1, 2):
        review = {
            "review_score": score,
            "review_answer_timestamp": datetime(2018, 1, score),
        }
        append_stream_file(tmp_path, "order_reviews", {"order_id": "o", **review})
        JOBS["stream_latest_review"](spark, str(tmp_path), project.warehouse.root)
    project.register_views()
    assert collect_sorted(spark.sql("SELECT review_score FROM latest_reviews")) == [
        (2,)
    ]
    assert not spark.catalog.tableExists("latest_reviews_log")
    # Only the RocksDB state store writes changelogs. Its settings must not leak into the session.
    assert any(tmp_path.rglob("*.changelog"))
    assert not any(
        spark.conf.get(config_key, None) for config_key in STATE_STORE_SETTINGS
    )

    ignore_checkpoints = shutil.ignore_patterns("_progress")
    restored_dir = shutil.copytree(
        project.warehouse.root, tmp_path / "restored", ignore=ignore_checkpoints
    )
    with pytest.raises(StreamingQueryException, match="ForeignStreamError"):
        JOBS["stream_latest_review"](spark, str(tmp_path), str(restored_dir))
