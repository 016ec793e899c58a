"""Test storage layers, extract schema validation and scratch space."""

from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col

from martwright.errors import SchemaError
from martwright.schema.source import SELLERS
from martwright.session import run_all
from martwright.sources.extracts import Extracts
from martwright.sources.files import Files
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize, scratch_path, scratch_step
from tests.support import create_df, collect_sorted


def test_replacing_table_from_itself_preserves_existing_reader_snapshots(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    original_df = layer.replace("numbers", spark.range(2))
    layer.replace("numbers", layer["numbers"].selectExpr("id + 10 AS id"))
    layer.append("numbers", spark.range(1))
    assert collect_sorted(Layer(spark, str(tmp_path))["numbers"]) == [
        (0,),
        (10,),
        (11,),
    ]
    assert collect_sorted(original_df) == [(0,), (1,)]
    assert list(layer) == ["numbers"]
    assert len(layer.unused_folders("numbers")) == 1


def test_failed_write_leaves_table_unchanged(spark):
    layer = Layer(spark)
    layer.replace("numbers", spark.range(1))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") != 99).isNull()
    )
    with pytest.raises(PySparkException):
        layer.replace("numbers", failing_df)
    assert collect_sorted(layer["numbers"]) == [(0,)]


def test_replayed_batch_is_ignored_after_compaction(spark):
    layer = Layer(spark)
    layer.append("numbers", spark.range(1), Batch("feed", 0))
    layer.replace("numbers", layer["numbers"])
    layer.append("numbers", spark.range(1), Batch("feed", 0))
    assert layer["numbers"].count() == 1


def test_partition_overwrite_marks_replaced_partitions_unused_and_preserves_others(
    spark,
):
    layer = Layer(spark)
    numbers_df = spark.range(6).selectExpr("id", "int(id % 3) AS part")
    layer.draft("numbers", numbers_df, ["part"]).publish()
    old_files = set(layer["numbers"].inputFiles())
    pending_write = layer.draft("numbers", numbers_df.filter("id = 4"), ["part"])
    pending_write.publish(append=True, replacing=["part=1", "part=2"])
    for df in (
        layer["numbers"],
        spark.sql(f"SELECT * FROM {layer.table_sql('numbers')}"),
    ):
        assert collect_sorted(df) == [(0, 0), (3, 0), (4, 1)]
    assert old_files & set(layer["numbers"].inputFiles()) == {
        path for path in old_files if "part=0" in path
    }
    assert [path.rpartition("/")[2] for path in layer.unused_folders("numbers")] == [
        "part=1",
        "part=2",
    ]


def test_extract_with_missing_column_raises_schema_error(spark, tmp_path):
    sellers_df = create_df(spark, SELLERS, [("s", "1", "rio", "RJ")])
    sellers_df.write.partitionBy("seller_state").parquet(
        f"{tmp_path}/whole/sellers.parquet"
    )
    sellers_df.drop("seller_city").write.parquet(f"{tmp_path}/cut/sellers.parquet")
    assert collect_sorted(
        Extracts(spark, f"{tmp_path}/whole")["sellers"]
    ) == collect_sorted(sellers_df)
    with pytest.raises(SchemaError, match="no column seller_city"):
        Extracts(spark, f"{tmp_path}/cut")["sellers"]


def test_missing_table_raises_and_reset_creates_empty_table_with_schema(spark):
    layer = Layer(spark)
    with pytest.raises(KeyError, match="no table sellers"):
        layer["sellers"]
    layer.reset(SELLERS)
    for df in (
        layer["sellers"],
        spark.sql(f"SELECT * FROM {layer.table_sql('sellers')}"),
    ):
        assert df.schema == SELLERS.schema and df.isEmpty()


def test_version_file_is_never_overwritten(spark, tmp_path):
    files = Files(spark)
    path = str(tmp_path / "1.json")
    files.create_text(path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(path, "second")
    assert files.read_text(path) == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(
        urlparse(uri).path.startswith(urlparse(checkpoint_dir).path) for uri in paths
    )


def test_scratch_step_cleans_up_only_its_own_files(spark):
    def input_files_exist(df: DataFrame) -> bool:
        return all(map(Files(spark).exists, df.inputFiles()))

    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        [step_df] = run_all(spark, [lambda: materialize(spark.range(3))])
        assert input_files_exist(step_df)
    assert input_files_exist(outer_df) and not input_files_exist(step_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
