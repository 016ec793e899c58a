"""End-to-end CLI tests, from synthetic CSV source files to reports."""

import json
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.catalog import JOBS
from martwright.cli import main
from martwright.plans.marts import publish_marts
from martwright.plans.project import CHECK_RESULTS, MONTHLY_SUMMARY, Project
from martwright.schema.star import STAR_TABLES
from tests.support import collect_sorted

FILES = {
    "buyers": ["c1,u1,01042,São Paulo,sp"],
    "sellers": ["s1,20000,Rio,RJ"],
    "category_translation": ["velas,candles"],
    "products": ["p1,velas,40,300,1,499,10,10,10"],
    "market_orders": [
        "o1,c1,delivered,2018-01-01 23:59:00,,,2018-01-09 00:01:00,2018-01-08 00:00:00"
    ],
    "order_items": [
        "o1,1,p1,s1,,10.50,1.00",
        "o1,2,p1,s1,,4.50,1.00",
        "o9,1,p1,s1,,99.00,1.00",
    ],
    "order_payments": ["o1,1,card,1,17.00"],
    "order_reviews": ['r1,o1,2,,"late,\nagain",,'],
    "geolocation": ["01042,-23.5,-46.6,são paulo,SP"],
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory) -> list[str]:
    """Write the source CSV files and manifest, and return the CLI arguments that point to them."""
    tmp_path = tmp_path_factory.mktemp("delivery")
    (tmp_path / "in").mkdir()
    for name, records in FILES.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(
            "\n".join(["header", *records]).encode()
        )
    (tmp_path / "manifest.json").write_text(
        json.dumps({"order_customers": "buyers.csv"})
    )
    return [str(tmp_path / "in"), "--manifest", str(tmp_path / "manifest.json")]


@pytest.fixture(scope="module")
def root(delivery, tmp_path_factory) -> str:
    """Build a project from the source files and return its root directory."""
    project_dir = str(tmp_path_factory.mktemp("project"))
    assert main(["build", *delivery, project_dir]) == 0
    return project_dir


@pytest.fixture
def saved_result(tmp_path):
    """Provide a function that runs a CLI command and returns the saved rows."""

    def run_command(*arguments: str) -> list[tuple]:
        assert main([*arguments, "--save", str(tmp_path / "result")]) == 0
        return collect_sorted(pq.read_table(tmp_path / "result"))

    return run_command


def test_build_populates_all_layers(spark, root):
    project = Project(spark, root)
    assert set(project.warehouse) >= {
        CHECK_RESULTS,
        *(spec.name for spec in STAR_TABLES),
    }
    assert collect_sorted(project.warehouse[CHECK_RESULTS], "passed") == [(True,)] * 17
    assert collect_sorted(project.source["order_items_quarantine"], "outcome") == [
        ("orphan",)
    ]
    assert collect_sorted(
        project.ingest_summary().groupBy().sum("records_read", "loaded")
    ) == [(11, 10)]
    assert collect_sorted(project.marts[MONTHLY_SUMMARY]) == [
        ("2018-01", "Southeast", 2, 1, Decimal(15), Decimal(2), 1, 0, 2.0, 2, 2)
    ]


def test_report_runs_on_built_warehouse(root, saved_result):
    assert saved_result("run", "top_categories", f"{root}/warehouse") == [
        ("candles", 1, 15)
    ]


def test_sql_can_access_marts_dimensions_staging_and_region_function(
    root, saved_result
):
    query = """
        SELECT DISTINCT delivery_days, state_region(seller_state),
               (SELECT count(*) FROM dim_date) AS days, (SELECT count(*) FROM order_items) AS items
        FROM delivery_mart"""
    assert saved_result("sql", root, query) == [(8, "Southeast", 1462, 2)]


def test_reload_does_not_rewrite_merge_targets(root, saved_result):
    assert main(["load", root, "--strict"]) == 0
    tables = [path.split("/")[-2] for (path,) in saved_result("unused", root)]
    assert sorted(tables) == [
        "check_results",
        "dim_date",
        "fact_order_item",
        "monthly_summary",
    ]


def test_rejected_batch_exits_with_1_and_publishes_nothing(
    spark, delivery, tmp_path, capsys
):
    root = str(tmp_path / "out")
    assert main(["stage-files", *delivery, root, "--strict"]) == 1
    assert "orphan" in capsys.readouterr().err
    assert [*Project(spark, root).source, *Project(spark, root).staging] == []


@pytest.mark.parametrize("options", [[], ["--strict"]])
def test_missing_source_file_leaves_project_unchanged(
    spark, delivery, root, capsys, options
):
    paths_before = sorted(Path(root).rglob("*"))
    assert main(["build", delivery[0], root, *options]) == 1
    assert "lacks the files of order_customers" in capsys.readouterr().err
    assert sorted(Path(root).rglob("*")) == paths_before


def test_failed_strict_build_leaves_warehouse_unchanged(
    spark, delivery, root, tmp_path
):
    input_dir, project_dir = (
        shutil.copytree(path, tmp_path / Path(path).name)
        for path in (delivery[0], root)
    )
    (input_dir / "market_orders.csv").write_text("header\no1,c1,created,,,,,")
    (input_dir / "order_items.csv").write_text("header")
    assert (
        main(["build", str(input_dir), str(project_dir), *delivery[1:], "--strict"])
        == 1
    )
    assert Project(spark, str(project_dir)).warehouse["fact_order_item"].count() == 2


def test_create_layers_creates_marts_namespace(spark, tmp_path):
    Project(spark, str(tmp_path)).create_layers("new_marts")
    assert spark.catalog.databaseExists("new_marts")


def test_previously_published_marts_reflect_merged_sellers(spark, root, tmp_path):
    project_dir = str(shutil.copytree(root, tmp_path / "copy"))
    publish_marts(Project(spark, project_dir).warehouse, "shop")
    (tmp_path / "sellers.csv").write_text("header\ns1,69000,Manaus,AM")
    assert (
        main(["merge-sellers", str(tmp_path), project_dir, "--optional", "geolocation"])
        == 0
    )
    assert (
        collect_sorted(spark.newSession().table("shop.sales_mart"), "seller_state")
        == [("AM",)] * 2
    )


def test_missing_optional_table_is_staged_empty(spark, delivery, tmp_path):
    assert (
        main(
            ["stage-files", delivery[0], str(tmp_path), "--optional", "order_customers"]
        )
        == 0
    )
    assert Project(spark, str(tmp_path)).staging["order_customers"].isEmpty()


def test_control_totals_detect_item_rejected_during_ingestion(
    delivery, root, tmp_path, saved_result
):
    assert (
        main(["control-figures", *delivery, "--save", str(tmp_path / "figures")]) == 0
    )
    checks = saved_result("check-figures", root, str(tmp_path / "figures"))
    assert [check[:4] for check in checks if not check[4]] == [
        ("distinct_orders", None, 1, 2),
        ("fact_rows", None, 2, 3),
        ("revenue", None, 0, 99),
        ("total_freight", None, 2, 3),
        ("total_price", None, 15, 114),
    ]
    assert ("revenue", 2018, 15, 15, True) in checks


def test_watch_and_stage_parquet_produce_same_staging_data(spark, delivery, tmp_path):
    watch_project, parquet_project = (
        Project(spark, str(tmp_path / name)) for name in ("watched", "copied")
    )
    assert main(["watch", *delivery, str(tmp_path / "watched")]) == 0
    assert (
        main(["stage-parquet", watch_project.staging.root, str(tmp_path / "copied")])
        == 0
    )
    assert collect_sorted(
        parquet_project.staging["order_reviews"], "review_comment_message"
    ) == [("late,\nagain",)]
    assert parquet_project.staging["order_items"].count() == len(FILES["order_items"])


def test_merge_sellers_upserts_dimension_without_modifying_staging(
    spark, delivery, tmp_path
):
    assert main(["merge-sellers", *delivery, str(tmp_path)]) == 0
    project = Project(spark, str(tmp_path))
    assert collect_sorted(project.warehouse["dim_seller"], "seller_id", "city") == [
        ("s1", "rio")
    ]
    assert list(project.staging) == []


def test_run_accepts_job_specific_options(spark, awkward_dir, tmp_path, capsys):
    assert main(["run", "dim_payment", awkward_dir, "--out-dir", str(tmp_path)]) == 0
    assert (tmp_path / "dim_payment").is_dir()
    assert (
        main(["run", "hierarchy_rollup", awkward_dir, "--path", "year", "weight_class"])
        == 0
    )
    assert "weight_class" in capsys.readouterr().out


def test_missing_table_error_includes_directory(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path)]) == 1
    assert f"no table order_customers in {tmp_path}/staging" in capsys.readouterr().err
    assert main(["run", "sales_mart", str(tmp_path)]) == 1
    assert not any(tmp_path.iterdir())


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert JOBS.keys() <= {entry[0] for entry in entries if len(entry) == 2}


@pytest.mark.parametrize(
    "arguments", [["nothing", "in"], ["top_categories", "in", "--strict"]]
)
def test_unknown_job_or_option_exits_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
