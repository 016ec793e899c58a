"""Test staging and warehouse loads across repeated runs and failures."""

import re
import shutil
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import cycle
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, lit

from martwright.errors import ConstraintError, SchemaError
from martwright.operators.sets import union_all
from martwright.plans import dimensions, facts, marts
from martwright.plans.sales import sold_items
from martwright.plans.warehouse import Warehouse, load_warehouse
from martwright.quality import jobs as quality
from martwright.quality.validation import validate_warehouse
from martwright.reports import jobs as reports
from martwright.schema.source import (
    CUSTOMERS,
    DELIVERED,
    ESTIMATED,
    GEOLOCATION,
    ORDERS,
    PURCHASED,
)
from martwright.schema.star import LOADED_TABLES
from martwright.session import run_all
from martwright.sources.extracts import Extracts
from tests.support import assert_same_table, create_df, collect_sorted, write_tables


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    return load_warehouse(spark, awkward_dir, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def warehouse(spark, loaded, tmp_path) -> Warehouse:
    """Return a copy of the loaded warehouse that a test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(loaded.root, tmp_path / "warehouse")))


def load_history(
    warehouse: Warehouse, purchases, latitudes=(), strict=False
) -> list[tuple]:
    """Load one customer's history from (zip, timestamp) purchases; all latitudes belong to zip A."""
    spark = warehouse.spark
    indexed = list(enumerate(purchases))
    city_state_variants = cycle([("rio", "RJ"), (" RIO ", "rj")])
    customers = [
        (f"c{i}", "u", zip_code, *next(city_state_variants))
        for i, (zip_code, _) in indexed
    ]
    orders = [
        {"order_id": f"o{i}", "customer_id": f"c{i}", PURCHASED: ts}
        for i, (_, ts) in indexed
    ]
    geolocation_df = create_df(
        spark, GEOLOCATION, [("A", lat, 0, None, None) for lat in latitudes]
    )
    source_dfs = create_df(spark, CUSTOMERS, customers), create_df(
        spark, ORDERS, orders
    )
    warehouse.load_customers(
        *source_dfs, dimensions.compute_zip_centroids(geolocation_df), strict
    )
    columns = ["zip_code_prefix", "start_date", "end_date", "is_current", "latitude"]
    return collect_sorted(warehouse["dim_customer"], *columns)


def test_previous_address_adds_no_version_and_centroid_includes_duplicate_points(spark):
    purchases = [
        ("A", datetime(2017, 1, 10)),
        ("A", datetime(2017, 6, 1)),
        ("B", datetime(2017, 3, 5)),
    ]
    assert load_history(Warehouse(spark), purchases, latitudes=[-10, -10, -40]) == [
        ("A", date(2017, 1, 10), date(2017, 3, 4), False, -20),
        ("B", date(2017, 3, 5), None, True, None),
    ]


def test_same_day_addresses_give_lower_zip_an_end_date_before_start_date(spark):
    purchases = [
        ("02000", datetime(2017, 1, 10, 9)),
        ("01000", datetime(2017, 1, 10, 18)),
    ]
    assert load_history(Warehouse(spark), purchases) == [
        ("01000", date(2017, 1, 10), date(2017, 1, 9), False, None),
        ("02000", date(2017, 1, 10), None, True, None),
    ]


def test_existing_customer_version_keeps_start_date_and_coordinates(spark):
    warehouse = Warehouse(spark)
    initial_purchases = [("A", datetime(2017, 1, 10))]
    load_history(warehouse, initial_purchases, latitudes=[-10])
    all_purchases = [
        *initial_purchases,
        ("A", datetime(2017, 1, 2)),
        ("B", datetime(2017, 2, 1)),
    ]
    closed_version, _ = load_history(warehouse, all_purchases, latitudes=[-30])
    assert closed_version == ("A", date(2017, 1, 10), date(2017, 1, 31), False, -10)


def test_null_start_date_is_reported_by_default_and_rejected_in_strict_mode(
    spark, caplog
):
    warehouse = Warehouse(spark)
    with pytest.raises(ConstraintError, match="no start date"):
        load_history(warehouse, [("A", None)], strict=True)
    assert warehouse["dim_customer"].isEmpty()
    assert load_history(warehouse, [("A", None)]) == [("A", None, None, True, None)]
    assert "1 customer versions have no start date" in caplog.text
    assert collect_sorted(warehouse["undated_versions"]) == [("u", "A", "rio", "RJ")]


def test_fulfillment_upsert_updates_milestones_and_keeps_original_estimate(spark):
    warehouse = Warehouse(spark)
    placed = {
        "order_id": "o",
        PURCHASED: datetime(2018, 1, 1),
        ESTIMATED: datetime(2018, 1, 9),
    }
    delivered = {
        **placed,
        ESTIMATED: datetime(2018, 2, 2),
        DELIVERED: datetime(2018, 1, 5),
    }
    for order, status in [
        (placed, "shipped"),
        (delivered, "delivered"),
        (delivered, "delivered"),
    ]:
        merge = warehouse.load_fulfillment(
            create_df(spark, ORDERS, [order | {"order_status": status}])
        )
    columns = ["status_key", "estimated_date_key", "delivered_date_key", "days_total"]
    assert collect_sorted(warehouse["fact_order_fulfillment"], *columns) == [
        (2, 20180109, 20180105, 4)
    ]
    assert (merge.inserts, merge.updates) == (0, 0)


def test_null_order_status_is_rejected(spark):
    with pytest.raises(ConstraintError, match="order_status"):
        Warehouse(spark).load_statuses(create_df(spark, ORDERS, [{"order_id": "o"}]))


def test_date_dimension_pairs_iso_weeks_with_calendar_years_and_never_shrinks(spark):
    warehouse = Warehouse(spark)
    empty_orders_df = create_df(spark, ORDERS, [])
    date_rows = collect_sorted(
        warehouse.load_calendar(empty_orders_df), "date_key", "year", "week_of_year"
    )
    assert len(date_rows) == 1462
    assert {(-1, None, None), (20160101, 2016, 53), (20181231, 2018, 1)} < set(
        date_rows
    )
    warehouse.load_calendar(
        create_df(spark, ORDERS, [{ESTIMATED: datetime(2020, 2, 2)}])
    )
    assert warehouse.load_calendar(empty_orders_df).count() == 1462 + 366


def test_failed_fact_load_preserves_existing_data_and_can_be_retried(
    spark, warehouse, awkward_dir
):
    def collect_keys() -> list:
        return [
            collect_sorted(warehouse[spec.name], *spec.key, spec.surrogate)
            for spec in LOADED_TABLES
        ]

    original_keys = collect_keys()
    tables = Extracts(spark, awkward_dir)
    failing_df = tables["order_items"].filter(
        assert_true(col("order_item_id") != 3).isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.load(tables.replacing(order_items=failing_df))
    assert collect_keys() == original_keys

    original_fact_rows = collect_sorted(warehouse["fact_order_item"].drop("fact_key"))
    load_warehouse(spark, awkward_dir, warehouse.root)
    assert collect_keys()[:-1] == original_keys[:-1]
    assert (
        collect_sorted(warehouse["fact_order_item"].drop("fact_key"))
        == original_fact_rows
    )


@pytest.mark.parametrize(
    ("table", "spoil"),
    [
        ("order_items", lambda df: df.union(df.filter("order_item_id = 3"))),
        ("order_customers", lambda df: df.union(df)),
        ("order_items", lambda df: df.withColumn("price", expr("nullif(price, 10)"))),
        ("market_orders", lambda df: df.withColumn(DELIVERED, lit(date(1999, 1, 1)))),
    ],
    ids=[
        "repeated grain",
        "repeated buyer",
        "missing price",
        "date outside the calendar",
    ],
)
def test_fact_with_constraint_violations_is_not_written(
    spark, warehouse, awkward_dir, table, spoil
):
    tables = Extracts(spark, awkward_dir)
    original_version = warehouse.version("fact_order_item")
    with pytest.raises(ConstraintError):
        warehouse.load_items(tables.replacing(**{table: spoil(tables[table])}))
    assert warehouse.version("fact_order_item") == original_version
    assert warehouse.unused_folders("fact_order_item") == []


@pytest.mark.parametrize("choice", ["payments_per_order", "reviews_per_order"])
def test_quality_checks_detect_join_fanout(spark, shop, monkeypatch, choice):
    order_id = shop.sell(datetime(2018, 1, 1), days=3)
    shop.tables["order_payments"].add((order_id, 1, "card", 1, None))
    shop.tables["order_reviews"].add(("r", order_id, 5, None, None, None, None))
    source_dir = shop.write()
    original_fn = getattr(facts, choice)
    monkeypatch.setattr(
        facts, choice, lambda df: original_fn(df).union(original_fn(df))
    )
    jobs = [quality.check_row_counts, quality.check_totals, quality.check_delivery_kpi]
    checks_df = union_all(
        run_all(spark, (partial(job, spark, source_dir) for job in jobs))
    )
    expected_failures = [
        "delivered_items",
        "fact_rows",
        "first_items",
        "total_freight",
        "total_price",
    ]
    assert collect_sorted(checks_df.filter("NOT passed"), "check_name") == [
        (name,) for name in expected_failures
    ]


def test_validation_scans_fact_table_twice(spark, loaded, awkward_dir):
    checks_df = validate_warehouse(loaded, Extracts(spark, awkward_dir))
    plan = checks_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation .*fact_key", plan)) == 2


def test_quality_checks_count_nulls_and_duplicate_keys_in_sources(spark, tmp_path):
    sellers = [("a", "1", None, "RJ"), ("a", "1", None, None), ("a", "2", "rio", "RJ")]
    items = [
        ("o", item_id, "p", "a", None, Decimal(1), Decimal(1))
        for item_id in (1, 1, 2, 2, 3)
    ]
    source_dir = write_tables(tmp_path, {"sellers": sellers, "order_items": items})
    assert collect_sorted(
        quality.check_not_null(spark, source_dir).filter("null_count > 0")
    ) == [
        ("sellers", "seller_city", 2),
        ("sellers", "seller_state", 1),
    ]
    duplicate_counts_df = quality.check_unique(spark, source_dir).filter(
        "repeated_keys > 0"
    )
    assert collect_sorted(duplicate_counts_df) == [
        ("order_items", 5, 2),
        ("sellers", 3, 1),
    ]


def test_quality_checks_count_nulls_and_duplicate_keys_in_warehouse(spark, warehouse):
    null_key_df = (
        warehouse["dim_seller"]
        .limit(2)
        .withColumn("seller_key", lit(None).cast("long"))
    )
    warehouse.append("dim_seller", null_key_df)
    null_counts_df = quality.check_not_null(spark, warehouse.root).filter(
        "null_count > 0"
    )
    assert collect_sorted(null_counts_df) == [("dim_seller", "seller_key", 2)]
    duplicate_counts_df = quality.check_unique(spark, warehouse.root).filter(
        "repeated_keys > 0"
    )
    assert collect_sorted(duplicate_counts_df) == [("dim_seller", 10, 2)]
    audit_df = quality.check_warehouse_constraints(spark, warehouse.root)
    assert collect_sorted(
        audit_df.filter("violations > 0 AND column_name != 'start_date'")
    ) == [
        ("dim_seller", "not_null", "seller_key", 10, 2),
        ("dim_seller", "unique", "seller_id", 10, 2),
    ]


def test_validation_detects_injected_duplicates(spark, warehouse, awkward_dir):
    def run_validation() -> dict:
        checks_df = validate_warehouse(warehouse, Extracts(spark, awkward_dir))
        return {
            name: result
            for name, *result in collect_sorted(
                checks_df, "check_name", "actual", "passed"
            )
        }

    check_names = ["repeated_grain_keys", "people_without_one_current", "seller_rows"]
    results_before = run_validation()
    warehouse.append("fact_order_item", warehouse["fact_order_item"].limit(1))
    warehouse.append(
        "dim_customer", warehouse["dim_customer"].filter("is_current").limit(1)
    )
    warehouse.append("dim_seller", warehouse["dim_seller"].limit(1))
    results_after = run_validation()
    assert [results_before[name] for name in check_names] == [
        [0, True],
        [0, True],
        [8, True],
    ]
    assert [results_after[name] for name in check_names] == [
        [1, False],
        [1, False],
        [9, False],
    ]


def test_reports_match_between_star_schema_and_staging(spark, loaded, awkward_dir):
    columns = [
        name
        for attributes in marts.DIMENSION_ATTRIBUTES.values()
        for name in attributes
    ]
    columns = [
        "order_id",
        "order_item_id",
        *columns,
        "is_delivered",
        "is_late",
        "review_score",
    ]
    staging_items_df = sold_items(Extracts(spark, awkward_dir), *columns)
    assert_same_table(
        sold_items(loaded, *columns).toArrow(), staging_items_df.toArrow()
    )
    star_df, staging_df = (
        reports.top_categories(spark, path) for path in (loaded.root, awkward_dir)
    )
    assert collect_sorted(star_df) == collect_sorted(staging_df)


def test_report_joins_only_required_dimensions(loaded):
    assert marts.StarView(["year", "price"]).tables == {"fact_order_item", "dim_date"}
    with pytest.raises(SchemaError, match="no shipping_limit_date"):
        sold_items(loaded, "shipping_limit_date")


def test_mart_date_filter_prunes_year_partitions(warehouse):
    mart_df = marts.create_mart_temp_view(warehouse, "sales_mart").filter(
        "year_month = '2017-10'"
    )
    expected_count = mart_df.count()
    # Corrupt the 2018 files so the query fails unless their partition is pruned.
    for path in Path(warehouse.root).glob(
        "fact_order_item/*/purchase_year=2018/*.parquet"
    ):
        path.write_bytes(b"x" * path.stat().st_size)
    assert mart_df.count() == expected_count > 0
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse["fact_order_item"].collect()


def test_published_mart_reflects_later_loads_across_sessions(
    spark, warehouse, awkward_dir
):
    marts.publish_marts(warehouse)
    reader_session = spark.newSession()
    tables = Extracts(spark, awkward_dir)
    original_rows = collect_sorted(reader_session.table("mart.sales_mart"))
    assert original_rows == collect_sorted(
        marts.create_mart_temp_view(warehouse, "sales_mart")
    )

    filtered_tables = tables.replacing(
        order_items=tables["order_items"].filter("order_item_id = 1")
    )
    Warehouse(spark, f"file:{warehouse.root}/").load(filtered_tables)
    mart_df = reader_session.table("mart.sales_mart")
    assert collect_sorted(mart_df) == [row for row in original_rows if row[-1]]
    unused_dirs = [
        urlparse(uri).path
        for table in warehouse
        for uri in warehouse.unused_folders(table)
    ]
    assert unused_dirs and not any(
        folder in file for folder in unused_dirs for file in mart_df.inputFiles()
    )
