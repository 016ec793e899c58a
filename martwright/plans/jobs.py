"""Load jobs.

Each job reads the source tables in `data_dir`, writes its tables under `out_dir` and returns the
stored result. Without an `out_dir`, the tables exist only for the life of the Spark application.
"""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import broadcast_if_small
from martwright.operators.sets import union_with_label
from martwright.plans import load_reports
from martwright.plans.dimensions import compute_zip_centroids
from martwright.plans.facts import with_status_name
from martwright.plans.increments import load_increment, apply_increment
from martwright.plans.marts import MARTS, StarView, publish_marts, create_mart_temp_view
from martwright.plans.orders import get_latest_order_states, apply_order_updates
from martwright.plans.staging import control_counts, reload_staging
from martwright.plans.warehouse import Warehouse, load_warehouse, open_or_build
from martwright.schema.source import APPROVED, ORDERS, PRODUCTS
from martwright.schema.star import (
    DIM_SELLER,
    FACT_ORDER_ITEM,
    FACT_RELOADS,
    UNKNOWN_KEY,
)
from martwright.sources.extracts import Extracts
from martwright.sources.layer import Layer
from martwright.sources.scratch import materialize

# Business keys that replace the fact's surrogate keys in user-facing output.
_BUSINESS_KEYS = {
    "customer_key": ("customer_unique_id", "customer_zip"),
    "product_key": ("product_id",),
    "seller_key": ("seller_id",),
    "payment_key": ("payment_type",),
    "status_key": ("order_status",),
}

# The flat files arrive first, followed by the source database extracts.
_INCREMENTS = (
    ("payment_updates", "review_updates"),
    ("product_updates", "item_updates", "order_updates"),
)


def staging_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the nine staging tables twice and return control counts to show idempotency."""
    staging = Layer(spark, out_dir)
    sources = Extracts(spark, data_dir, as_found=True)
    reload_staging(staging, sources)
    reload_staging(staging, sources)
    return control_counts(staging)


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the role-playing date dimension, covering all order dates."""
    return Warehouse(spark, out_dir).load_calendar(
        Extracts(spark, data_dir)["market_orders"]
    )


def dim_payment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the payment type dimension, including the unknown member."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_payment_types(Extracts(spark, data_dir)["order_payments"])
    return warehouse["dim_payment"]


def dim_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order statuses, add new ones from the nightly feed, and report which run added each."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_statuses(tables["market_orders"])
    merge = warehouse.load_statuses(tables["order_updates"])
    run_expr = f"CASE WHEN status_key = {UNKNOWN_KEY} THEN 0 WHEN action = 'inserted' THEN 2 ELSE 1 END"
    report = merge.report(warehouse["dim_order_status"])
    return report.selectExpr("* EXCEPT (action)", f"{run_expr} AS added_in_run")


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product dimension with translated category, volume and weight class."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_products(tables["products"], tables["category_translation"])
    return warehouse["dim_product"]


def dim_product_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products, then upsert the update extract (SCD Type 1), preserving surrogate keys."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    translations = tables["category_translation"]
    warehouse.load_products(tables["products"], translations)
    merge = warehouse.load_products(tables["product_updates"], translations)
    return merge.report(warehouse["dim_product"])


def dim_seller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the seller dimension with cleaned address, region and zip code centroid."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_sellers(
        tables["sellers"], materialize(compute_zip_centroids(tables["geolocation"]))
    )
    return warehouse["dim_seller"]


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load each customer's address history (SCD Type 2), derived from their orders."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    centroids = materialize(compute_zip_centroids(tables["geolocation"]))
    warehouse.load_customers(
        tables["order_customers"], tables["market_orders"], centroids, strict
    )
    return warehouse["dim_customer"]


def dim_customer_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: date = date(2018, 1, 1),
) -> DataFrame:
    """Load address history from orders approved before `cutover`, then merge in all orders."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    customers = tables["order_customers"]
    orders = tables["market_orders"]
    centroids = materialize(compute_zip_centroids(tables["geolocation"]))
    warehouse.load_customers(
        customers, orders.filter(to_date(APPROVED) < cutover), centroids
    )
    merge = warehouse.load_customers(customers, orders, centroids)
    report = merge.report(warehouse["dim_customer"]).replace(
        "updated", "revised", "action"
    )
    return report.drop("region", "latitude", "longitude")


def fact_order_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the dimensions and the item fact, and return the fact with business keys."""
    return _read_items_with_business_keys(
        load_warehouse(spark, data_dir, out_dir)
    ).drop("purchase_year")


def fact_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full load, then two increments that reload only the affected purchase years."""
    tables = Extracts(spark, data_dir)
    staging = Layer(spark)
    reload_staging(staging, tables)
    warehouse = load_warehouse(spark, staging.root, out_dir)
    for run_id, names in enumerate(_INCREMENTS, start=1):
        load_increment(
            staging, warehouse, {name: tables[name] for name in names}, run_id
        )
    reload_counts = warehouse[FACT_RELOADS.name].groupBy("purchase_year").count()
    fact = _read_items_with_business_keys(warehouse).join(
        reload_counts, "purchase_year", "left"
    )
    return fact.selectExpr(
        "* EXCEPT (purchase_year, count)", "int(zeroifnull(count)) year_reloads"
    )


def fact_order_fulfillment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the accumulating snapshot of order milestones and the days between them."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_fulfillment(Extracts(spark, data_dir)["market_orders"])
    return with_status_name(
        warehouse["fact_order_fulfillment"], warehouse["dim_order_status"]
    )


def fulfillment_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fulfillment snapshot, then upsert each order's latest state from the feed."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.load_fulfillment(tables["market_orders"])
    merge = warehouse.load_fulfillment(get_latest_order_states(tables["order_updates"]))
    report = merge.report(warehouse["fact_order_fulfillment"])
    report = report.replace("unchanged", "updated", "action")
    return with_status_name(report, warehouse["dim_order_status"])


def full_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full load twice and return row and key counts to show idempotency."""
    warehouse = load_warehouse(spark, data_dir, out_dir)
    first_run = load_reports.snapshot(warehouse)
    return load_reports.rerun_report(
        first_run, load_warehouse(spark, data_dir, warehouse.root)
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full load, reload with the update extracts, and report restated revenue."""
    warehouse = load_warehouse(spark, data_dir, out_dir)
    before = load_reports.snapshot(warehouse)

    tables = Extracts(spark, data_dir)
    staging = Layer(spark)
    updated_tables = {
        PRODUCTS.name: tables["product_updates"],
        ORDERS.name: apply_order_updates(
            tables["market_orders"], tables["order_updates"]
        ),
    }
    reload_staging(staging, updated_tables, (PRODUCTS, ORDERS))
    warehouse.load(tables.replacing(**staging))
    return load_reports.restatement(before, warehouse)


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales mart: every item with attributes from all six dimensions."""
    return create_mart_temp_view(
        open_or_build(spark, data_dir, unused=["geolocation"]), "sales_mart"
    )


def delivery_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery mart: delivered items with transit days, lateness and review score."""
    warehouse = open_or_build(spark, data_dir, unused=["geolocation", "order_payments"])
    return create_mart_temp_view(warehouse, "delivery_mart")


def live_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the marts once and query them in another session after a load, merge and reload."""
    tables = Extracts(spark, data_dir)
    warehouse = load_warehouse(spark, data_dir, out_dir)
    database, reader_session = (
        database or f"{warehouse.namespace}_mart",
        spark.newSession(),
    )
    publish_marts(warehouse, database)

    def summarize_marts(stage: int) -> DataFrame:
        marts = {mart: reader_session.table(f"{database}.{mart}") for mart in MARTS}
        summaries = {
            mart: load_reports.summarize_by_category(df) for mart, df in marts.items()
        }
        return union_with_label("mart", summaries).select(
            lit(stage).alias("stage"), "*"
        )

    report_layer = Layer(spark)
    report_layer.append("readings", summarize_marts(1))
    warehouse.load_products(tables["product_updates"], tables["category_translation"])
    report_layer.append("readings", summarize_marts(2))
    updated_tables = apply_increment(tables, tables)
    # Materialize the orders: most load steps read them, and each would otherwise reapply the feed.
    orders = Layer(spark).replace(ORDERS.name, updated_tables[ORDERS.name])
    warehouse.load(ChainMap({ORDERS.name: orders}, updated_tables))
    report_layer.append("readings", summarize_marts(3))
    return report_layer["readings"]


def _read_items_with_business_keys(warehouse: Warehouse) -> DataFrame:
    columns = [
        name
        for column in FACT_ORDER_ITEM.columns
        for name in _BUSINESS_KEYS.get(column, [column])
    ]
    view = StarView(columns)
    tables = {name: pack_ids(warehouse[name]) for name in view.tables}
    tables[DIM_SELLER.name] = broadcast_if_small(tables[DIM_SELLER.name])
    return unpack_ids(view.read(tables)).withColumnRenamed(
        "customer_zip", "zip_code_prefix"
    )
