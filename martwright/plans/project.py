"""End-to-end pipeline from CSV files to source tables, staging, star schema, checks and marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from martwright.functions.columns import total
from martwright.functions.geo import register_state_region
from martwright.operators.constraints import require_no_violations
from martwright.plans import dimensions
from martwright.plans.ingest import load_delivery, load_files, summarize_load
from martwright.plans.marts import (
    MART_DATABASE,
    MARTS,
    publish_marts,
    create_mart_temp_view,
)
from martwright.plans.staging import reload_staging, stage_database
from martwright.plans.warehouse import Warehouse
from martwright.quality.validation import validate_warehouse
from martwright.schema.source import (
    DATABASE_TABLES,
    FLAT_FILE_TABLES,
    GEOLOCATION,
    SELLERS,
    STAGED_TABLES,
)
from martwright.schema.star import DIM_SELLER, FACT_ORDER_ITEM, STAR_TABLES, UNKNOWN
from martwright.session import run_all
from martwright.sources.csv_files import DEFAULT_MANIFEST, Manifest
from martwright.sources.database import Database
from martwright.sources.layer import Layer
from martwright.sources.scratch import materialize, scratch_path
from martwright.streaming.keyed_table import read_current_tables

CHECK_RESULTS = "check_results"
MONTHLY_SUMMARY = "monthly_summary"


class Project:
    """The source, staging, warehouse and mart layers under one output root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or scratch_path(spark, "project")
        self.spark = spark
        self.source = Layer(spark, f"{root}/source")
        self.staging = Layer(spark, f"{root}/staging")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.marts = Layer(spark, f"{root}/marts")
        # Stage partial deliveries separately so the next full load still has all geolocation rows.
        self.seller_staging = Layer(spark, f"{root}/seller_staging")

    def create_layers(self, mart_database: str = MART_DATABASE) -> None:
        """Create the mart namespace and all declared tables, empty except for unknown members."""
        self.warehouse.create_namespace(mart_database)
        layer_specs = (
            (self.source, DATABASE_TABLES),
            (self.staging, STAGED_TABLES),
            (self.warehouse, STAR_TABLES),
        )
        reset_tasks = [
            partial(layer.reset, spec) for layer, specs in layer_specs for spec in specs
        ]
        run_all(self.spark, reset_tasks)

    def ingest(
        self,
        input_dir: str,
        manifest: Manifest = DEFAULT_MANIFEST,
        strict: bool = False,
    ) -> None:
        """Overwrite the source and staging layers from a CSV delivery.

        The six tables with constraints are loaded through the source layer; the three flat files
        are loaded directly into staging.
        """
        target_layers = dict.fromkeys(DATABASE_TABLES, self.source)
        target_layers |= dict.fromkeys(FLAT_FILE_TABLES, self.staging)
        load_delivery(self.spark, input_dir, target_layers, manifest, strict)
        reload_staging(self.staging, self.source, DATABASE_TABLES)

    def ingest_summary(self) -> DataFrame:
        """Summarize the load results for each table in the latest delivery."""
        source_summary = summarize_load(self.source, DATABASE_TABLES)
        return source_summary.union(summarize_load(self.staging, FLAT_FILE_TABLES))

    def extract(
        self,
        database: Database,
        input_dir: str,
        manifest: Manifest = DEFAULT_MANIFEST,
        strict: bool = False,
    ) -> None:
        """Overwrite staging from a delivery's three flat files and a live source database."""
        load_files(self.staging, input_dir, FLAT_FILE_TABLES, manifest, strict)
        stage_database(self.staging, database)

    def load_warehouse(self, strict: bool = False) -> None:
        """Load the dimensions and both fact tables from staging, and write validation results."""

        def run_validation() -> None:
            self.warehouse.replace(
                CHECK_RESULTS, validate_warehouse(self.warehouse, self.staging)
            )

        self.warehouse.load(self.staging, strict)
        load_fulfillment = partial(
            self.warehouse.load_fulfillment, self.staging["market_orders"]
        )
        run_all(self.spark, [load_fulfillment, run_validation])

    def publish_marts(self, database: str | None = None) -> DataFrame:
        """Publish both marts as views, then write and return their summary by month and region.

        Always registers temporary views. If `database` is given, also creates catalog views there.
        """
        if database:
            publish_marts(self.warehouse, database)
        sales, deliveries = (
            create_mart_temp_view(self.warehouse, mart_name) for mart_name in MARTS
        )
        return self.marts.replace(MONTHLY_SUMMARY, monthly_summary(sales, deliveries))

    def register_views(self) -> None:
        """Register staging, warehouse and mart temp views, and the `state_region` SQL function."""
        for layer in (self.staging, self.warehouse, self.marts):
            for name, df in read_current_tables(layer).items():
                df.createOrReplaceTempView(name)
        if FACT_ORDER_ITEM.name in self.warehouse:
            for mart_name in MARTS:
                create_mart_temp_view(self.warehouse, mart_name)
        register_state_region(self.spark)

    def unused_folders(self) -> list[str]:
        """List data directories across all layers that no current table version references."""
        layers = (
            self.source,
            self.staging,
            self.seller_staging,
            self.warehouse,
            self.marts,
        )
        return [
            path
            for layer in layers
            for name in layer
            for path in layer.unused_folders(name)
        ]

    def merge_seller_delivery(
        self, input_dir: str, manifest: Manifest = DEFAULT_MANIFEST
    ) -> DataFrame:
        """Stage seller and geolocation files, upsert the seller dimension and return a report.

        Every existing seller in the delivery is reported as 'updated', even if unchanged.
        """
        staging = self.seller_staging
        load_files(staging, input_dir, (SELLERS, GEOLOCATION), manifest)
        zip_centroids = materialize(
            dimensions.compute_zip_centroids(staging[GEOLOCATION.name])
        )
        merge_result = self.warehouse.load_sellers(staging[SELLERS.name], zip_centroids)
        report = merge_result.report(self.warehouse[DIM_SELLER.name])
        return report.replace("unchanged", "updated", "action")


def run_project(
    spark: SparkSession,
    input_dir: str,
    output_root: str | None = None,
    *,
    manifest: Manifest = DEFAULT_MANIFEST,
    strict: bool = False,
    keep_history: bool = False,
    mart_database: str | None = None,
) -> DataFrame:
    """Build all layers from a delivery of CSV files and return the marts' monthly summary.

    By default, the warehouse is reset after staging. With `keep_history`, the data is merged into
    the existing warehouse and its surrogate keys are preserved.
    """
    project = Project(spark, output_root)
    project.ingest(input_dir, manifest, strict)
    if not keep_history:
        if strict:
            # Fail early: the load would also reject these rows, but only after the warehouse reset.
            customers_and_orders = (
                project.staging["order_customers"],
                project.staging["market_orders"],
            )
            undated_versions = dimensions.build_address_versions(
                *customers_and_orders
            ).filter("start_date IS NULL")
            require_no_violations(
                undated_versions, "customer versions have no start date"
            )
        run_all(spark, (partial(project.warehouse.reset, spec) for spec in STAR_TABLES))
    project.load_warehouse(strict)
    return project.publish_marts(mart_database)


def monthly_summary(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate the marts' sales, review and delivery metrics by purchase month and region."""
    sales_metrics = sales.groupBy("year_month", "customer_region").agg(
        count("*").alias("items"),
        count_if("is_first_item").alias("orders"),
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
        count_distinct("product_category").alias("categories"),
        count_if(col("payment_type") == UNKNOWN).alias("unknown_payment_items"),
        avg(when(col("is_first_item"), col("review_score"))).alias("avg_review"),
    )
    delivery_metrics = deliveries.groupBy(
        col("year_month").alias("month"), col("customer_region").alias("region")
    ).agg(count("*").alias("delivered_items"), F.sum("is_late").alias("late_items"))
    join_condition = expr("year_month <=> month AND customer_region = region")
    summary = sales_metrics.join(delivery_metrics, join_condition, "left").drop(
        "month", "region"
    )
    return summary.fillna(0, ["delivered_items", "late_items"])
