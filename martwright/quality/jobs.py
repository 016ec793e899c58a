"""Data quality jobs. Each reads the source tables in `data_dir` and returns its findings.

Warehouse checks run against an existing warehouse when given its directory, and otherwise against
a temporary one built from the sources.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from martwright.operators.sets import union_with_label
from martwright.plans.dimensions import STANDARD_YEARS, build_date_dimension
from martwright.plans.load_reports import snapshot
from martwright.plans.warehouse import Warehouse, open_or_build
from martwright.quality import audits, delivery, profiles, validation
from martwright.schema.layout import TableSpec
from martwright.schema.source import DATABASE_TABLES, PURCHASED
from martwright.schema.star import FACT_ORDER_ITEM, STAR_TABLES
from martwright.sources.csv_dialect import data_records
from martwright.sources.extracts import Extracts


def warehouse_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all checks of the warehouse against its sources."""
    warehouse = open_or_build(spark, warehouse_dir or data_dir)
    return validation.validate_warehouse(warehouse, Extracts(spark, data_dir))


def check_row_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check each warehouse table's row count against the count expected from its source."""
    warehouse = open_or_build(spark, warehouse_dir or data_dir)
    return validation.row_count_checks(warehouse, Extracts(spark, data_dir))


def check_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the item fact's price, freight and order totals against the source."""
    warehouse = open_or_build(spark, warehouse_dir or data_dir)
    return validation.total_checks(warehouse, Extracts(spark, data_dir))


def check_delivery_kpi(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the item fact's delivered item count and mean delivery days against the source."""
    warehouse = open_or_build(spark, warehouse_dir or data_dir)
    return validation.delivery_checks(warehouse, Extracts(spark, data_dir))


def check_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items without a payment type, a purchase date or a review."""
    return validation.unknown_checks(open_or_build(spark, data_dir))


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the item fact's eight foreign keys, using the standard calendar for date keys."""
    unused = ["geolocation", "order_reviews", "category_translation"]
    warehouse_snapshot = snapshot(open_or_build(spark, data_dir, unused))
    tables = {
        **warehouse_snapshot,
        "dim_date": build_date_dimension(spark, *STANDARD_YEARS),
    }
    return validation.foreign_key_report(tables, FACT_ORDER_ITEM)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the source or warehouse tables."""
    tables = Extracts(spark, data_dir)
    return validation.required_column_report(tables, _constrained(tables))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys in each source or warehouse table."""
    tables = Extracts(spark, data_dir)
    return validation.unique_key_report(tables, _constrained(tables))


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null violations and duplicate keys in the dimensions and item fact."""
    return validation.constraint_audit(open_or_build(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the source database."""
    tables = Extracts(spark, data_dir)
    reports = {
        spec.name: validation.foreign_key_report(tables, spec).drop("unknown_rows")
        for spec in DATABASE_TABLES
        if spec.foreign_keys
    }
    return union_with_label("table_name", reports)


def check_one_current(
    spark: SparkSession, data_dir: str, cutover: date = date(2018, 1, 1)
) -> DataFrame:
    """Find customers without exactly one current address after loading history in two batches."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    customers = tables["order_customers"]
    orders = tables["market_orders"]
    is_before_cutover = (to_date(PURCHASED) < cutover).eqNullSafe(True)
    warehouse.load_customers(customers, orders.filter(is_before_cutover))
    warehouse.load_customers(customers, orders.filter(~is_before_cutover))
    return validation.find_current_version_violations(warehouse["dim_customer"])


def strict_conform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List every record and field of a CSV delivery that would fail a strict load."""
    errors = delivery.find_conformance_errors(
        data_records(Extracts(spark, data_dir)["csv_records"]), strict
    )
    return errors.select("record_id", "column_name", "file_name", "record_no", "fault")


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary and foreign key violations in a CSV delivery."""
    return delivery.find_key_violations(
        data_records(Extracts(spark, data_dir)["csv_records"])
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that violate the grain of the item, payment and review tables."""
    return profiles.grain_breaks(Extracts(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and blank values in every column of the nine source tables."""
    return profiles.count_missing_values(Extracts(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate rows and keys in the geolocation, review, payment and customer tables."""
    return profiles.count_duplicates(Extracts(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched values, such as orders without items or untranslated categories."""
    return profiles.find_unmatched_values(Extracts(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among zip codes, sellers and products."""
    return profiles.find_heavy_hitters(Extracts(spark, data_dir))


def milestone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order milestones that are missing, out of sequence or inconsistent with the status."""
    return audits.find_milestone_violations(Extracts(spark, data_dir)["market_orders"])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose payments differ from the total price and freight of their items."""
    tables = Extracts(spark, data_dir)
    return audits.find_payment_mismatches(
        tables["order_items"], tables["order_payments"]
    )


def customer_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose address is not the version valid on their purchase date."""
    return audits.find_version_mismatches(Extracts(spark, data_dir))


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most frequent spelling for customer cities within a small edit distance of it."""
    tables = Extracts(spark, data_dir)
    return audits.find_city_misspellings(
        tables["order_customers"], tables["geolocation"]
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of orders per region and status for manual review."""
    return audits.sample_orders(Extracts(spark, data_dir))


def _constrained(tables: Extracts) -> tuple[TableSpec, ...]:
    return STAR_TABLES if FACT_ORDER_ITEM.name in tables else DATABASE_TABLES
