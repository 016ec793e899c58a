"""Standalone jobs for the individual steps of the warehouse load.

Use these to debug a mart metric by inspecting each step's output for the source tables in
`data_dir`. Only `create_layers` accepts an output directory. Most jobs run the same code as the
load; `left_join_top1`, `delivered_late_flag` and `order_item_join` apply its rules to rows joined
on business keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from martwright.functions import geo, products
from martwright.functions import orders as measures
from martwright.functions.text import clean_text
from martwright.operators import merge
from martwright.operators.sets import count_table_rows, union_with_label
from martwright.plans import dimensions, facts
from martwright.plans.orders import (
    get_latest_order_states,
    payments_per_order,
    reviews_per_order,
    apply_order_updates,
)
from martwright.plans.project import Project
from martwright.plans.sales import (
    with_order_dates,
    delivered_items,
    placed_orders,
    sold_items,
)
from martwright.plans.staging import reload_staging
from martwright.plans.warehouse import Warehouse
from martwright.schema.layout import LONG, TEXT, Field, TableSpec
from martwright.schema.source import STAGED_TABLES
from martwright.schema.star import DIM_ORDER_STATUS, DIM_PRODUCT, UNKNOWN_KEY
from martwright.sources.extracts import Extracts, Tables
from martwright.sources.layer import empty_table
from martwright.sources.scratch import materialize

_DATE_ROLES = ("purchase", "delivered", "estimated")

_PEOPLE = TableSpec(
    "people",
    (
        Field(dimensions.CUSTOMER_UNIQUE_ID, TEXT, required=True),
        Field("person_key", LONG),
    ),
    key=(dimensions.CUSTOMER_UNIQUE_ID,),
    surrogate="person_key",
)


def create_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create all layers, stage the source data and return the row count of each table."""
    project = Project(spark, out_dir)
    project.create_layers()
    reload_staging(project.staging, Extracts(spark, data_dir, as_found=True))
    layers = {
        "source": project.source,
        "staging": project.staging,
        "warehouse": project.warehouse,
    }
    return union_with_label(
        "layer", {name: count_table_rows(layer) for name, layer in layers.items()}
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the nine source tables."""
    tables = Extracts(spark, data_dir)
    return count_table_rows({spec.name: tables[spec.name] for spec in STAGED_TABLES})


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city, state, payment type and status with its normalized value and count."""
    tables = Extracts(spark, data_dir)
    rules = (
        ("order_customers", "customer_city", clean_text),
        ("order_customers", "customer_state", upper),
        ("order_payments", "payment_type", clean_text),
        ("market_orders", "order_status", clean_text),
    )
    value_counts = {
        column: tables[table]
        .groupBy(col(column).alias("raw"))
        .agg(count("*").alias("row_count"))
        .select("raw", normalize("raw").alias("cleaned"), "row_count")
        for table, column, normalize in rules
    }
    return union_with_label("column_name", value_counts)


def state_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region and record count for each raw customer state code."""
    grouped_by_state = Extracts(spark, data_dir)["order_customers"].groupBy(
        "customer_state"
    )
    state_counts = grouped_by_state.agg(count("*").alias("customer_records"))
    return state_counts.withColumn("region", geo.state_region("customer_state"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with corrected column names."""
    return Extracts(spark, data_dir)["products"].withColumnsRenamed(
        dimensions.PRODUCT_NUMERIC_COLUMNS
    )


def category_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved English name and product count for each category."""
    members = _product_members(Extracts(spark, data_dir), "products")
    grouped_by_category = members.groupBy("category_name_pt", "category_name_en")
    return grouped_by_category.agg(count("*").alias("products"))


def product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's length, height, width and volume."""
    size_columns = ("length_cm", "height_cm", "width_cm")
    volume = products.volume_cm3(*size_columns).alias("volume_cm3")
    return rename_columns(spark, data_dir).select("product_id", *size_columns, volume)


def weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weight and weight class."""
    label = products.weight_class("weight_g").alias("weight_class")
    return rename_columns(spark, data_dir).select("product_id", "weight_g", label)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date keys for each order's five milestones."""
    orders = facts.with_milestones(Extracts(spark, data_dir)["market_orders"])
    return orders.select(
        "order_id", *(name for name in orders.columns if name.endswith("_key"))
    )


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time and delay against the estimated date, in days."""
    orders = with_order_dates(Extracts(spark, data_dir)["market_orders"])
    return orders.select("order_id", "delivery_days", "delivery_delay_days")


def item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's total and whether it is the first item in its order."""
    measure_columns = measures.item_measures("order_item_id", "price", "freight_value")
    items = Extracts(spark, data_dir)["order_items"].withColumns(measure_columns)
    return items.select("order_id", "order_item_id", *measure_columns)


def delivered_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery delay and late flag for each delivered item."""
    columns = ("order_id", "order_item_id", "delivery_delay_days", "is_late")
    return delivered_items(Extracts(spark, data_dir), *columns)


def order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its order and customer."""
    columns = (
        "order_id",
        "order_item_id",
        dimensions.CUSTOMER_UNIQUE_ID,
        "order_status",
        "purchase_date",
    )
    tables = Extracts(spark, data_dir)
    return (
        tables["order_items"]
        .join(placed_orders(tables), "order_id")
        .select(*columns, "price")
    )


def largest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment count and total, with details of its largest payment."""
    return payments_per_order(Extracts(spark, data_dir)["order_payments"])


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order."""
    return reviews_per_order(Extracts(spark, data_dir)["order_reviews"])


def left_join_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each item to its order's largest payment and latest review."""
    columns = ("payment_type", "payment_installments", "review_score")
    return sold_items(Extracts(spark, data_dir), "order_id", "order_item_id", *columns)


def geo_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid (mean coordinates) of each zip code prefix."""
    return dimensions.compute_zip_centroids(Extracts(spark, data_dir)["geolocation"])


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each customer record with its region and, where available, its zip code centroid."""
    addresses = dimensions.clean_customer_addresses(
        Extracts(spark, data_dir)["order_customers"]
    )
    geocoded_addresses = dimensions.with_geography(
        addresses, materialize(geo_centroid(spark, data_dir))
    )
    return geocoded_addresses.select(
        "customer_id", "zip_code_prefix", "region", "latitude", "longitude"
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first order date for each unique customer and address."""
    tables = Extracts(spark, data_dir)
    return dimensions.build_address_versions(
        tables["order_customers"], tables["market_orders"]
    )


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each address version."""
    return dimensions.with_validity_intervals(first_seen(spark, data_dir))


def undated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address versions with a null start date, which cause a strict load to fail."""
    return first_seen(spark, data_dir).filter("start_date IS NULL").drop("start_date")


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized payment types in the staged payments."""
    payments = Extracts(spark, data_dir)["order_payments"]
    return dimensions.build_lookup_members(payments, "payment_type").dropna()


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that the nightly feed would insert into the status dimension."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    warehouse.load_statuses(tables["market_orders"])
    return warehouse.load_statuses(tables["order_updates"]).inserted


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to unique customers, as dimension loads do."""
    unique_customers = (
        Extracts(spark, data_dir)["order_customers"]
        .select(dimensions.CUSTOMER_UNIQUE_ID)
        .distinct()
    )
    return _first_load(unique_customers, _PEOPLE)


def required_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product and seller surrogate keys for each item."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    warehouse.load_products(tables["products"], tables["category_translation"])
    warehouse.load_sellers(tables["sellers"])
    items = facts.with_item_keys(tables["order_items"], warehouse)
    return items.select("order_id", "order_item_id", "product_key", "seller_key")


def version_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of the customer version matching each order's address."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    customers = tables["order_customers"]
    orders = tables["market_orders"]
    warehouse.load_customers(customers, orders)
    orders_with_keys = orders.join(
        facts.lookup_customer_keys(customers, warehouse), "customer_id"
    )
    return orders_with_keys.select("order_id", "customer_key")


def optional_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order's payment and status keys, defaulting to the unknown member."""
    return _keyed_orders(spark, data_dir).select(
        "order_id", "payment_key", "status_key"
    )


def unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reference the unknown member for each payment, status and date key."""
    key_columns = [
        "payment_key",
        "status_key",
        *(f"{role}_date_key" for role in _DATE_ROLES),
    ]
    orders = facts.with_milestones(_keyed_orders(spark, data_dir))
    counts = orders.selectExpr(
        *(f"count_if({key} = {UNKNOWN_KEY}) AS {key}" for key in key_columns)
    )
    return counts.unpivot([], key_columns, "key_column", "orders")


def date_role_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up purchase, delivered and estimated weekdays in the role-playing date dimension."""
    orders = Extracts(spark, data_dir)["market_orders"]
    weekdays = Warehouse(spark).load_calendar(orders).select("date_key", "day_name")
    enriched_orders = facts.with_milestones(orders)
    for role in _DATE_ROLES:
        enriched_orders = enriched_orders.join(
            weekdays.toDF(f"{role}_date_key", f"{role}_day"), f"{role}_date_key"
        )
    return enriched_orders.select("order_id", *(f"{role}_day" for role in _DATE_ROLES))


def insert_if_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after an insert-only merge of the product updates."""
    tables = Extracts(spark, data_dir)
    target = _first_load(_product_members(tables, "products"), DIM_PRODUCT)
    updates = _product_members(tables, "product_updates")
    return merge.insert_if_new(target, updates, DIM_PRODUCT).after


def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows an SCD Type 1 merge of the product updates would insert or overwrite."""
    tables = Extracts(spark, data_dir)
    target = _first_load(_product_members(tables, "products"), DIM_PRODUCT)
    updates = _product_members(tables, "product_updates")
    return merge.scd1_merge(target, updates, DIM_PRODUCT).changes


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD Type 2 address versions that the nightly feed would insert or expire."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    customers = tables["order_customers"]
    orders = tables["market_orders"]
    warehouse.load_customers(customers, orders)
    updated_orders = apply_order_updates(orders, tables["order_updates"])
    changes = warehouse.load_customers(customers, updated_orders).changes
    return changes.drop("region", "latitude", "longitude")


def milestone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the nightly feed's upserts to the accumulating snapshot, excluding no-op updates."""
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    warehouse.load_fulfillment(tables["market_orders"])
    changes = warehouse.load_fulfillment(
        get_latest_order_states(tables["order_updates"])
    ).changes
    return facts.with_status_name(changes, warehouse[DIM_ORDER_STATUS.name])


def _product_members(tables: Tables, table_name: str) -> DataFrame:
    return dimensions.build_product_members(
        tables[table_name], tables["category_translation"]
    )


def _first_load(members: DataFrame, spec: TableSpec) -> DataFrame:
    empty_target = empty_table(members.sparkSession, spec.schema)
    return merge.insert_if_new(empty_target, members, spec).inserted


def _keyed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Extracts(spark, data_dir)
    warehouse = Warehouse(spark)
    orders = tables["market_orders"]
    payments = tables["order_payments"]
    warehouse.load_payment_types(payments)
    warehouse.load_statuses(orders)
    return facts.with_lookup_keys(orders, payments, warehouse)
