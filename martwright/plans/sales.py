"""Denormalized orders and sold items with mart column names, used as input to all reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, to_date

from martwright.functions.dates import calendar_attributes
from martwright.functions.geo import state_region
from martwright.functions.orders import delivery_measures, item_measures, late_flag
from martwright.functions.products import english_category, weight_class
from martwright.functions.text import clean_text
from martwright.operators.joins import skew_safe_join
from martwright.plans import dimensions
from martwright.plans.marts import StarView
from martwright.plans.orders import payments_per_order, reviews_per_order
from martwright.schema.source import DELIVERED, ESTIMATED, PURCHASED
from martwright.schema.star import FACT_ORDER_ITEM, UNKNOWN
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

COORDINATE_COLUMNS = (
    "seller_latitude",
    "seller_longitude",
    "customer_latitude",
    "customer_longitude",
)


def sold_items(tables: Tables, *columns: str) -> DataFrame:
    """Return the given columns for items with a matching order, customer, product and seller.

    Given a loaded warehouse, this reads the star schema, which is much cheaper. Given staging
    tables, it derives the same rows, so reports can run without a warehouse load.
    """
    if FACT_ORDER_ITEM.name in tables:
        return StarView(columns).read(tables)
    return join_staged_items(tables, *columns)


def join_staged_items(tables: Tables, *columns: str) -> DataFrame:
    """Build sold item rows by joining staging tables on their business keys.

    Payments, reviews, translations and coordinates are read only if a requested column needs them.
    """
    requested_columns = set(columns)
    customers = dimensions.clean_customer_addresses(tables["order_customers"])
    sellers = dimensions.clean_seller_addresses(tables["sellers"])
    if requested_columns.intersection(COORDINATE_COLUMNS):
        zip_centroids = materialize(
            dimensions.compute_zip_centroids(tables["geolocation"])
        )
        customers = customers.join(zip_centroids, "zip_code_prefix", "left")
        sellers = sellers.join(zip_centroids, "zip_code_prefix", "left")
    items = (
        tables["order_items"]
        .withColumns(item_measures("order_item_id", "price", "freight_value"))
        .join(_prefix_address_columns(sellers, "seller"), "seller_id")
        .join(_enrich_products(tables, requested_columns), "product_id")
    )
    items_with_orders = skew_safe_join(
        items, _enrich_orders(tables, requested_columns), ["order_id"], "inner"
    )
    return items_with_orders.join(
        _prefix_address_columns(customers, "customer"), "customer_id"
    ).select(*columns)


def delivered_items(tables: Tables, *columns: str) -> DataFrame:
    """Return sold items whose order has a delivery timestamp, regardless of order status."""
    return (
        sold_items(tables, "is_delivered", *columns)
        .filter("is_delivered")
        .select(*columns)
    )


def get_dated_items(tables: Tables, *columns: str) -> DataFrame:
    """Return sold items with a non-null `purchase_date`."""
    return sold_items(tables, "purchase_date", *columns).filter(
        "purchase_date IS NOT NULL"
    )


def placed_orders(tables: Tables) -> DataFrame:
    """Inner join staged orders, with or without items, to the customer address each one used."""
    customers = _prefix_address_columns(
        dimensions.clean_customer_addresses(tables["order_customers"]), "customer"
    )
    return with_order_dates(tables["market_orders"]).join(customers, "customer_id")


def with_order_dates(orders: DataFrame) -> DataFrame:
    """Normalize the status of raw orders and add date columns and delivery measures."""
    return orders.withColumns(
        {
            "order_status": clean_text("order_status"),
            "purchase_date": to_date(PURCHASED),
            "delivered_date": to_date(DELIVERED),
            "estimated_date": to_date(ESTIMATED),
            "is_delivered": isnotnull(DELIVERED),
            **delivery_measures(PURCHASED, ESTIMATED, DELIVERED),
        }
    ).withColumn("is_late", late_flag("delivery_delay_days"))


def _enrich_orders(tables: Tables, requested_columns: set[str]) -> DataFrame:
    orders = with_order_dates(tables["market_orders"])
    if requested_columns & {"year", "quarter_name", "month_name", "year_month"}:
        orders = orders.withColumns(calendar_attributes("purchase_date"))
    if requested_columns & {"payment_type", "payment_installments"}:
        orders = orders.join(
            payments_per_order(tables["order_payments"]), "order_id", "left"
        )
        orders = orders.fillna({"payment_type": UNKNOWN})
    if "review_score" in requested_columns:
        orders = orders.join(
            reviews_per_order(tables["order_reviews"]), "order_id", "left"
        )
    return orders


def _enrich_products(tables: Tables, requested_columns: set[str]) -> DataFrame:
    products = tables["products"].withColumnRenamed("product_weight_g", "weight_g")
    if "weight_class" in requested_columns:
        products = products.withColumn("weight_class", weight_class("weight_g"))
    if "product_category" in requested_columns:
        products = dimensions.with_translation(products, tables["category_translation"])
        category = english_category("product_category_name", "translation")
        products = products.withColumn("product_category", category)
    return products


def _prefix_address_columns(addresses: DataFrame, prefix: str) -> DataFrame:
    """Add the region and prefix the address columns with `prefix` ("customer" or "seller")."""
    rename_map = {
        name: f"{prefix}_{name}" for name in ("city", "state", "latitude", "longitude")
    }
    with_region = addresses.withColumn(f"{prefix}_region", state_region("state"))
    return with_region.withColumnsRenamed(
        {"zip_code_prefix": f"{prefix}_zip", **rename_map}
    )
