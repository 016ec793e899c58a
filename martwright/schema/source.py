"""Schemas of the marketplace's nine source tables, with columns in file order."""

from dataclasses import replace

from pyspark.sql.types import VarcharType

from martwright.schema.layout import (
    DOUBLE,
    ID,
    INT,
    LONG,
    MONEY,
    NAME,
    STATE,
    TEXT,
    TIMESTAMP,
    ZIP,
    Field,
    ForeignKey,
    TableSpec,
)

CUSTOMERS = TableSpec(
    "order_customers",
    (
        Field("customer_id", ID, required=True),
        Field("customer_unique_id", ID, required=True),
        Field("customer_zip_code_prefix", ZIP, required=True),
        Field("customer_city", NAME, required=True),
        Field("customer_state", STATE, required=True),
    ),
    key=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (
        Field("seller_id", ID, required=True),
        Field("seller_zip_code_prefix", ZIP, required=True),
        Field("seller_city", NAME, required=True),
        Field("seller_state", STATE, required=True),
    ),
    key=("seller_id",),
)

TRANSLATIONS = TableSpec(
    "category_translation",
    (
        Field("product_category_name", NAME, required=True),
        Field("product_category_name_english", NAME, required=True),
    ),
    key=("product_category_name",),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", ID, required=True),
        Field("product_category_name", NAME),
        # The source system misspells these two names; the product dimension corrects them.
        Field("product_name_lenght", INT),
        Field("product_description_lenght", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
    key=("product_id",),
)

# Order milestone timestamp columns.
PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
MILESTONES = (PURCHASED, APPROVED, HANDED_OVER, DELIVERED, ESTIMATED)

ORDERS = TableSpec(
    "market_orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("order_status", VarcharType(20), required=True),
        *(Field(milestone, TIMESTAMP) for milestone in MILESTONES),
    ),
    key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS),),
)

ITEMS = TableSpec(
    "order_items",
    (
        Field("order_id", ID, required=True),
        Field("order_item_id", INT, required=True),
        Field("product_id", ID, required=True),
        Field("seller_id", ID, required=True),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
    key=("order_id", "order_item_id"),
    foreign_keys=(
        ForeignKey("order_id", ORDERS),
        ForeignKey("product_id", PRODUCTS),
        ForeignKey("seller_id", SELLERS),
    ),
)

PAYMENTS = TableSpec(
    "order_payments",
    (
        Field("order_id", ID),
        Field("payment_sequential", INT),
        Field("payment_type", VarcharType(30)),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
)

REVIEWS = TableSpec(
    "order_reviews",
    (
        Field("review_id", ID),
        Field("order_id", ID),
        Field("review_score", INT),
        Field("review_comment_title", VarcharType(200)),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", ZIP),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", NAME),
        Field("geolocation_state", STATE),
    ),
)

# Product listings inserted or updated since `products` was extracted.
PRODUCT_UPDATES = replace(PRODUCTS, name="product_updates")

# Order items saved, and payments and reviews received, since `order_items` was extracted.
ITEM_UPDATES = replace(ITEMS, name="item_updates", foreign_keys=())
PAYMENT_UPDATES = replace(PAYMENTS, name="payment_updates")
REVIEW_UPDATES = replace(REVIEWS, name="review_updates")

# The nightly order feed: each row is a full snapshot of an order as of `extracted_at`.
ORDER_UPDATES = replace(
    ORDERS,
    name="order_updates",
    fields=(*ORDERS.fields, Field("extracted_at", TIMESTAMP, required=True)),
    key=(),
)

# CSV input already split into records; record 1 of each file is the header.
CSV_RECORDS = TableSpec(
    "csv_records",
    (
        Field("record_id", LONG, required=True),
        Field("target_table", TEXT, required=True),
        Field("file_name", TEXT, required=True),
        Field("record_no", LONG, required=True),
        Field("record_text", TEXT, required=True),
    ),
    key=("record_id",),
)

DATABASE_TABLES = (CUSTOMERS, SELLERS, TRANSLATIONS, PRODUCTS, ORDERS, ITEMS)
FLAT_FILE_TABLES = (PAYMENTS, REVIEWS, GEOLOCATION)
STAGED_TABLES = DATABASE_TABLES + FLAT_FILE_TABLES

# Maps each incremental extract to the staging table it updates.
UPDATE_TARGETS = {
    PRODUCT_UPDATES: PRODUCTS,
    ORDER_UPDATES: ORDERS,
    ITEM_UPDATES: ITEMS,
    PAYMENT_UPDATES: PAYMENTS,
    REVIEW_UPDATES: REVIEWS,
}

LAYOUTS = {spec.name: spec for spec in (*STAGED_TABLES, *UPDATE_TARGETS, CSV_RECORDS)}
