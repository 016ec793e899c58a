"""The star schema: six dimensions, an order item fact table and an accumulating order snapshot."""

from pyspark.sql.types import DecimalType

from martwright.schema.layout import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    TableSpec,
)

# The unknown dimension member, used for a missing date, payment type or status.
UNKNOWN_KEY = -1
UNKNOWN = "unknown"

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DATE),
        Field("year", INT),
        Field("quarter_no", INT),
        Field("quarter_name", TEXT),
        Field("month_no", INT),
        Field("month_name", TEXT),
        Field("year_month", TEXT),
        Field("day_of_month", INT),
        Field("day_name", TEXT),
        Field("week_of_year", INT),
        Field("is_weekend", BOOLEAN),
    ),
    key=("date_key",),
)

DIM_PAYMENT = TableSpec(
    "dim_payment",
    (
        Field("payment_type", TEXT, required=True),
        Field("payment_key", LONG, required=True),
    ),
    key=("payment_type",),
    surrogate="payment_key",
)

DIM_ORDER_STATUS = TableSpec(
    "dim_order_status",
    (
        Field("order_status", TEXT, required=True),
        Field("status_key", LONG, required=True),
    ),
    key=("order_status",),
    surrogate="status_key",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Field("product_id", TEXT, required=True),
        Field("product_key", LONG, required=True),
        Field("category_name_pt", TEXT),
        Field("category_name_en", TEXT),
        Field("name_length", INT),
        Field("description_length", INT),
        Field("photos_qty", INT),
        Field("weight_g", INT),
        Field("length_cm", INT),
        Field("height_cm", INT),
        Field("width_cm", INT),
        Field("volume_cm3", LONG),
        Field("weight_class", TEXT),
    ),
    key=("product_id",),
    surrogate="product_key",
)

DIM_SELLER = TableSpec(
    "dim_seller",
    (
        Field("seller_id", TEXT, required=True),
        Field("seller_key", LONG, required=True),
        Field("zip_code_prefix", TEXT),
        Field("city", TEXT),
        Field("state", TEXT),
        Field("region", TEXT),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
    ),
    key=("seller_id",),
    surrogate="seller_key",
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Field("customer_unique_id", TEXT, required=True),
        Field("zip_code_prefix", TEXT, required=True),
        Field("city", TEXT, required=True),
        Field("state", TEXT, required=True),
        Field("customer_key", LONG, required=True),
        Field("region", TEXT),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("is_current", BOOLEAN, required=True),
    ),
    key=("customer_unique_id", "zip_code_prefix", "city", "state"),
    surrogate="customer_key",
)

# Business keys of the customer versions that have no start date in the latest load.
CUSTOMER_VERSION_KEYS = TableSpec(
    "undated_versions", tuple(Field(name, TEXT) for name in DIM_CUSTOMER.key)
)

FACT_ORDER_ITEM = TableSpec(
    "fact_order_item",
    (
        Field("order_id", TEXT, required=True),
        Field("order_item_id", INT, required=True),
        Field("fact_key", LONG, required=True),
        Field("customer_key", LONG, required=True),
        Field("product_key", LONG, required=True),
        Field("seller_key", LONG, required=True),
        Field("payment_key", LONG, required=True),
        Field("status_key", LONG, required=True),
        Field("purchase_date_key", INT, required=True),
        Field("delivered_date_key", INT, required=True),
        Field("estimated_date_key", INT, required=True),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
        Field("item_total", DecimalType(11, 2)),
        Field("payment_installments", INT),
        Field("review_score", INT),
        Field("delivery_days", INT),
        Field("delivery_delay_days", INT),
        Field("item_count", INT, required=True),
        Field("is_first_item", BOOLEAN, required=True),
        # Derived from the purchase date key, so it is 0 for the unknown member.
        Field("purchase_year", INT, required=True),
    ),
    key=("order_id", "order_item_id"),
    surrogate="fact_key",
    foreign_keys=(
        ForeignKey("customer_key", DIM_CUSTOMER),
        ForeignKey("product_key", DIM_PRODUCT),
        ForeignKey("seller_key", DIM_SELLER),
        ForeignKey("payment_key", DIM_PAYMENT),
        ForeignKey("status_key", DIM_ORDER_STATUS),
        ForeignKey("purchase_date_key", DIM_DATE),
        ForeignKey("delivered_date_key", DIM_DATE),
        ForeignKey("estimated_date_key", DIM_DATE),
    ),
    partition_by=("purchase_year",),
)

# Timestamps of the feed extracts that supplied a row's checkout dates (oldest) and its progress
# (newest), null for a batch extract, followed by the partition columns.
SNAPSHOT_METADATA_FIELDS = (
    Field("oldest_extract", TIMESTAMP),
    Field("newest_extract", TIMESTAMP),
    Field("purchase_year", INT),
    Field("key_bucket", INT),
)

FACT_ORDER_FULFILLMENT = TableSpec(
    "fact_order_fulfillment",
    (
        Field("order_id", TEXT, required=True),
        Field("status_key", LONG),
        Field("purchase_date_key", INT),
        Field("approved_date_key", INT),
        Field("carrier_date_key", INT),
        Field("delivered_date_key", INT),
        Field("estimated_date_key", INT),
        Field("days_to_approve", INT),
        Field("days_to_carrier", INT),
        Field("days_carrier_to_customer", INT),
        Field("days_total", INT),
        *SNAPSHOT_METADATA_FIELDS,
    ),
    key=("order_id",),
    partition_by=("purchase_year", "key_bucket"),
)

# The `purchase_year` partitions of the item fact table overwritten by each incremental run.
FACT_RELOADS = TableSpec(
    "fact_reloads", (Field("run", INT), Field("purchase_year", INT))
)

# Tables populated from staging during a full load.
LOADED_TABLES = (
    DIM_PAYMENT,
    DIM_ORDER_STATUS,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_CUSTOMER,
    FACT_ORDER_ITEM,
)
STAR_TABLES = (DIM_DATE, *LOADED_TABLES, FACT_ORDER_FULFILLMENT)
