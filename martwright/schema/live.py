"""Tables maintained by streaming queries. A micro-batch replaces all rows for its affected keys."""

from dataclasses import replace

from pyspark.sql.types import DecimalType

from martwright.schema.layout import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Field,
    TableSpec,
)
from martwright.schema.source import GEOLOCATION

STATUS_EXTRACTS = TableSpec(
    "status_extracts",
    (
        Field("order_id", TEXT),
        Field("extracted_at", TIMESTAMP),
        Field("order_status", TEXT),
    ),
    key=("order_id",),
)

STATUS_HISTORY = TableSpec(
    "status_history",
    (
        Field("order_id", TEXT),
        Field("valid_from", TIMESTAMP),
        Field("order_status", TEXT),
        Field("valid_to", TIMESTAMP),
        Field("extracts", LONG),
    ),
    key=("order_id",),
)

ADDRESS_HISTORY = TableSpec(
    "address_history",
    (
        Field("customer_unique_id", TEXT),
        Field("zip_code_prefix", TEXT),
        Field("city", TEXT),
        Field("state", TEXT),
        Field("orders", LONG),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("is_current", BOOLEAN),
    ),
    key=("customer_unique_id",),
)

DAILY_REVENUE = TableSpec(
    "daily_revenue",
    (
        Field("purchase_date", DATE),
        Field("customer_region", TEXT),
        Field("items", LONG),
        Field("orders", LONG),
        Field("revenue", DecimalType(20, 2)),
        Field("freight", DecimalType(20, 2)),
    ),
    key=("purchase_date", "customer_region"),
)

LATEST_REVIEWS = TableSpec(
    "latest_reviews",
    (
        Field("order_id", TEXT),
        Field("review_id", TEXT),
        Field("review_score", INT),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
        Field("reviews_seen", LONG),
    ),
    key=("order_id",),
)

LATE_REVIEW_ALERTS = TableSpec(
    "late_review_alerts",
    (
        Field("order_id", TEXT),
        Field("review_id", TEXT),
        Field("review_score", INT),
        Field("review_answer_timestamp", TIMESTAMP),
        Field("delivered_at", TIMESTAMP),
        Field("delay_days", INT),
    ),
    key=("order_id", "review_id", "review_score", "review_answer_timestamp"),
)

ZIP_CENTROIDS = TableSpec(
    "zip_centroids",
    (
        Field("zip_code_prefix", TEXT),
        Field("points", LONG),
        Field("distinct_points", LONG),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
        Field("latitude_sum", DOUBLE),
        Field("latitude_count", LONG),
        Field("longitude_sum", DOUBLE),
        Field("longitude_count", LONG),
    ),
    key=("zip_code_prefix",),
)

SEEN_POINTS = replace(GEOLOCATION, name="seen_points", key=tuple(GEOLOCATION.columns))

LOAD_LOG = TableSpec(
    "load_log",
    (
        Field("file_name", TEXT),
        Field("target_table", TEXT),
        Field("records_read", LONG),
        Field("staged", LONG),
        Field("rejected", LONG),
    ),
)

# Tables stored as changelogs, where a later batch supersedes earlier rows with the same key.
KEYED_TABLES = (STATUS_HISTORY, ADDRESS_HISTORY, LATEST_REVIEWS, ZIP_CENTROIDS)
