"""Build the two fact tables from staging and the loaded dimensions."""

from collections import ChainMap
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    year,
    zeroifnull,
)

from martwright.functions.dates import date_key, days_between
from martwright.functions.orders import delivery_measures, item_measures
from martwright.functions.text import clean_text, match_form
from martwright.operators.buckets import KEY_BUCKET, key_bucket, prefilter_by_key
from martwright.operators.constraints import (
    may_violate_grain,
    validate_grain,
    require_no_violations,
)
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import (
    broadcast_if_small,
    lookup_optional_key,
    lookup_required_key,
)
from martwright.plans.dimensions import clean_customer_addresses
from martwright.plans.orders import payments_per_order, reviews_per_order
from martwright.schema.layout import TIMESTAMP, TableSpec
from martwright.schema.source import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    ESTIMATED,
    HANDED_OVER,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED,
    REVIEWS,
)
from martwright.schema.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDER_FULFILLMENT,
    FACT_ORDER_ITEM,
    SNAPSHOT_METADATA_FIELDS,
    UNKNOWN_KEY,
)
from martwright.session import run_all
from martwright.sources.extracts import Tables

# The snapshot takes checkout columns from an order's oldest state and all other columns from its
# newest. States from batch extracts have no timestamp: they are treated as older than any state
# from the feed and newer than those from earlier batch extracts.
_CHECKOUT_COLUMNS = (
    "oldest_extract",
    "purchase_date_key",
    "estimated_date_key",
    "purchase_year",
)
_PROGRESS_COLUMNS = tuple(
    column
    for column in FACT_ORDER_FULFILLMENT.columns
    if column not in {"order_id", *_CHECKOUT_COLUMNS}
)
SNAPSHOT_UPDATE_CONDITIONS = {
    **dict.fromkeys(
        _CHECKOUT_COLUMNS, "array(oldest_extract) < array(_stored.oldest_extract)"
    ),
    **dict.fromkeys(
        _PROGRESS_COLUMNS, "array(newest_extract) >= array(_stored.newest_extract)"
    ),
}

_DATE_KEYS = {
    "purchase_date_key": PURCHASED,
    "delivered_date_key": DELIVERED,
    "estimated_date_key": ESTIMATED,
}


def purchase_year() -> Column:
    """Return the purchase year used to partition the facts, or 0 for undated orders."""
    return zeroifnull(year(PURCHASED))


def prune_to_staged_orders(staging: Tables) -> Tables:
    """Prefilter the staging tables to drop most rows that match no staged order."""
    join_keys = {
        CUSTOMERS: CUSTOMERS.key,
        **dict.fromkeys((ITEMS, PAYMENTS, REVIEWS), ORDERS.key),
    }
    pruned = {
        spec.name: prefilter_by_key(staging[spec.name], staging[ORDERS.name], key)
        for spec, key in join_keys.items()
    }
    return ChainMap(pruned, staging)


def build_order_item_fact(
    staging: Tables, dimensions: Tables, key_offset: Column | int = 0
) -> DataFrame:
    """Build one fact row per item whose order, customer, product and seller exist.

    The joins on `order_id` come last so that they share one shuffle per table. Payment amounts
    are excluded because they would be duplicated across an order's items.
    """
    orders, customers, items, payments, reviews = (
        pack_ids(staging[spec.name].select(spec.columns))
        for spec in (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)
    )
    packed_dims = {
        spec.name: pack_ids(dimensions[spec.name])
        for spec in (
            DIM_CUSTOMER,
            DIM_PRODUCT,
            DIM_SELLER,
            DIM_PAYMENT,
            DIM_ORDER_STATUS,
        )
    }
    orders = orders.withColumns(
        {
            "purchase_year": purchase_year(),
            **{key: date_key(timestamp) for key, timestamp in _DATE_KEYS.items()},
            **delivery_measures(PURCHASED, ESTIMATED, DELIVERED),
        }
    ).join(lookup_customer_keys(customers, packed_dims), "customer_id")
    order_items = with_item_keys(items, packed_dims).join(orders, "order_id")
    order_items = order_items.join(reviews_per_order(reviews), "order_id", "left")
    # No table references the fact, so its surrogate key only has to be unique.
    return (
        unpack_ids(with_lookup_keys(order_items, payments, packed_dims))
        .withColumns(item_measures("order_item_id", "price", "freight_value"))
        .withColumn("fact_key", monotonically_increasing_id() + key_offset + 1)
        .select(FACT_ORDER_ITEM.columns)
    )


def validate_order_items(rows: DataFrame, staging: Tables, dimensions: Tables) -> None:
    """Raise if `build_order_item_fact` output violates a grain, not-null or date key constraint.

    The joins supply the other keys and select one payment and one review, so only three staging
    tables can cause violations. A few of their columns are checked first. The joined rows are
    validated only if that precheck finds a problem, since the joins may drop the invalid row.
    """
    fact_spec = FACT_ORDER_ITEM

    def may_have_violations(spec: TableSpec, required: Sequence[str] = ()) -> bool:
        return may_violate_grain(staging[spec.name], spec.key, required)

    def validate_date_keys() -> None:
        days = dimensions[DIM_DATE.name].filter(col("date_key") != UNKNOWN_KEY)
        min_key, max_key = days.agg(F.min("date_key"), F.max("date_key")).first()

        def any_out_of_range(keys: Iterable[Column | str]) -> Column:
            known_keys = array_remove(array(*keys), UNKNOWN_KEY)
            return (array_min(known_keys) < (min_key or 0)) | (
                array_max(known_keys) > (max_key or 0)
            )

        if (
            not staging[ORDERS.name]
            .filter(any_out_of_range(map(date_key, _DATE_KEYS.values())))
            .isEmpty()
        ):
            violations = rows.select(*fact_spec.key, *_DATE_KEYS).filter(
                any_out_of_range(_DATE_KEYS)
            )
            require_no_violations(
                violations, f"{fact_spec.name} has dates that the calendar lacks"
            )

    checks = [partial(may_have_violations, spec) for spec in (ORDERS, CUSTOMERS)]
    checks += [partial(may_have_violations, ITEMS, ITEMS.required), validate_date_keys]
    if any(run_all(rows.sparkSession, checks)):
        validate_grain(rows, fact_spec.key, fact_spec.required)


def with_item_keys(items: DataFrame, dimensions: Tables) -> DataFrame:
    """Add seller and product surrogate keys, dropping items where either lookup has no match."""
    items = lookup_required_key(
        items, broadcast_if_small(dimensions[DIM_SELLER.name]), DIM_SELLER
    )
    return lookup_required_key(items, dimensions[DIM_PRODUCT.name], DIM_PRODUCT)


def with_lookup_keys(
    orders: DataFrame, payments: DataFrame, dimensions: Tables
) -> DataFrame:
    """Add each order's largest payment and its payment and status keys (unknown if unmatched)."""
    orders = orders.withColumn("order_status", clean_text("order_status"))
    orders = orders.join(payments_per_order(payments), "order_id", "left")
    for spec in (DIM_PAYMENT, DIM_ORDER_STATUS):
        orders = lookup_optional_key(orders, dimensions[spec.name], spec)
    return orders


def lookup_customer_keys(customers: DataFrame, dimensions: Tables) -> DataFrame:
    """Look up each record's surrogate key by customer and address, ignoring validity dates."""
    matched = lookup_required_key(
        clean_customer_addresses(customers), dimensions[DIM_CUSTOMER.name], DIM_CUSTOMER
    )
    return matched.select("customer_id", "customer_key")


def with_milestones(orders: DataFrame) -> DataFrame:
    """Add each milestone's date key and the days between milestones."""
    return orders.withColumns(
        {
            "purchase_date_key": date_key(PURCHASED),
            "approved_date_key": date_key(APPROVED),
            "carrier_date_key": date_key(HANDED_OVER),
            "delivered_date_key": date_key(DELIVERED),
            "estimated_date_key": date_key(ESTIMATED),
            "days_to_approve": days_between(PURCHASED, APPROVED),
            "days_to_carrier": days_between(PURCHASED, HANDED_OVER),
            "days_carrier_to_customer": days_between(HANDED_OVER, DELIVERED),
            "days_total": days_between(PURCHASED, DELIVERED),
        }
    )


def build_fulfillment_fact(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build one snapshot row per order from a batch extract or the feed (with `extracted_at`).

    The status lookup follows the source database's collation, so a status with a leading space
    has no match and gets a null key. Feed states are aggregated with min and max, so row order
    and duplicates do not affect the result.
    """
    from_feed = "extracted_at" in orders.columns
    extracted_at = col("extracted_at") if from_feed else lit(None).cast(TIMESTAMP)
    derived_columns = {
        "order_status": match_form("order_status"),
        "oldest_extract": extracted_at,
        "newest_extract": extracted_at,
        "purchase_year": purchase_year(),
        KEY_BUCKET: key_bucket(["order_id"]),
    }
    rows = (
        with_milestones(orders)
        .withColumns(derived_columns)
        .join(statuses, "order_status", "left")
    )
    if from_feed:
        oldest = struct(*_CHECKOUT_COLUMNS)
        newest = struct("extracted_at", *_PROGRESS_COLUMNS)
        rows = rows.groupBy("order_id").agg(
            F.min(oldest).alias("old"), F.max(newest).alias("new")
        )
        rows = rows.select("order_id", "old.*", "new.*")
    return rows.select(FACT_ORDER_FULFILLMENT.columns)


def with_status_name(snapshot: DataFrame, statuses: DataFrame) -> DataFrame:
    """Drop the snapshot's metadata columns and replace `status_key` with `order_status`."""
    df = snapshot.drop(*(field.name for field in SNAPSHOT_METADATA_FIELDS))
    columns = [
        "order_status" if column == "status_key" else column for column in df.columns
    ]
    return df.join(statuses, "status_key", "left").select(columns)
