"""Incrementally update staging and the warehouse from update extracts.

An *increment* maps table names to DataFrames for a subset of `UPDATE_TARGETS`. Products, orders
and items are upserted by key; payments and reviews are append-only.
"""

import logging
from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.errors import LoadError, MissingTableError
from martwright.functions.columns import literal
from martwright.operators.buckets import semi_join_by_key, anti_join_by_key
from martwright.operators.sets import union_all
from martwright.plans.dimensions import CUSTOMER_UNIQUE_ID, compute_zip_centroids
from martwright.plans.facts import purchase_year
from martwright.plans.orders import get_latest_order_states
from martwright.plans.staging import conform
from martwright.plans.warehouse import Warehouse
from martwright.schema.layout import TableSpec
from martwright.schema.source import (
    CUSTOMERS,
    ITEMS,
    UPDATE_TARGETS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STAGED_TABLES,
)
from martwright.schema.star import FACT_ORDER_ITEM, FACT_RELOADS
from martwright.session import run_all
from martwright.sources.extracts import Tables
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize, scratch_step

log = logging.getLogger(__name__)

# An increment's incoming rows, keyed by target staging table.
Changes = dict[TableSpec, DataFrame]


def load_increment(
    staging: Layer, warehouse: Warehouse, increment: Tables, run_id: int
) -> None:
    """Apply an increment to a loaded warehouse and its staging layer as run `run_id`.

    The item fact matches the result of a full reload, but only the affected purchase year
    partitions are rewritten, and `fact_reloads` records them. Run IDs must increase: a repeat of
    the last run is skipped, and an earlier run is rejected. Staging is published last, so a failed
    run can safely be retried.
    """
    batch = Batch("increments", run_id)
    changes = _conform_changes(increment)
    if FACT_ORDER_ITEM.name not in warehouse:
        raise MissingTableError(f"{warehouse.root} needs a full load first")
    before = {spec.name: staging[spec.name] for spec in STAGED_TABLES}
    if run_id < (
        last_run_id := max(staging.version(name).batch or 0 for name in before)
    ):
        raise LoadError(f"run {run_id} cannot follow run {last_run_id}")
    if all(staging.version(spec.name).holds(batch) for spec in changes):
        log.warning("run %d has been applied before and is skipped", run_id)
        return
    after = dict(apply_increment(before, increment))
    to_write = {
        spec.name: after[spec.name] if spec.key else df for spec, df in changes.items()
    }
    drafts = run_all(
        staging.spark, (partial(staging.draft, *table) for table in to_write.items())
    )
    after |= {
        spec.name: draft.read()
        for spec, draft in zip(changes, drafts, strict=True)
        if spec.key
    }

    with scratch_step(staging.spark):
        _merge_members(warehouse, before, after, changes)
        years = get_affected_years(before, after, changes)
        warehouse.load_items(after, years)
    reloads = staging.spark.tvf.explode(literal(years, "array<int>")).select(
        lit(run_id), "col"
    )
    warehouse.append(FACT_RELOADS.name, reloads.toDF(*FACT_RELOADS.columns), batch)
    for spec, draft in zip(changes, drafts, strict=True):
        draft.publish(append=not spec.key, batch=batch)


def apply_increment(staging: Tables, increment: Tables) -> Tables:
    """Return the staging tables with an increment applied."""
    updated = {}
    for spec, incoming in _conform_changes(increment).items():
        existing = staging[spec.name]
        if spec.key:
            existing = anti_join_by_key(existing, incoming, spec.key)
        updated[spec.name] = existing.select(spec.columns).union(incoming)
    return ChainMap(updated, staging)


def get_affected_years(before: Tables, after: Tables, changes: Changes) -> list[int]:
    """Return the old and new purchase years of orders in `changes` or containing a new product."""
    affected = [df for spec, df in changes.items() if spec != PRODUCTS]
    if PRODUCTS in changes:
        existing_products = semi_join_by_key(
            before[PRODUCTS.name], changes[PRODUCTS], PRODUCTS.key
        )
        new_products = changes[PRODUCTS].join(
            existing_products, "product_id", "left_anti"
        )
        affected.append(semi_join_by_key(after[ITEMS.name], new_products, PRODUCTS.key))
    states = union_all(
        tables[ORDERS.name].select(ORDERS.columns) for tables in (before, after)
    )
    orders = semi_join_by_key(
        states, union_all(df.select("order_id") for df in affected), ORDERS.key
    )
    return sorted(
        year for (year,) in orders.select(purchase_year()).distinct().collect()
    )


def _conform_changes(increment: Tables) -> Changes:
    extracts = [extract for extract in UPDATE_TARGETS if extract.name in increment]
    changes = {UPDATE_TARGETS[extract]: increment[extract.name] for extract in extracts}
    if not changes:
        names = ", ".join(spec.name for spec in UPDATE_TARGETS)
        raise MissingTableError(f"an increment needs at least one of {names}")
    if ORDERS in changes:
        changes[ORDERS] = get_latest_order_states(changes[ORDERS])
    return {spec: conform(df, spec) for spec, df in changes.items()}


def _merge_members(
    warehouse: Warehouse, before: Tables, after: Tables, changes: Changes
) -> None:
    """Merge only the dimension members that the changes can affect."""

    def merge_customers() -> None:
        customers = after[CUSTOMERS.name]
        orders = changes[ORDERS]
        old_orders = semi_join_by_key(before[ORDERS.name], orders, ORDERS.key).select(
            ORDERS.columns
        )
        affected_customers = semi_join_by_key(
            customers, orders.union(old_orders), CUSTOMERS.key
        )
        customer_records = semi_join_by_key(
            customers, affected_customers, [CUSTOMER_UNIQUE_ID]
        )
        order_history = semi_join_by_key(
            after[ORDERS.name], customer_records, CUSTOMERS.key
        )
        warehouse.load_customers(
            customer_records,
            order_history,
            materialize(compute_zip_centroids(after["geolocation"])),
        )

    loads = []
    if PRODUCTS in changes:
        translations = after["category_translation"]
        loads.append(partial(warehouse.load_products, changes[PRODUCTS], translations))
    if PAYMENTS in changes:
        loads.append(partial(warehouse.load_payment_types, changes[PAYMENTS]))
    if ORDERS in changes:
        loads.append(partial(warehouse.load_calendar, changes[ORDERS]))
        loads += [partial(warehouse.load_statuses, changes[ORDERS]), merge_customers]
    run_all(warehouse.spark, loads)
