"""Star schema storage and the load steps that maintain it."""

import hashlib
import logging
from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.buckets import has_small_groups, semi_join_by_key
from martwright.operators.constraints import require_no_violations
from martwright.operators.ids import pack_ids, unpack_ids
from martwright.operators.joins import broadcast_if_small
from martwright.operators.keys import max_surrogate_key
from martwright.operators.merge import (
    MergeResult,
    insert_if_new,
    merge,
    scd1_merge,
    scd2_merge,
)
from martwright.plans import dimensions, facts
from martwright.schema.layout import TableSpec
from martwright.schema.source import STAGED_TABLES
from martwright.schema.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDER_FULFILLMENT,
    FACT_ORDER_ITEM,
    STAR_TABLES,
    CUSTOMER_VERSION_KEYS,
)
from martwright.session import run_all
from martwright.sources.extracts import Extracts, Tables
from martwright.sources.layer import Layer, Version, partition_predicate
from martwright.sources.scratch import materialize, scratch_step

log = logging.getLogger(__name__)

_STAR_TABLES_BY_NAME = {spec.name: spec for spec in STAR_TABLES}


class Warehouse(Layer):
    """Storage layer for the star schema.

    Every load is idempotent and publishes its table atomically, so an interrupted run can simply
    be rerun. Dimension keys are never removed, so the published fact table stays valid while the
    dimensions load.
    """

    def load(self, staging: Tables, strict: bool = False) -> None:
        """Run a full load from a snapshot of staging: all dimensions, then the order item fact."""
        staging = {spec.name: staging[spec.name] for spec in STAGED_TABLES}
        self.create(FACT_ORDER_ITEM)
        self.create(FACT_ORDER_FULFILLMENT)
        self.load_dimensions(staging, strict)
        self.load_items(staging)

    def load_dimensions(self, staging: Tables, strict: bool = False) -> None:
        """Load the date dimension and the five other dimensions concurrently."""
        orders = staging["market_orders"]

        def load_sellers_and_customers() -> None:
            centroids = materialize(
                dimensions.compute_zip_centroids(staging["geolocation"])
            )
            seller_task = partial(self.load_sellers, staging["sellers"], centroids)
            customers = staging["order_customers"]
            customer_task = partial(
                self.load_customers, customers, orders, centroids, strict
            )
            run_all(self.spark, [seller_task, customer_task])

        tasks = [
            load_sellers_and_customers,
            lambda: self.load_calendar(orders),
            lambda: self.load_payment_types(staging["order_payments"]),
            lambda: self.load_statuses(orders),
            lambda: self.load_products(
                staging["products"], staging["category_translation"]
            ),
        ]
        with scratch_step(self.spark):
            run_all(self.spark, tasks)

    def reset(self, spec: TableSpec) -> None:
        """Truncate the table. Lookup dimensions are seeded with their unknown member."""
        if spec in (DIM_PAYMENT, DIM_ORDER_STATUS):
            self.replace(spec.name, dimensions.build_unknown_member(self.spark, spec))
        else:
            super().reset(spec)

    def load_calendar(self, orders: DataFrame) -> DataFrame:
        """Load a date dimension covering all dates in `orders`. Its range never shrinks."""
        year_range = dimensions.get_calendar_year_range(orders, self.stored(DIM_DATE))
        return self.replace(
            DIM_DATE.name, dimensions.build_date_dimension(self.spark, *year_range)
        )

    def load_payment_types(self, payments: DataFrame) -> MergeResult:
        """Insert new payment types."""
        members = dimensions.build_lookup_members(payments, "payment_type").dropna()
        return self._store(
            insert_if_new(self.stored(DIM_PAYMENT), members, DIM_PAYMENT)
        )

    def load_statuses(self, orders: DataFrame) -> MergeResult:
        """Insert new order statuses. An order without a status fails the load."""
        members = dimensions.build_lookup_members(orders, "order_status")
        return self._store(
            insert_if_new(self.stored(DIM_ORDER_STATUS), members, DIM_ORDER_STATUS)
        )

    def load_products(
        self, products: DataFrame, translations: DataFrame
    ) -> MergeResult:
        """Upsert products, overwriting existing attributes (SCD Type 1)."""
        members = dimensions.build_product_members(products, translations)
        return self._store(scd1_merge(self.stored(DIM_PRODUCT), members, DIM_PRODUCT))

    def load_sellers(
        self, sellers: DataFrame, centroids: DataFrame | None = None
    ) -> MergeResult:
        """Upsert sellers, overwriting existing addresses and coordinates (SCD Type 1)."""
        members = dimensions.with_geography(
            dimensions.clean_seller_addresses(sellers), centroids
        )
        return self._store(scd1_merge(self.stored(DIM_SELLER), members, DIM_SELLER))

    def load_customers(
        self,
        customers: DataFrame,
        orders: DataFrame,
        centroids: DataFrame | None = None,
        strict: bool = False,
    ) -> MergeResult:
        """Insert new address versions and update existing validity intervals (SCD Type 2).

        Validity is derived only from `orders`, so pass each customer's full history. Versions
        without a start date are reported in a separate table, or fail the load in strict mode.
        """
        groups_are_small = has_small_groups(customers, [dimensions.CUSTOMER_UNIQUE_ID])
        addresses = dimensions.build_address_versions(
            pack_ids(customers), pack_ids(orders), groups_are_small
        )
        versions = unpack_ids(dimensions.with_validity_intervals(addresses))
        if centroids is not None:
            centroids = broadcast_if_small(centroids)
        members = dimensions.with_geography(versions, centroids)
        result = scd2_merge(self.stored(DIM_CUSTOMER), members, DIM_CUSTOMER)
        if not result.nulls["start_date"]:
            self.reset(CUSTOMER_VERSION_KEYS)
            return self._store(result)

        undated_versions = result.sent.filter("start_date IS NULL").select(
            CUSTOMER_VERSION_KEYS.columns
        )
        message = f"{result.nulls['start_date']} customer versions have no start date"
        if strict:
            require_no_violations(undated_versions, message)
        log.warning("%s; see %s", message, CUSTOMER_VERSION_KEYS.name)
        write_report = partial(
            self.replace, CUSTOMER_VERSION_KEYS.name, undated_versions
        )
        run_all(self.spark, [partial(self._store, result), write_report])
        return result

    def load_items(self, staging: Tables, years: Collection[int] | None = None) -> None:
        """Overwrite the order item fact, or only its partitions for the given purchase `years`.

        Files in other partitions are left untouched. Nothing is written if the rows would violate
        the table's grain, a not-null constraint or a date foreign key.
        """
        spec, key_offset = FACT_ORDER_ITEM, 0
        if years is not None:
            orders = staging["market_orders"].filter(facts.purchase_year().isin(*years))
            staging = ChainMap({"market_orders": orders}, staging)
            retained_df = self.stored(spec).filter(~col("purchase_year").isin(*years))
            key_offset = max_surrogate_key(retained_df, spec.surrogate)
            if not retained_df.isEmpty():
                staging = facts.prune_to_staged_orders(staging)
        fact_df = facts.build_order_item_fact(staging, self, key_offset)
        facts.validate_order_items(fact_df, staging, self)
        replaced_partitions = [f"purchase_year={year}" for year in years or ()]
        draft = self.draft(spec.name, fact_df, spec.partition_by)
        draft.publish(append=years is not None, replacing=replaced_partitions)

    def load_fulfillment(self, orders: DataFrame) -> MergeResult:
        """Load new order statuses, then upsert order states into the fulfillment snapshot.

        Feed records include `extracted_at` and may be late, duplicated or out of order.
        """
        self.load_statuses(orders)
        spec = FACT_ORDER_FULFILLMENT
        source_df = facts.build_fulfillment_fact(orders, self[DIM_ORDER_STATUS.name])
        target_df = stored_df = self.stored(spec)
        if self.version(spec.name).folders:
            target_df = semi_join_by_key(stored_df, orders, spec.key)
        result = merge(target_df, source_df, spec, facts.SNAPSHOT_UPDATE_CONDITIONS)
        return self._store(replace(result, before=stored_df), target_df)

    def create_namespace(self, name: str) -> None:
        """Create a catalog database for views over this warehouse if it does not exist."""
        location = f"{self.root}/_catalog/{name}"
        self.spark.sql(f'CREATE DATABASE IF NOT EXISTS {name} LOCATION r"{location}"')

    def expose(self) -> str:
        """Register the star schema tables as persistent catalog views and return their namespace.

        Any later publish of one of these tables also updates its view to read the new files.
        """
        self.create_namespace(self.namespace)

        def register_view(spec: TableSpec) -> None:
            self.create(spec)
            self._point("CREATE OR REPLACE", spec.name)

        run_all(self.spark, (partial(register_view, spec) for spec in STAR_TABLES))
        return self.namespace

    @property
    def namespace(self) -> str:
        """The catalog namespace, unique to this warehouse's root directory."""
        return f"star_{hashlib.sha256(self._files.qualified(self.root).encode()).hexdigest()[:12]}"

    def add_version(self, table: str, version: Version) -> None:
        super().add_version(table, version)
        is_exposed = table in _STAR_TABLES_BY_NAME and self._files.exists(
            f"{self.root}/_catalog"
        )
        if is_exposed and self.spark.catalog.tableExists(f"{self.namespace}.{table}"):
            # An interrupted load can leave a dimension's view stale, with nothing for a rerun to
            # publish. Refresh those views first so the new fact never joins to a stale dimension.
            parents = {
                fk.parent.name for fk in _STAR_TABLES_BY_NAME[table].foreign_keys
            }
            run_all(
                self.spark,
                (partial(self._point, "ALTER", parent) for parent in parents),
            )
            self._point("ALTER", table)

    def _point(self, command: str, table: str) -> None:
        cast_exprs = [
            f"CAST({field.name} AS {field.stored_type.simpleString()}) AS {field.name}"
            for field in _STAR_TABLES_BY_NAME[table].fields
        ]
        query = f"SELECT {', '.join(cast_exprs)} FROM {self.table_sql(table)}"
        self.spark.sql(f"{command} VIEW {self.namespace}.{table} AS {query}")

    def _store(
        self, result: MergeResult, target_df: DataFrame | None = None
    ) -> MergeResult:
        """Persist a merge with the smallest write: none, append, partition or full overwrite.

        For a partitioned table, `target_df` holds the existing rows the merge compared against.
        """
        table = result.layout.name
        partition_by = result.layout.partition_by

        def write_rows(
            df: DataFrame, replaced_partitions: Collection[str] = ()
        ) -> None:
            df = df.hint("rebalance", *partition_by) if partition_by else df
            self.draft(table, df, partition_by).publish(
                append=True, replacing=replaced_partitions
            )

        if result.updates and partition_by:
            superseded_df = target_df.join(
                result.changes, list(result.layout.key), "left_semi"
            )
            partition_values = result.changes.select(*partition_by).union(
                superseded_df.select(*partition_by)
            )
            affected_partitions = [
                "/".join(f"{column}={row[column]}" for column in partition_by)
                for row in partition_values.distinct().collect()
            ]
            write_rows(
                result.after.filter(partition_predicate(affected_partitions)),
                affected_partitions,
            )
        elif result.updates:
            self.replace(table, result.after)
        elif result.inserts:
            write_rows(result.inserted)
        log.info(
            "%s: %d rows inserted, %d updated", table, result.inserts, result.updates
        )
        return result


def load_warehouse(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> Warehouse:
    """Run a full load from the tables in `staging_dir` into the warehouse in `warehouse_dir`."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.load(Extracts(spark, staging_dir), strict)
    return warehouse


def open_or_build(
    spark: SparkSession, path: str, unused: Sequence[str] = ()
) -> Warehouse:
    """Open the warehouse at `path`, or build a temporary one from the source tables there.

    A temporary build skips the `unused` sources, whose attributes the caller does not need.
    """
    warehouse = Warehouse(spark, path)
    if FACT_ORDER_ITEM.name not in warehouse:
        warehouse = Warehouse(spark)
        warehouse.load(Extracts(spark, path).without(*unused))
    return warehouse
