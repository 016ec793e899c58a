"""Validate a loaded warehouse against its source tables and its own constraints."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from martwright.functions.columns import TOTAL_TYPE
from martwright.operators.constraints import (
    foreign_key_links,
    count_nulls,
    find_duplicate_keys,
    count_value_references,
)
from martwright.operators.sets import union_all, union_with_label
from martwright.schema.layout import TableSpec
from martwright.schema.source import DELIVERED, PURCHASED
from martwright.schema.star import (
    DIM_CUSTOMER,
    FACT_ORDER_ITEM,
    LOADED_TABLES,
    UNKNOWN,
    UNKNOWN_KEY,
)
from martwright.sources.extracts import Tables

# Metrics with the same definition on the order item fact table and on the source items.
TOTAL_METRICS = {
    "total_price": "zeroifnull(sum(price))",
    "total_freight": "zeroifnull(sum(freight_value))",
    "distinct_orders": "count(DISTINCT order_id)",
}
DELIVERY_METRICS = {
    "delivered_items": "count(delivery_days)",
    "avg_delivery_days": (
        "round(CAST(sum(delivery_days) AS decimal(20,0)) / nullif(count(delivery_days), 0), 2)"
    ),
}

_UNKNOWN_METRICS = {
    "unknown_payment_rows": f"count_if(payment_key = {UNKNOWN_KEY})",
    "no_purchase_date": f"count_if(purchase_date_key = {UNKNOWN_KEY})",
    "no_review_rows": "count_if(review_score IS NULL)",
}
_FACT_METRICS = {
    "fact_rows": "count(*)",
    "first_items": "count_if(is_first_item)",
    **TOTAL_METRICS,
    **DELIVERY_METRICS,
    **_UNKNOWN_METRICS,
}
_ITEM_METRICS = {
    "fact_rows": "count(*)",
    "first_items": TOTAL_METRICS["distinct_orders"],
    **TOTAL_METRICS,
}

# A customer version may have a dirty address, but the history needs its ID and validity columns.
_AUDITED_COLUMNS = {
    DIM_CUSTOMER: ["customer_key", "customer_unique_id", "start_date", "is_current"],
    FACT_ORDER_ITEM: [
        name for name in FACT_ORDER_ITEM.required if name != "purchase_year"
    ],
}


def validate_warehouse(warehouse: Tables, sources: Tables) -> DataFrame:
    """Run all checks and return their `actual` and `expected` values with a `passed` flag.

    Actual values are computed from the stored tables, with two scans of the fact table. Expected
    values are computed from the sources in plain SQL that shares no code with the load, so that a
    bug in the load cannot affect both sides and go undetected.
    """
    actual = [
        _compute_fact_metrics(warehouse, *_FACT_METRICS),
        *_count_dimension_rows(warehouse),
    ]
    expected = [
        compute_metrics(sources["order_items"], **_ITEM_METRICS),
        *_count_source_members(sources),
    ]
    checks = _compare_metrics(
        actual, [*expected, _compute_source_delivery_metrics(sources)]
    )
    return checks.union(grain_checks(warehouse))


def row_count_checks(warehouse: Tables, sources: Tables) -> DataFrame:
    """Reconcile each table's row count with its source, excluding unknown members."""
    actual = [
        _compute_fact_metrics(warehouse, "fact_rows"),
        *_count_dimension_rows(warehouse),
    ]
    source_item_count = compute_metrics(sources["order_items"], fact_rows="count(*)")
    return _compare_metrics(
        actual, [source_item_count, *_count_source_members(sources)]
    )


def total_checks(warehouse: Tables, sources: Tables) -> DataFrame:
    """Reconcile price, freight and order totals with the source; detect orders missing line 1."""
    actual = _compute_fact_metrics(warehouse, *TOTAL_METRICS, "first_items")
    return _compare_metrics(
        [actual], [compute_metrics(sources["order_items"], **_ITEM_METRICS)]
    )


def delivery_checks(warehouse: Tables, sources: Tables) -> DataFrame:
    """Reconcile the delivered item count and average delivery days with the source."""
    return _compare_metrics(
        [_compute_fact_metrics(warehouse, *DELIVERY_METRICS)],
        [_compute_source_delivery_metrics(sources)],
    )


def unknown_checks(warehouse: Tables) -> DataFrame:
    """Check that every item has a payment type, a purchase date and a review."""
    return _expect_zero([_compute_fact_metrics(warehouse, *_UNKNOWN_METRICS)])


def grain_checks(warehouse: Tables) -> DataFrame:
    """Check that item keys are unique and every customer has exactly one current version."""
    duplicate_keys = find_duplicate_keys(
        warehouse["fact_order_item"], FACT_ORDER_ITEM.key
    )
    version_violations = find_current_version_violations(warehouse["dim_customer"])
    return _expect_zero(
        [
            compute_metrics(duplicate_keys, repeated_grain_keys="count(*)"),
            compute_metrics(version_violations, people_without_one_current="count(*)"),
        ]
    )


def find_current_version_violations(customers: DataFrame) -> DataFrame:
    """Return the customers in the dimension that do not have exactly one current version."""
    return (
        customers.groupBy("customer_unique_id")
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_versions"),
        )
        .filter("current_versions != 1")
    )


def foreign_key_report(tables: Tables, spec: TableSpec) -> DataFrame:
    """Count distinct values, unknown-member rows and orphan rows per foreign key of a table."""
    foreign_keys = foreign_key_links(spec)
    reference_counts = count_value_references(tables, foreign_keys)
    foreign_key_names = reference_counts.sparkSession.tvf.explode(
        lit(list(foreign_keys))
    ).toDF("link")
    unknown_rows_sql = f"IF(string(value) = '{UNKNOWN_KEY}', row_count, 0)"
    return (
        reference_counts.unionByName(foreign_key_names, allowMissingColumns=True)
        .groupBy(col("link").alias("key_column"))
        .agg(
            count("value").alias("distinct_keys"),
            F.sum(expr(unknown_rows_sql)).alias("unknown_rows"),
            F.sum(expr("IF(is_orphan, row_count, 0)")).alias("orphan_rows"),
        )
    )


def required_column_report(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the `null_count` of every required column; all should be 0."""
    null_counts = {
        spec.name: count_nulls(tables[spec.name], spec.required) for spec in specs
    }
    return union_with_label("table_name", null_counts)


def unique_key_report(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each table's row count and its number of duplicate keys, which should be 0."""

    def count_rows_and_duplicates(spec: TableSpec) -> DataFrame:
        key_counts = tables[spec.name].groupBy(*spec.key).count()
        return key_counts.selectExpr(
            "zeroifnull(sum(count)) AS row_count",
            "count_if(count > 1) AS repeated_keys",
        )

    return union_with_label(
        "table_name", {spec.name: count_rows_and_duplicates(spec) for spec in specs}
    )


def constraint_audit(warehouse: Tables) -> DataFrame:
    """Return the row count and `violations` per constraint on the dimensions and the item fact.

    `violations` counts rows with a null for 'not_null', and duplicated key values for 'unique'.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        df = warehouse[spec.name]
        required_columns = _AUDITED_COLUMNS.get(spec, spec.required)
        null_counts_sql = ", ".join(
            f"('{name}', count(*), count_if({name} IS NULL))"
            for name in required_columns
        )
        results = [df.selectExpr("'not_null'", f"inline(array({null_counts_sql}))")]
        for key in [[spec.surrogate]] + [spec.key] * (spec != DIM_CUSTOMER):
            is_duplicate = " AND ".join(
                ["count > 1", *(f"{name} IS NOT NULL" for name in key)]
            )
            count_exprs = ("zeroifnull(sum(count))", f"count_if({is_duplicate})")
            label_exprs = ("'unique'", f"'{','.join(key)}'")
            results.append(
                df.groupBy(*key).count().selectExpr(*label_exprs, *count_exprs)
            )
        return union_all(
            result.toDF("rule", "column_name", "row_count", "violations")
            for result in results
        )

    return union_with_label(
        "table_name", {spec.name: audit_table(spec) for spec in LOADED_TABLES}
    )


def _compute_fact_metrics(warehouse: Tables, *metric_names: str) -> DataFrame:
    return compute_metrics(
        warehouse["fact_order_item"],
        **{name: _FACT_METRICS[name] for name in metric_names},
    )


def _count_dimension_rows(warehouse: Tables) -> list[DataFrame]:
    return [
        compute_metrics(warehouse["dim_product"], product_rows="count(*)"),
        compute_metrics(warehouse["dim_seller"], seller_rows="count(*)"),
        compute_metrics(warehouse["dim_customer"], customer_versions="count(*)"),
        compute_metrics(
            warehouse["dim_payment"],
            payment_types=_count_known_members_sql("payment_key"),
        ),
        compute_metrics(
            warehouse["dim_order_status"],
            order_statuses=_count_known_members_sql("status_key"),
        ),
    ]


def _count_source_members(sources: Tables) -> list[DataFrame]:
    customer_orders = sources["order_customers"].join(
        sources["market_orders"], "customer_id"
    )
    version_count_sql = """count(DISTINCT customer_unique_id, customer_zip_code_prefix,
                        lower(trim(customer_city)), upper(customer_state))"""
    return [
        compute_metrics(sources["products"], product_rows="count(*)"),
        compute_metrics(sources["sellers"], seller_rows="count(*)"),
        compute_metrics(customer_orders, customer_versions=version_count_sql),
        compute_metrics(
            sources["order_payments"],
            payment_types=_count_known_values_sql("payment_type"),
        ),
        compute_metrics(
            sources["market_orders"],
            order_statuses=_count_known_values_sql("order_status"),
        ),
    ]


def _compute_source_delivery_metrics(sources: Tables) -> DataFrame:
    items = sources["order_items"].join(sources["market_orders"], "order_id")
    delivery_days = items.selectExpr(
        f"datediff({DELIVERED}, {PURCHASED}) AS delivery_days"
    )
    return compute_metrics(delivery_days, **DELIVERY_METRICS)


def _count_known_members_sql(surrogate_key: str) -> str:
    return f"count_if({surrogate_key} != {UNKNOWN_KEY})"


def _count_known_values_sql(column: str) -> str:
    return f"count(DISTINCT nullif(lower(trim({column})), '{UNKNOWN}'))"


def compute_metrics(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return one (`check_name`, `figure`) row per SQL aggregate, in a single pass over `rows`."""
    map_entries = ", ".join(
        f"'{name}', CAST({sql} AS {TOTAL_TYPE})" for name, sql in aggregates.items()
    )
    return rows.selectExpr(f"explode(map({map_entries})) AS (check_name, figure)")


def _compare_metrics(
    actual: Iterable[DataFrame], expected: Iterable[DataFrame]
) -> DataFrame:
    expected_metrics = union_all(expected).withColumnRenamed("figure", "expected")
    metrics = union_all(actual).join(expected_metrics, "check_name", "left")
    expected_unknown_count = when(
        col("check_name").isin(*_UNKNOWN_METRICS), lit(0).cast(TOTAL_TYPE)
    )
    return _evaluate_checks(
        metrics.withColumn("expected", coalesce(expected_unknown_count, "expected"))
    )


def _expect_zero(actual: Iterable[DataFrame]) -> DataFrame:
    return _evaluate_checks(
        union_all(actual).withColumn("expected", lit(0).cast(TOTAL_TYPE))
    )


def _evaluate_checks(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "check_name", "figure AS actual", "expected", "figure <=> expected AS passed"
    )
