"""Raw table profiling: missing values, duplicates, unmatched keys and skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from martwright.functions.columns import TASKS_PER_SHARD, ratio, task_shard
from martwright.functions.text import is_blank
from martwright.operators.constraints import find_duplicate_keys, count_value_references
from martwright.operators.joins import skew_safe_join
from martwright.operators.sets import union_all, union_with_label
from martwright.plans.dimensions import with_translation
from martwright.schema.layout import TEXT, Field, TableSpec
from martwright.schema.source import GEOLOCATION, STAGED_TABLES
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

_POINT_ZIP = ("geolocation", "geolocation_zip_code_prefix")
_ORDER_ID = ("market_orders", "order_id")

# Check name -> (table, *key columns to check for duplicates).
DUPLICATE_CHECKS = {
    "geolocation_row": ("geolocation", *GEOLOCATION.columns),
    "geolocation_zip": _POINT_ZIP,
    "review_id": ("order_reviews", "review_id"),
    "review_order": ("order_reviews", "order_id"),
    "payment_order": ("order_payments", "order_id"),
    "customer_person": ("order_customers", "customer_unique_id"),
}

# Check name -> the (table, column) to check and the (table, column) that should contain its values.
COVERAGE_CHECKS = {
    "order_without_items": (_ORDER_ID, ("order_items", "order_id")),
    "order_without_payment": (_ORDER_ID, ("order_payments", "order_id")),
    "order_without_review": (_ORDER_ID, ("order_reviews", "order_id")),
    "payment_without_order": (("order_payments", "order_id"), _ORDER_ID),
    "review_without_order": (("order_reviews", "order_id"), _ORDER_ID),
    "customer_without_order": (
        ("order_customers", "customer_id"),
        ("market_orders", "customer_id"),
    ),
    "customer_zip_without_point": (
        ("order_customers", "customer_zip_code_prefix"),
        _POINT_ZIP,
    ),
    "seller_zip_without_point": (("sellers", "seller_zip_code_prefix"), _POINT_ZIP),
}

# The column that, together with order_id, should uniquely identify a row.
SECONDARY_KEY_COLUMNS = {
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
}

# Join and grouping keys that are monitored for skew.
SKEW_PRONE_COLUMNS = (
    _POINT_ZIP,
    ("order_customers", "customer_zip_code_prefix"),
    ("order_items", "seller_id"),
    ("order_items", "product_id"),
)
_HEAVY_HITTER_THRESHOLD = 0.0075
_SKETCH_COUNTERS = 2000


def count_missing_values(
    tables: Tables, specs: Sequence[TableSpec] = STAGED_TABLES
) -> DataFrame:
    """Count null and blank values in every column, using one scan per table."""

    def build_counts_expr(field: Field) -> str:
        blank_condition = (
            f"trim({field.name}) = ''" if field.stored_type == TEXT else "false"
        )
        return (
            f"struct('{field.name}' AS column_name, count(*) AS row_count,"
            f" count_if({field.name} IS NULL) AS null_count, count_if({blank_condition}) AS blank_count)"
        )

    def profile_table(spec: TableSpec) -> DataFrame:
        count_exprs = ", ".join(map(build_counts_expr, spec.fields))
        return tables[spec.name].selectExpr(f"inline(array({count_exprs}))")

    profiles = union_with_label(
        "table_name", {spec.name: profile_table(spec) for spec in specs}
    )
    missing_share = ratio(col("null_count") + col("blank_count"), "row_count")
    return profiles.withColumn("missing_share", missing_share)


def count_duplicates(tables: Tables) -> DataFrame:
    """Compute duplicate key statistics for each check. Null is treated as a regular key value."""

    def profile_key(table: str, *key_cols: str) -> DataFrame:
        key_counts = tables[table].groupBy(*key_cols).agg(count("*").alias("size"))
        return key_counts.selectExpr(
            "zeroifnull(sum(size)) AS row_count",
            "count(*) AS distinct_keys",
            "zeroifnull(sum(size - 1)) AS surplus_rows",
            "count_if(size > 1) AS repeated_keys",
            "zeroifnull(max(size)) AS largest_group",
        )

    return union_with_label(
        "probe", {name: profile_key(*check) for name, check in DUPLICATE_CHECKS.items()}
    )


def find_unmatched_values(tables: Tables) -> DataFrame:
    """Return each value that has no match in a related table, with its row count."""
    orphans = count_value_references(tables, COVERAGE_CHECKS).filter("is_orphan")
    category_counts = (
        tables["products"]
        .filter(~is_blank("product_category_name"))
        .groupBy("product_category_name")
        .agg(count("*").alias("row_count"))
    )
    untranslated_df = (
        with_translation(category_counts, tables["category_translation"])
        .filter("translation IS NULL")
        .selectExpr(
            "'category_without_translation'", "product_category_name", "row_count"
        )
    )
    unmatched_df = orphans.select("link", "value", "row_count").union(untranslated_df)
    return unmatched_df.toDF("gap", "unmatched_value", "row_count")


def grain_breaks(tables: Tables) -> DataFrame:
    """Return duplicate keys. `distinct_rows` is 1 for exact duplicates and higher for conflicts.

    Keys are counted first, so full rows are compared only for duplicate keys.
    """

    def build_keyed_rows(table: str, secondary_key: str) -> DataFrame:
        key_expr = f"struct('{table}' AS table_name, order_id, string({secondary_key}) AS second_key)"
        return tables[table].selectExpr(f"{key_expr} AS key", f"struct(*) AS {table}")

    keyed_df = union_all(
        (build_keyed_rows(*grain) for grain in SECONDARY_KEY_COLUMNS.items()),
        ragged=True,
    )
    return (
        skew_safe_join(
            keyed_df,
            materialize(find_duplicate_keys(keyed_df, ["key"])),
            ["key"],
            "inner",
        )
        .distinct()
        .groupBy("key", "row_count")
        .agg(count("*").alias("distinct_rows"))
        .select("key.*", "row_count", "distinct_rows")
    )


def find_heavy_hitters(
    tables: Tables, tasks_per_shard: int = TASKS_PER_SHARD
) -> DataFrame:
    """Return every value with at least 1% of its column's non-null rows, and none below 0.5%.

    Frequent-items sketches are built in a single pass, so no keys are shuffled. With 2,000 counters
    the estimation error is under 0.2% of the rows, and the threshold is midway between the bounds.
    """
    values_by_column = {
        column: tables[table].select(col(column).alias("value")).dropna()
        for table, column in SKEW_PRONE_COLUMNS
    }
    top_k_expr = f"approx_top_k_estimate(sketch, {int(1 / _HEAVY_HITTER_THRESHOLD)})"
    return (
        union_with_label("column_name", values_by_column)
        .withColumn("shard", task_shard(tasks_per_shard))
        .groupBy("column_name", "shard")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_SKETCH_COUNTERS})").alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})").alias("sketch"),
        )
        .selectExpr("*", f"inline({top_k_expr}) AS (key_value, estimated_rows)")
        .filter(col("estimated_rows") >= _HEAVY_HITTER_THRESHOLD * col("total_rows"))
        .select("column_name", "key_value", "total_rows", "estimated_rows")
    )
