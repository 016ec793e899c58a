"""Reports that compare the warehouse before and after a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from martwright.functions.columns import total
from martwright.operators.ids import pack_ids
from martwright.operators.sets import union_with_label
from martwright.plans.marts import StarView
from martwright.schema.layout import TableSpec
from martwright.schema.star import LOADED_TABLES, UNKNOWN_KEY
from martwright.sources.extracts import Tables


def snapshot(warehouse: Tables) -> Tables:
    """Return the currently published versions of the loaded tables, unaffected by later loads."""
    return {spec.name: warehouse[spec.name] for spec in LOADED_TABLES}


def rerun_report(first_run: Tables, second_run: Tables) -> DataFrame:
    """Report each table's row count per run, and final distinct key and unknown member counts."""

    def compute_metrics(spec: TableSpec) -> DataFrame:
        keys_by_run = {
            run: tables[spec.name].selectExpr(f"{spec.surrogate} AS key")
            for run, tables in (("first", first_run), ("second", second_run))
        }
        return union_with_label("run", keys_by_run).selectExpr(
            "count_if(run = 'first') AS row_count",
            "count_if(run = 'second') AS rows_after_rerun",
            "count(DISTINCT IF(run = 'second', key, NULL)) AS distinct_keys",
            f"count_if(run = 'second' AND key = {UNKNOWN_KEY}) AS unknown_members",
        )

    return union_with_label(
        "table_name", {spec.name: compute_metrics(spec) for spec in LOADED_TABLES}
    )


def restart_report(stopped: Tables, restarted: Tables) -> DataFrame:
    """Count each table's rows after a stop and a restart, and changed or lost surrogate keys."""

    def compute_metrics(spec: TableSpec) -> DataFrame:
        before = stopped[spec.name].selectExpr(*spec.key, f"{spec.surrogate} AS before")
        after = restarted[spec.name].selectExpr(*spec.key, f"{spec.surrogate} AS after")
        return before.join(after, list(spec.key), "full").selectExpr(
            "count(before) AS rows_after_stop",
            "count(after) AS rows_after_restart",
            "count_if(before IS NOT NULL AND before IS DISTINCT FROM after) AS keys_changed",
        )

    return union_with_label(
        "table_name", {spec.name: compute_metrics(spec) for spec in LOADED_TABLES}
    )


def restatement(before: Tables, after: Tables) -> DataFrame:
    """Compare item counts and revenue by category and status before and after a load."""
    view = StarView(("product_category", "order_status", "price"))
    measures = []
    for label in ("before", "after"):
        price = when(col("load") == label, col("price"))
        measures += [
            count(price).alias(f"items_{label}"),
            zeroifnull(total(price)).alias(f"revenue_{label}"),
        ]
    combined = union_with_label(
        "load", {"before": view.read(before), "after": view.read(after)}
    )
    return combined.groupBy("product_category", "order_status").agg(*measures)


def summarize_by_category(mart: DataFrame) -> DataFrame:
    """Aggregate a mart's items, orders, freight and reviewed items by product category."""
    by_category = pack_ids(mart).groupBy("product_category")
    return by_category.agg(
        count("*").alias("items"),
        count_distinct("order_id").alias("orders"),
        total("freight_value").alias("freight"),
        count("review_score").alias("reviewed_items"),
    )
