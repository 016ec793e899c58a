"""Reconciliation of a warehouse against control totals computed before loading.

Comparing with staging cannot detect rows lost during ingestion; totals from the raw files can.
*Control totals* are a table of `check_name`, `year` and `expected`. The year applies only to
'revenue' totals, and is null for undated revenue and for every other check.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from martwright.functions.columns import TOTAL_TYPE
from martwright.operators.joins import skew_safe_join
from martwright.operators.sets import union_all, union_with_label
from martwright.plans.marts import StarView
from martwright.quality.validation import (
    DELIVERY_METRICS,
    TOTAL_METRICS,
    compute_metrics,
)
from martwright.schema.source import DELIVERED, ITEMS, ORDERS, PURCHASED
from martwright.sources.csv_dialect import parse_records
from martwright.sources.extracts import Tables

# Check name -> (source table, warehouse table that should have the same row count).
_ROW_COUNT_CHECKS = {
    "fact_rows": ("order_items", "fact_order_item"),
    "product_rows": ("products", "dim_product"),
    "seller_rows": ("sellers", "dim_seller"),
}


def compute_control_totals(
    records: DataFrame, order_by: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Compute control totals from a CSV delivery's data records, before any are rejected.

    Row counts include every record. Other totals cover all conforming items, including duplicates.
    Items take their timestamps from their order's first conforming record by `order_by`, if any.
    """
    orders = (
        parse_records(records, ORDERS)
        .filter("conforms")
        .groupBy("order_id")
        .agg(F.min(struct(*order_by, PURCHASED, DELIVERED)).alias("first"))
    )
    items = parse_records(records, ITEMS).filter("conforms")
    items = skew_safe_join(items, orders, ["order_id"]).selectExpr(
        "*",
        f"year(first.{PURCHASED}) AS year",
        f"datediff(first.{DELIVERED}, first.{PURCHASED}) AS delivery_days",
    )
    count_exprs = {
        name: f"count_if(target_table = '{table}')"
        for name, (table, _) in _ROW_COUNT_CHECKS.items()
    }
    control_totals = union_all(
        [
            _compute_overall_metrics(records, count_exprs),
            *_compute_item_metrics(items, items),
        ]
    )
    return control_totals.withColumnRenamed("figure", "expected")


def reconcile_control_totals(warehouse: Tables, control_totals: DataFrame) -> DataFrame:
    """Return each control total with the warehouse's `actual` value and a `passed` flag.

    Only checks present in `control_totals` are reported. If revenue is among them, a year missing
    from one side is treated as 0 on that side.
    """
    dated_items = StarView(["year", "price"]).read(warehouse)
    actual = _compute_item_metrics(warehouse["fact_order_item"], dated_items)
    for name, (_, table) in _ROW_COUNT_CHECKS.items():
        actual.append(_compute_overall_metrics(warehouse[table], {name: "count(*)"}))
    expected = control_totals.select(
        "check_name",
        col("year").cast("int"),
        col("expected").cast(TOTAL_TYPE).alias("figure"),
    )
    sides = {
        "actual": union_all(actual).join(expected, "check_name", "semi"),
        "expected": expected,
    }

    def build_metric_expr(side: str) -> str:
        value_expr = f"max(IF(side = '{side}', figure, NULL))"
        return f"IF(check_name = 'revenue', zeroifnull({value_expr}), {value_expr}) AS {side}"

    return (
        union_with_label("side", sides)
        .groupBy("check_name", "year")
        .agg(*(expr(build_metric_expr(side)) for side in sides))
        .withColumn("passed", expr("actual <=> expected"))
    )


def _compute_item_metrics(items: DataFrame, dated_items: DataFrame) -> list[DataFrame]:
    revenue = expr(f"CAST({TOTAL_METRICS['total_price']} AS {TOTAL_TYPE}) AS figure")
    yearly_revenue = (
        dated_items.groupBy("year")
        .agg(revenue)
        .withColumn("check_name", lit("revenue"))
    )
    return [
        _compute_overall_metrics(items, TOTAL_METRICS | DELIVERY_METRICS),
        yearly_revenue,
    ]


def _compute_overall_metrics(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    return compute_metrics(df, **aggregates).selectExpr(
        "check_name", "int(NULL) AS year", "figure"
    )
