"""Sales cube with exact metrics for all 16 grouping sets of year, region, category and payment type.

`DataFrame.cube` with two distinct counts would shuffle 48 copies of every item. Instead, orders and
customers are each deduplicated once, and only per-cell sums are shuffled after that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    grouping,
    lit,
    posexplode,
    sort_array,
    transform,
)

from martwright.functions.columns import total
from martwright.plans.dimensions import CUSTOMER_UNIQUE_ID
from martwright.plans.sales import sold_items
from martwright.reports.revenue import revenue_and_items
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

CATEGORY = "product_category"

# The bit each dimension sets in the `rolled_up` grouping ID when that dimension is rolled up.
GROUPING_BITS = {"year": 8, "customer_region": 4, CATEGORY: 2, "payment_type": 1}


def sales_cube(tables: Tables) -> DataFrame:
    """Return revenue, item count, and distinct order and customer counts per non-empty cell."""
    items = materialize(
        sold_items(tables, CUSTOMER_UNIQUE_ID, "order_id", *GROUPING_BITS, "price")
    )
    return (
        _aggregate_sales(items)
        .join(_count_distinct_customers(items), "cell")
        .drop("cell")
    )


def _aggregate_sales(items: DataFrame) -> DataFrame:
    """Aggregate revenue, item count and distinct order count per cube cell.

    Only the category varies within an order, so order counts are additive once they have been
    computed both with and without the category.
    """
    order_columns = ["order_id", *(name for name in GROUPING_BITS if name != CATEGORY)]
    sum_exprs = [total("revenue").alias("revenue"), F.sum("items").alias("items")]
    masked_dimensions = {
        name: expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in GROUPING_BITS.items()
    }
    return (
        items.groupingSets(
            [[*order_columns, CATEGORY], order_columns], *order_columns, CATEGORY
        )
        .agg(*revenue_and_items(), grouping(CATEGORY).alias("all_categories"))
        .groupBy("all_categories", *GROUPING_BITS)
        .agg(*sum_exprs, count("*").alias("orders"))
        .withColumn("labels", _dimension_labels())
        .select(
            "*", posexplode(_cube_cell_keys(col("labels"))).alias("rolled_up", "cell")
        )
        .filter(
            f"rolled_up & {GROUPING_BITS[CATEGORY]} = all_categories * {GROUPING_BITS[CATEGORY]}"
        )
        .withColumns(masked_dimensions)
        .groupBy("cell", "rolled_up", *GROUPING_BITS)
        .agg(*sum_exprs, F.sum("orders").alias("orders"))
    )


def _count_distinct_customers(items: DataFrame) -> DataFrame:
    """Count distinct customers per cube cell by deduplicating cells within each customer's row.

    Row size is bounded by the number of cube cells, regardless of purchase volume. Customers with
    identical cell sets, which is typical of one-time buyers, are grouped into a single row.
    """
    cell_keys = array_distinct(flatten(transform("own_cells", _cube_cell_keys)))
    return (
        items.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(sort_array(collect_set(_dimension_labels())).alias("own_cells"))
        .groupBy("own_cells")
        .count()
        .select(explode(cell_keys).alias("cell"), "count")
        .groupBy("cell")
        .agg(F.sum("count").alias("customers"))
    )


def _dimension_labels() -> Column:
    """Encode dimension values as length-prefixed strings so that they concatenate unambiguously."""
    labels = [
        f"concat_ws(':', length({name}), {name}, '') AS {name}"
        for name in GROUPING_BITS
    ]
    return expr(f"struct({', '.join(labels)})")


def _cube_cell_keys(labels: Column) -> Column:
    """Return the keys of the 16 cells a row with these labels belongs to, in `rolled_up` order."""

    def build_cell_key(grouping_id: int) -> Column:
        parts = [
            lit("*") if grouping_id & bit else labels[name]
            for name, bit in GROUPING_BITS.items()
        ]
        return concat_ws("|", *parts)

    return array(*map(build_cell_key, range(2 ** len(GROUPING_BITS))))
