"""Window operations for groups too large for a single task.

A standard window sorts each group in one task. These operators split each group into *slices*,
contiguous ranges of its sort order, process the slices in parallel, and combine only one row per
slice at the group level. Columns sort ascending with nulls first; group columns must not
be null.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.columns import ColumnOrName, as_column, integer_divide
from martwright.session import shuffle_partitions
from martwright.sources.scratch import materialize

# Maps a group's size to a 1-based rank.
Rank = Callable[[Column], Column]


def with_next_row(
    df: DataFrame,
    group: Sequence[str],
    slice_by: ColumnOrName,
    order: Sequence[ColumnOrName],
    lead_columns: Sequence[str],
) -> DataFrame:
    """Add `next`, a struct of `lead_columns` from the group's next row, or null for its last row.

    Each group is sorted by `slice_by`, typically a date, and then by `order`.
    """
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    sliced = df.withColumns(
        {"_slice": as_column(slice_by), "_own": struct(*lead_columns)}
    )
    sliced = sliced.withColumns(
        {
            "next": lead("_own").over(slice_window),
            "_first": first("_own").over(slice_window),
        }
    )
    # Salt rows that already have a successor, so only each slice's last row is grouped across slices.
    salt = when(col("next").isNotNull(), xxhash64("_slice"))
    boundary_window = Window.partitionBy(*group, salt).orderBy("_slice")
    next_row = coalesce("next", lead("_first").over(boundary_window))
    return sliced.withColumn("next", next_row).drop("_slice", "_own", "_first")


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each named amount.

    `slice_by` must be non-null and non-decreasing along `order`. If omitted, the rows are
    range-partitioned, which balances slices for any distribution, and materialized so that
    both passes use the same sampled boundaries.
    """
    if slice_by is None:
        partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *group, *order
        )
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    else:
        sliced = df.withColumn("_slice", slice_by)

    running_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(f"_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    joined = sliced.join(_slice_offsets(sliced, group, amounts), [*group, "_slice"])
    return joined.withColumns(running_totals).drop(
        "_slice", *(f"_{name}" for name in amounts)
    )


def values_at_ranks(
    df: DataFrame, group: Sequence[str], value_column: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Compute exact quantiles by selecting each group's value at the named `ranks`, ignoring nulls.

    Values are sorted once across all groups. The slice sizes are then used to locate each
    requested rank, and only those rows are fetched.
    """
    # Break ties by source partition so that range partitioning can split long runs of equal values.
    order = [*group, value_column, "_origin"]
    values = (
        df.select(*group, value_column)
        .dropna()
        .withColumn("_origin", spark_partition_id())
    )
    indexed = materialize(
        values.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
        .sortWithinPartitions(*group, value_column)
        .select(
            *group, value_column, spark_partition_id(), monotonically_increasing_id()
        )
        .toDF(*group, value_column, "_slice", "_place")
    )
    group_window = Window.partitionBy(*group)
    target_ranks = [
        struct(lit(name), rank(col("_total"))) for name, rank in ranks.items()
    ]
    target_row_ids = materialize(
        indexed.groupBy(*group, "_slice")
        .agg(count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .withColumn("_last_rank", F.sum("_size").over(group_window.orderBy("_slice")))
        .withColumn("_total", F.sum("_size").over(group_window))
        .select("*", inline(array(target_ranks)).alias("_name", "_rank"))
        .filter("_last_rank - _rank BETWEEN 0 AND _size - 1")
        .selectExpr("_name", "_last_place - (_last_rank - _rank) AS _place")
    )
    quantile_exprs = [
        F.max(when(col("_name") == name, col(value_column))).alias(name)
        for name in ranks
    ]
    return indexed.join(target_row_ids, "_place").groupBy(*group).agg(*quantile_exprs)


def quantile_rank(quantile: Fraction) -> Rank:
    """Return the nearest-rank function for `quantile`: ceil(group size * quantile)."""
    return (
        lambda size: integer_divide(size * quantile.numerator - 1, quantile.denominator)
        + 1
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`.

    Spark applies the limit in each map task, so even a skewed group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def _slice_offsets(
    sliced: DataFrame, group: Sequence[str], amounts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per slice with each amount's sum over preceding slices and its group total."""
    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.groupBy(*group, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group,
            "_slice",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )
