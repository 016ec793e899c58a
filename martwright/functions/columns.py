"""Shared helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    spark_partition_id,
    try_divide,
)

ColumnOrName = Column | str

TOTAL_TYPE = "decimal(20,2)"

TASKS_PER_SHARD = 1000


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def literal(value: Any, data_type: str) -> Column:
    """Build a single constant from a list or dict; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, keeping the same decimal type across re-aggregations."""
    return F.sum(amount).cast(TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, avoiding the cast to double that `/` applies."""
    return call_function("div", dividend, lit(divisor))


def mean_amount(amount: ColumnOrName) -> Column:
    """Return the unrounded mean amount; `avg` on a decimal would round it to six places."""
    return ratio(F.sum(amount), count(amount))


def task_shard(tasks_per_shard: int = TASKS_PER_SHARD) -> Column:
    """Return a shard ID shared by the rows of `tasks_per_shard` consecutive partitions.

    Each task in a large scan emits one sketch per group. Pre-aggregating by shard ID avoids
    merging all the sketches for a hot key in a single task.
    """
    return integer_divide(spark_partition_id(), tasks_per_shard)
