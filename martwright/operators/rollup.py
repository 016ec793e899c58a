"""Hierarchical rollups and gap-filled daily time series."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, explode, get, grouping_id, lit

from martwright.functions.dates import date_range


def hierarchy_rollup(
    df: DataFrame, levels: Mapping[str, str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate `df` at every `level` of a hierarchy, plus a grand total labelled 'total'.

    `levels` maps each level's name to its column, coarsest first. Without `measures`, all other
    columns are summed. A rollup duplicates every row once per level, so pre-aggregate the input
    as far as the measures allow.
    """
    level_columns = list(levels.values())
    measures = measures or [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in df.schema
        if field.name not in level_columns
    ]
    level = get(lit([*reversed(levels), "total"]), bit_count(grouping_id()))
    totals = df.rollup(*level_columns).agg(*measures, level.alias("level"))
    return totals.selectExpr("level", "* EXCEPT (level)")


def fill_missing_dates(
    df: DataFrame, group: Sequence[str], first: date | None, last: date | None
) -> DataFrame:
    """Return a row per group and `full_date` from `first` to `last`, filling gaps with zeros."""
    dates = explode(date_range(lit(first).cast("date"), lit(last).cast("date")))
    date_spine = df.select(*group).distinct().withColumn("full_date", dates)
    return date_spine.join(df, [*group, "full_date"], "left").fillna(0)


def daily_balances(
    deltas: DataFrame, group: Sequence[str], first: date | None, last: date | None
) -> DataFrame:
    """Compute each group's daily balances over a period from its net changes per `full_date`.

    A year-long interval then needs only two deltas instead of one input row per day.
    """
    running_window = Window.partitionBy(*group).orderBy("full_date")
    balances = {
        field.name: F.sum(field.name).over(running_window).cast(field.dataType)
        for field in deltas.schema
        if field.name not in (*group, "full_date")
    }
    return fill_missing_dates(deltas, group, first, last).withColumns(balances)
