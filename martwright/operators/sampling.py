"""Deterministic stratified sampling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, row_number, substring

from martwright.sources.scratch import materialize

# A three-digit hex prefix splits each stratum into 4,096 equal-width digest ranges.
_RANGE_DIGITS = 3


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, fraction: Fraction
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, taking the ids with the lowest MD5.

    Adds `stratum_rows` and the sampling `weight`. Row counts per digest range determine which
    ranges are needed, and only those are ranked, each in its own window partition.
    """
    hashed = materialize(df).withColumn("_digest", md5(id_column))
    hashed = hashed.withColumn("_range", substring("_digest", 1, _RANGE_DIGITS))

    stratum_window = Window.partitionBy(*strata).orderBy("_range")
    full_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_size_sql = f"(stratum_rows * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    selected_ranges = materialize(
        hashed.groupBy(*strata, "_range")
        .count()
        .withColumn("_before", F.sum("count").over(stratum_window) - col("count"))
        .withColumn("stratum_rows", F.sum("count").over(full_window))
        .withColumn("_quota", expr(sample_size_sql))
        .filter("_before < _quota")
        .drop("count")
    )
    range_window = Window.partitionBy(*strata, "_range").orderBy("_digest", id_column)
    return (
        hashed.join(selected_ranges, [*strata, "_range"])
        .withColumn("_rank", col("_before") + row_number().over(range_window))
        .filter("_rank <= _quota")
        .selectExpr(*df.columns, "stratum_rows", "stratum_rows / _quota AS weight")
    )
