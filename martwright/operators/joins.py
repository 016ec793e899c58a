"""Lookup joins against dimensions and aggregated tables.

Row counts are checked before broadcasting, because every dimension except the calendar grows with
the data. Spark automatically broadcasts a join side below its size threshold; otherwise it
shuffles, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from martwright.schema.layout import TableSpec
from martwright.schema.star import UNKNOWN_KEY

# Roughly 100 MB, assuming an id and a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if `lookup` has at most `MAX_BROADCAST_ROWS` rows.

    Intended for stored tables from which the join selects few columns. Spark's own threshold
    considers only the broadcast side and ignores the cost of shuffling the other side.
    """
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def lookup_required_key(
    df: DataFrame, dimension: DataFrame, layout: TableSpec
) -> DataFrame:
    """Look up the dimension's surrogate key by business key, dropping unmatched rows."""
    return df.join(dimension.select(*layout.key, layout.surrogate), list(layout.key))


def lookup_optional_key(
    df: DataFrame, dimension: DataFrame, layout: TableSpec
) -> DataFrame:
    """Look up the dimension's surrogate key, using `UNKNOWN_KEY` for unmatched rows."""
    joined = df.join(
        dimension.select(*layout.key, layout.surrogate), list(layout.key), "left"
    )
    return joined.fillna({layout.surrogate: UNKNOWN_KEY})


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on a potentially skewed key directly before or after an aggregation on that key.

    Spark would normally reuse the aggregation's shuffle, which prevents it from splitting skewed
    partitions or seeing the lookup's final size. Adding the key's hash to the join keys forces a
    separate shuffle without changing the result.
    """
    hash_column = {"_key_hash": xxhash64(*on)}
    joined = df.withColumns(hash_column).join(
        lookup.withColumns(hash_column), [*hash_column, *on], how
    )
    return joined.drop(*hash_column)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in `keys_df`. Either side may be skewed."""
    return skew_safe_join(df, keys_df.select(*on).distinct(), on, "left_semi").select(
        df.columns
    )
