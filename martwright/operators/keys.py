"""Dense surrogate keys without a global sort.

New rows are numbered in order of their business key's MD5 digest. Digests are uniformly distributed
regardless of the keys, so equal-width digest ranges form balanced buckets that are ranked in
parallel, and only one count per bucket is collected to the driver. The numbering is deterministic:
it depends only on the keys, not on task retries or cluster size.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    equal_null,
    expr,
    get,
    isnull,
    lag,
    lead,
    md5,
    struct,
)

from martwright.functions.columns import literal
from martwright.session import shuffle_partitions

BUCKETS_PER_PARTITION = 8
_KEY_SEPARATOR = "\x1f"


def rank_in_buckets(df: DataFrame, key: Sequence[str], is_new: Column) -> DataFrame:
    """Add each row's `bucket` and its `rank` among that bucket's new rows.

    Equal keys are adjacent after sorting, so the same sort also flags duplicates in `repeats_key`.
    """
    num_buckets = shuffle_partitions(df.sparkSession) * BUCKETS_PER_PARTITION
    bucket_sql = f"int(shiftright(bigint(conv(left(digest, 8), 16, 10)) * {num_buckets}, 32)) AS bucket"
    bucket_window = Window.partitionBy("bucket").orderBy("digest", *key)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    digest = md5(concat_ws(_KEY_SEPARATOR, *key))
    # Digests do not compress, so drop the column before the shuffle and recompute it afterwards.
    bucketed = df.withColumn("digest", digest).selectExpr(
        "* EXCEPT (digest)", bucket_sql
    )
    hashed = bucketed.repartition("bucket").withColumn("digest", digest)
    return hashed.select(
        *df.columns,
        "bucket",
        count_if(is_new).over(running_window).alias("rank"),
        isnull(lead("bucket").over(bucket_window)).alias("ends_bucket"),
        equal_null(struct(*key), lag(struct(*key)).over(bucket_window)).alias(
            "repeats_key"
        ),
    )


def collect_bucket_sizes() -> Column:
    """Return an aggregate over ranked rows that collects (bucket, new row count) pairs."""
    return expr("collect_list(IF(ends_bucket, array(bucket, rank), NULL))")


def dense_key(bucket_sizes: Iterable[Sequence[int]]) -> Column:
    """Number ranked new rows consecutively from 1, given the result of `collect_bucket_sizes`."""
    size_by_bucket = dict(bucket_sizes)
    ordered_sizes = (
        size_by_bucket.get(bucket, 0)
        for bucket in range(max(size_by_bucket, default=0))
    )
    offsets = literal(list(accumulate(ordered_sizes, initial=0)), "array<bigint>")
    return get(offsets, "bucket") + col("rank")


def max_surrogate_key(df: DataFrame, surrogate: str) -> Column:
    """Return the highest surrogate key as a scalar subquery, or 0 if there is no positive key."""
    return df.selectExpr(f"greatest(max({surrogate}), 0)").scalar()
