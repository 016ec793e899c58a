"""Key lookups in a large table that avoid a full scan or shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martwright.sources.scratch import materialize_with_metrics

KEY_BUCKET = "key_bucket"
KEY_BUCKETS = 16
# Keys have declared widths, so a broadcast of this many takes tens of megabytes.
MAX_BROADCAST_KEYS = 250_000
# Maximum Bloom filter size in 64-bit words. More keys only raise the false positive rate.
FILTER_WORDS = 1 << 19
# Groups of up to this many rows do not cause straggler tasks.
SMALL_GROUP_ROWS = 100_000
_NUM_COUNTERS = 4096


def key_bucket(key: Sequence[str]) -> Column:
    """Return the hash bucket used to partition rows by key."""
    return pmod(xxhash64(*key), lit(KEY_BUCKETS)).cast("int").alias(KEY_BUCKET)


def has_small_groups(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return True only if no key has more than `SMALL_GROUP_ROWS` rows.

    Keys are hashed into shared counters to keep the shuffle small, so false negatives are possible.
    """
    counters = rows.groupBy(pmod(xxhash64(*key), lit(_NUM_COUNTERS))).count()
    return counters.filter(col("count") > SMALL_GROUP_ROWS).isEmpty()


def semi_join_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in `incoming`, using null-safe equality.

    Tables partitioned by `key_bucket` are pruned to the incoming keys' partitions. Up to
    `MAX_BROADCAST_KEYS` distinct keys are broadcast. Above that, the stored rows are prefiltered
    with a Bloom filter before a shuffle join.
    """
    keys, metrics = materialize_with_metrics(
        incoming.select(*key).distinct(),
        keys=count("*"),
        buckets=collect_set(key_bucket(key)),
    )
    if KEY_BUCKET in stored.columns:
        stored = stored.filter(col(KEY_BUCKET).isin(metrics["buckets"]))
    if metrics["keys"] <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    else:
        stored = prefilter_by_key(stored, keys, key)
    keys = keys.select(struct(*key).alias("_key"))
    return stored.join(keys, struct(*key) == col("_key"), "left_semi")


def prefilter_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of incoming keys without shuffling `stored`. False positives may remain."""
    return stored.join(*_build_bloom_filter(incoming.select(*key)), "left_semi")


def anti_join_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key does not occur in `incoming`. Null keys never match.

    Rows ruled out by a Bloom filter of the incoming keys skip the shuffle.
    """
    keys = incoming.select(*key)
    bloom_filter, may_match = _build_bloom_filter(keys)
    false_positives = stored.join(bloom_filter, may_match, "left_semi").join(
        keys, list(key), "left_anti"
    )
    return stored.join(bloom_filter, may_match, "left_anti").unionByName(
        false_positives
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a size-bounded Bloom filter table and the join condition that tests membership."""
    hash_sql = f"xxhash64({', '.join(f'string({column})' for column in keys.columns)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {FILTER_WORDS})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    words = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(words), (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
