"""Assign documents to shards by vector bin packing, balancing bytes, tokens and rows together.

Identical texts form a group, which is assigned to the shard whose residual capacity has the highest
dot product with the group's (bytes, tokens, rows), as in Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011). The heuristic is sequential, so it runs in two phases. The few heavy groups are
assigned first. The rest are hashed into buckets (the `lane` column) that are packed in parallel,
each with a share of every shard's remaining capacity proportional to the bucket's load.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from martwright.llm.arrays import iter_text_slices
from martwright.llm.lookups import Lookup
from martwright.llm.text import id_and_text, text_digest
from martwright.llm.tokens import make_encoder_factory
from martwright.operators.ordered import with_running_totals
from martwright.sources.scratch import materialize, materialize_with_metrics

LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
# A group is heavy if any load exceeds this fraction of a shard, so there are at most 3 * 256 per shard.
HEAVY_SHARE = 1 / 256
LANE_GROUPS_PER_SHARD = 1024


def assign_shards(
    documents: DataFrame, shards: int = 8, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a manifest with one row per document: doc_id, size, n_tokens, text_crc32, shard, slot.

    `size` is the UTF-8 byte length plus 1, `n_tokens` includes the end token, and `slot` is the
    zero-based row number within the shard, ordered by doc_id. Bytes are the hard constraint: a
    group is assigned to a shard with enough byte capacity whenever one exists. Identical texts
    share a shard unless their total size exceeds one, in which case they are assigned round-robin.

    Null text is treated as empty. Ties go to the first shard, in an order rotated per bucket.
    Every row gets a slot, including duplicates and rows with a null doc_id. Other columns are
    ignored, and empty input returns an empty manifest.
    """
    stats_df, totals = materialize_with_metrics(
        _measure_documents(documents, tokenizer_path),
        **{col: F.sum(col) for col in LOAD_COLUMNS}
    )
    targets = np.array([max(totals[col] or 0, 1) for col in LOAD_COLUMNS]) / shards
    shares = [
        (F.sum(col) / float(target)).alias(col)
        for col, target in zip(LOAD_COLUMNS, targets)
    ]
    needs_split = (F.sum("size") > float(targets[0])) & (count("*") > 1)
    groups, metrics = materialize_with_metrics(
        stats_df.groupBy("digest").agg(*shares, needs_split.alias("is_dealt")),
        groups=count("*"),
    )
    n_buckets = max(metrics["groups"] // (LANE_GROUPS_PER_SHARD * shards), 1)
    shard_lookup = Lookup.of(_assign_groups_to_shards(groups, shards, n_buckets))
    joined_df = materialize(shard_lookup.attach_to(stats_df, "digest", F.col("doc_id")))

    split_df = joined_df.filter("shard IS NULL").withColumn("shard", lit(0))
    split_df = _with_shard_row_number(split_df, ["digest", "doc_id"], "turn")
    split_df = split_df.withColumn(
        "shard", (F.col("turn") % shards).cast("int")
    ).select(*joined_df.columns)
    sharded_df = joined_df.filter("shard IS NOT NULL").unionByName(split_df)
    manifest = _with_shard_row_number(sharded_df, ["doc_id", "digest"], "slot")
    return manifest.select("doc_id", "size", "n_tokens", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write (slot, doc_id, text) to a new directory, partitioned by the manifest's shard.

    Within each `shard=<n>` directory, both file names and rows are in slot order.
    """

    def join_key(size: Column, checksum: Column) -> Column:
        return struct("doc_id", size.alias("size"), checksum.alias("checksum")).alias(
            "key"
        )

    texts_df = id_and_text(documents).select(join_key(_size(), crc32("text")), "text")
    assignments_df = manifest.select(
        join_key(F.col("size"), F.col("text_crc32")), "shard", "slot"
    )
    joined_df = assignments_df.join(texts_df.dropDuplicates(["key"]), "key").orderBy(
        "shard", "slot"
    )
    joined_df.select("shard", "slot", "key.doc_id", "text").write.partitionBy(
        "shard"
    ).parquet(path)


def place_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a bin for each row of `loads`, assigning the largest rows first.

    The first dimension must fit whenever any bin has room for it. Each dimension is normalized by
    its total unassigned load. Otherwise the last, smallest groups would be assigned by row count
    alone until only one bin had room for their bytes.
    """
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    remaining_loads = np.cumsum(loads[order[::-1]], axis=0)[::-1]
    residual = capacity.copy()
    bins = np.zeros(len(loads), np.int32)
    for group, weighted_load in zip(
        order, loads[order] / remaining_loads**2, strict=True
    ):
        load, available = loads[group], residual[:, 0]
        fits = available >= min(load[0], available.max())
        bins[group] = best_bin = np.where(
            fits, residual @ weighted_load, -np.inf
        ).argmax()
        residual[best_bin] -= load
    return bins


def _size() -> Column:
    return octet_length("text").cast("long") + 1


def _measure_documents(documents: DataFrame, tokenizer_path: str | None) -> DataFrame:
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            _, offsets = get_encoder().encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    enriched_df = id_and_text(documents).select(
        "*",
        text_digest().alias("digest"),
        crc32("text").alias("text_crc32"),
        _size().alias("size"),
    )
    schema = enriched_df.drop("text").schema.add("n_tokens", "long")
    return enriched_df.mapInArrow(count_tokens, schema).withColumn("n_rows", lit(1))


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, n_buckets: int
) -> DataFrame:
    """Return (digest, shard) for each unsplit group. Loads are fractions of a shard's target."""
    unsplit_df = groups.filter("NOT is_dealt")
    is_heavy = greatest(*LOAD_COLUMNS) > HEAVY_SHARE
    load_sums = [zeroifnull(F.sum(col)) for col in LOAD_COLUMNS]
    capacity = np.tile(
        np.array(unsplit_df.agg(*load_sums).first(), float) / shards, (shards, 1)
    )
    heavy_df = materialize(
        _bin_pack_partitions(unsplit_df.filter(is_heavy), 1, capacity)
    )
    for shard, *used_capacity in heavy_df.groupBy("shard").agg(*load_sums).collect():
        capacity[shard] -= used_capacity
    light_df = _bin_pack_partitions(unsplit_df.filter(~is_heavy), n_buckets, capacity)
    return heavy_df.unionByName(light_df).select("digest", "shard")


def _bin_pack_partitions(
    groups: DataFrame, n_buckets: int, capacity: np.ndarray
) -> DataFrame:
    """Add a `shard` column by packing each hash bucket into bins proportional to `capacity`."""
    # Round away floating-point differences from summation order to keep reruns deterministic.
    rounded_capacity = np.maximum(capacity.round(6), 1e-9)
    proportions = rounded_capacity / rounded_capacity.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("digest")
        loads = np.column_stack([bucket[col].to_numpy() for col in LOAD_COLUMNS])
        shard_order = np.roll(
            np.arange(len(proportions), dtype=np.int32), bucket["lane"][0].as_py()
        )
        bins = place_by_dot_product(loads, proportions[shard_order] * loads.sum(axis=0))
        return bucket.append_column("shard", pa.array(shard_order[bins]))

    bucketed_df = groups.withColumn("lane", pmod(xxhash64("digest"), lit(n_buckets)))
    schema = bucketed_df.withColumn("shard", lit(None).cast("int")).schema
    return bucketed_df.groupBy("lane").applyInArrow(pack_bucket, schema)


def _with_shard_row_number(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a zero-based row number per shard without sorting a whole shard in a single task."""
    numbered_df = with_running_totals(rows, ["shard"], order, {name: lit(1)})
    return numbered_df.withColumn(name, F.col(name) - 1)
