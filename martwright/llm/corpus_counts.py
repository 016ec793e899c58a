"""Compute corpus-wide counts of the words or shingles in each block of documents.

The vocabulary grows with the corpus, so it cannot be broadcast, and joining it to every occurrence
would shuffle the corpus many times over and skew on hot keys such as "the". Instead, each block
pre-aggregates its keys and sends them to their owners, the range partitions of the key space. Each
owner sums the counts and replies to every block with the totals in request order. Keys are shuffled
as packed arrays, and a key that occurs in every document costs one entry per block.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length, pmod, xxhash64

from martwright.llm.arrays import (
    Rows,
    pack_binary,
    release_memory,
    run_starts,
    iter_text_slices,
    unpack_binary,
    utf8_bytes,
)
from martwright.session import shuffle_partitions

BLOCK_BYTES = 6 << 20

# Maps a block's rows to its distinct 64-bit hashes in ascending order, and a count for each.
Counter = Callable[[Rows], tuple[np.ndarray, np.ndarray]]

_BYTES_PER_ROW = 32
_REQUESTS = "owner int, block int, keys binary, counts binary"
_REPLIES = "owner int, block int, totals binary"


class Blocks(NamedTuple):
    """Documents with a `block` id column, and the total number of blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Assign blocks by hashing id and text, so duplicates spread out and retries are stable."""
        total_bytes = (
            documents.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(-(-total_bytes // block_bytes), parallelism)
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(documents.withColumn("block", block_id), num_blocks)


def map_with_totals(
    blocks: Blocks,
    counter: Counter,
    map_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    key_type: type = np.uint64,
) -> DataFrame:
    """Apply `map_block(block, totals)` to each block and return the resulting rows.

    `totals[i]` is the corpus-wide count of the block's i-th key.

    With `key_type=np.uint32` only the low 32 bits of a key are shuffled. Its owner partition is
    derived from the high bits, so collisions are rare. Colliding keys are overcounted, with the
    same total in every block.
    """
    num_owners = blocks.count

    def request_totals(rows: pa.Table) -> pa.Table:
        release_memory()
        return _build_requests(
            *counter(rows), num_owners, rows["block"][0].as_py(), key_type
        )

    def build_replies(requests: pa.Table) -> pa.Table:
        _, totals, key_indices = _sum_by_key(requests, key_type)
        packed_totals = pack_binary(
            totals[key_indices], utf8_bytes(requests["counts"])[1] // 4
        )
        return requests.select(["owner", "block"]).append_column(
            "totals", packed_totals
        )

    def apply_totals(rows: pa.Table, replies: pa.Table) -> pa.Table:
        release_memory()
        return map_block(
            rows, unpack_binary(replies.sort_by("owner")["totals"], np.int64)
        )

    # Both passes reuse the same shuffle of the texts, and a task processes one block at a time.
    num_partitions = min(shuffle_partitions(blocks.rows.sparkSession), 2 * blocks.count)
    partitioned = blocks.rows.repartition(num_partitions, "block")
    requests = partitioned.groupBy("block").applyInArrow(request_totals, _REQUESTS)
    replies = (
        requests.groupBy("owner")
        .applyInArrow(build_replies, _REPLIES)
        .repartition(num_partitions, "block")
    )
    return (
        partitioned.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(apply_totals, schema)
    )


def most_frequent(
    documents: DataFrame, counter: Counter, num_owners: int, limit: int
) -> np.ndarray:
    """Return the `limit` most frequent keys across all documents, in descending order of count."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches, BLOCK_BYTES):
            yield from _build_requests(
                *counter(rows), num_owners, 0, np.uint64
            ).to_batches()

    def select_top_keys(requests: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_by_key(requests, np.uint64)
        keys = keys.view(np.int64)
        top_indices = np.lexsort((keys, -totals))[:limit]
        return pa.table({"key": keys[top_indices], "total": totals[top_indices]})

    requests = documents.mapInArrow(count_batches, _REQUESTS)
    top_per_owner = requests.groupBy("owner").applyInArrow(
        select_top_keys, "key long, total long"
    )
    top_rows = top_per_owner.orderBy(desc("total"), "key").limit(limit).collect()
    return np.array([row.key for row in top_rows], np.int64).view(np.uint64)


def _build_requests(
    keys: np.ndarray, counts: np.ndarray, num_owners: int, block_id: int, key_type: type
) -> pa.Table:
    owner_ids = ((keys >> 32) * num_owners >> 32).astype(np.int32)
    starts = run_starts(owner_ids)
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "owner": owner_ids[starts],
            "block": np.full(len(starts), block_id, np.int32),
            "keys": pack_binary(keys.astype(key_type), offsets),
            "counts": pack_binary(counts.astype(np.uint32), offsets),
        }
    )


def _sum_by_key(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their totals, and each requested key's index into them."""
    keys, key_indices = np.unique(
        unpack_binary(requests["keys"], key_type), return_inverse=True
    )
    totals = np.bincount(
        key_indices, unpack_binary(requests["counts"], np.uint32)
    ).astype(np.int64)
    return keys, totals, key_indices
