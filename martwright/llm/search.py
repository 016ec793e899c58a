"""Exact BM25 top-k search over a sharded inverted index.

Every shard is scored with corpus-wide statistics, so merging the per-shard top-k gives the exact
result. Shards are searched in batches of increasing size, with the current k-th score as the
initial threshold for later shards. Larger corpora therefore prune more and return fewer candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, octet_length, rand

from martwright.llm.arrays import (
    Rows,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    iter_text_slices,
    unpack_binary,
    utf8_bytes,
)
from martwright.llm.block_max import SCORE_UNITS, ShardIndex
from martwright.llm.corpus_counts import Blocks, map_with_totals
from martwright.llm.text import id_and_text, text_or_empty
from martwright.llm.words import (
    PUNCTUATION_SEPARATORS,
    Bags,
    merge_bags,
    split_words,
    word_bags,
)
from martwright.operators.ordered import top_n_per_group
from martwright.session import run_all
from martwright.sources.scratch import materialize, materialize_with_metrics

SHARD_BYTES = 32 << 20
# Queries are broadcast in blocks of about this many terms, at 4 to 12 bytes per term.
QUERY_BLOCK_TERMS = 3 << 20

_SLICE_BYTES = 2 << 20
# Query blocks searched concurrently, so one can use the cores left idle as another's batch ends.
_LANES = 2
# Each shard is stored as one row of packed per-document, per-term and per-posting arrays.
_ARRAY_DTYPES = {
    "document_lengths": np.int32,
    "terms": np.uint64,
    "corpus_frequencies": np.int64,
    "list_lengths": np.int32,
    "posted_documents": np.int32,
    "posted_counts": np.int32,
}
_SHARDS_SCHEMA = (
    "shard int, n_documents long, n_words long, doc_ids array<long>, "
    + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
)
_HITS_SCHEMA = "query int, query_id long, doc_id long, units long"


@dataclass(frozen=True)
class Bm25:
    """BM25 with the non-negative inverse document frequency ln(1 + (N - n + 0.5) / (n + 0.5))."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def shard_index(self, arrays: dict[str, np.ndarray]) -> ShardIndex:
        doc_freqs = arrays["corpus_frequencies"]
        term_freqs = arrays["posted_counts"]
        lengths = arrays["document_lengths"]
        posting_docs = arrays["posted_documents"]
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        impacts = (self.k1 * (1 - self.b + self.b * lengths / self.mean_length))[
            posting_docs
        ]
        impacts += term_freqs
        np.divide(term_freqs, impacts, out=impacts)
        impacts *= np.repeat(idf * (self.k1 + 1) * SCORE_UNITS, arrays["list_lengths"])
        impacts = np.ceil(impacts, out=impacts).astype(np.int32)
        return ShardIndex(len(lengths), arrays["list_lengths"], posting_docs, impacts)


def write_index(
    documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write an inverted index to a new directory, one file per roughly `shard_bytes` of text.

    Terms are 64-bit hashes of lowercased words, split on ASCII punctuation and whitespace.
    Null or empty text is indexed as a document with no terms. Every row is a document, including
    duplicates and rows with a null doc_id. Other columns are ignored.
    """

    def count_doc_freqs(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bags = _term_bags(shard)
        return bags.keys, bags.texts_per_key()

    blocks = Blocks.of(id_and_text(documents), shard_bytes)
    shards = map_with_totals(
        blocks, count_doc_freqs, _build_inverted_index, _SHARDS_SCHEMA
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(path)


def search_index(
    spark: SparkSession,
    path: str,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` hits (query_id, rank, doc_id, score) for each query (query_id, text).

    Query terms are deduplicated, and a document must match at least one. Ties are broken by doc_id,
    nulls first. A query with no indexed terms returns no rows, as does an empty index. Each query
    row is evaluated independently, including duplicates and null ids. Other columns are ignored.
    """
    if k < 1 or not 0 <= k1 <= 10 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 between 0 and 10, and b between 0 and 1"
        )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(path)
    max_shard, n_documents, n_words = shards.agg(
        F.max("shard"), F.sum("n_documents"), F.sum("n_words")
    ).first()
    scoring = Bm25(n_documents, n_words / n_documents if n_words else 1.0, k1, b)
    shard_batches = _plan_shard_batches(
        (max_shard or 0) + 1, spark.sparkContext.defaultParallelism
    )
    blocks = _query_blocks(queries, k)

    def search_blocks(block_dfs: list[DataFrame]) -> list[DataFrame]:
        return [
            _search_block(shards, shard_batches, df.toArrow(), scoring, k)
            for df in block_dfs
        ]

    results = run_all(
        spark, [partial(search_blocks, blocks[i::_LANES]) for i in range(_LANES)]
    )
    score = (col("units") / SCORE_UNITS).alias("score")
    hits = reduce(DataFrame.union, chain(*results))
    return hits.select("query_id", col("position").alias("rank"), "doc_id", score)


def _term_bags(rows: Rows) -> Bags:
    slices = [batch["text"] for batch in iter_text_slices([rows], _SLICE_BYTES)]
    bags = [
        word_bags(split_words(pc.utf8_lower(texts), PUNCTUATION_SEPARATORS))
        for texts in slices
    ]
    return merge_bags(bags, [len(texts) for texts in slices])


def _build_inverted_index(shard: pa.Table, corpus_frequencies: np.ndarray) -> pa.Table:
    """Build a shard's index row, numbering documents by length to tighten block-max bounds."""
    bags = _term_bags(shard)
    lengths = np.bincount(bags.rows, bags.counts, len(shard)).astype(np.int64)
    length_order = np.argsort(lengths, kind="stable")
    posting_docs = np.argsort(length_order).astype(np.int32)[bags.rows]
    term_order = np.argsort(bags.codes.astype(np.int64) << 32 | posting_docs)
    arrays = {
        "document_lengths": lengths[length_order],
        "terms": bags.keys,
        "corpus_frequencies": corpus_frequencies,
        "list_lengths": bags.texts_per_key(),
        "posted_documents": posting_docs[term_order],
        "posted_counts": bags.counts[term_order],
    }
    doc_ids = shard["doc_id"].combine_chunks().take(length_order)
    row = {
        "shard": shard["block"][:1],
        "n_documents": [len(shard)],
        "n_words": [int(lengths.sum())],
        "doc_ids": pa.ListArray.from_arrays([0, len(shard)], doc_ids),
    }
    for name, values in arrays.items():
        row[name] = pack_binary(
            values.astype(_ARRAY_DTYPES[name], copy=False), [0, len(values)]
        )
    return pa.table(row)


def _query_blocks(queries: DataFrame, k: int) -> list[DataFrame]:
    """Return query ids and term hashes, split into blocks of bounded size."""

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            bags = _term_bags(batch)
            offsets = lengths_to_offsets(np.bincount(bags.rows, minlength=len(batch)))
            terms = pack_binary(bags.keys[bags.codes], offsets)
            yield batch.drop_columns("text").append_column("terms", terms)

    texts_df = queries.select(
        col("query_id").cast("long"), text_or_empty().alias("text")
    )
    terms_df, metrics = materialize_with_metrics(
        texts_df.mapInArrow(tokenize_queries, "query_id long, terms binary").withColumn(
            "draw", rand(0)
        ),
        weight=F.sum(octet_length("terms") / 8 + 4 * k),
    )
    n_blocks = int((metrics["weight"] or 0) // QUERY_BLOCK_TERMS) + 1
    block_id = floor(col("draw") * n_blocks)
    return [terms_df.filter(block_id == i).drop("draw") for i in range(n_blocks)]


def _encode_queries(
    block: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, the distinct terms, and a ragged array of term indices per query.

    Queries are sorted by the frequency of their most common term. Adjacent queries then tend to
    share a language, and thus the posting lists whose block maxima a shard sums for them together.
    """
    data, offsets = utf8_bytes(block["terms"])
    encoded = pa.array(data.view(np.uint64)).dictionary_encode()
    offsets = offsets // 8
    terms = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    max_term_freqs = np.zeros(len(block), np.int64)
    np.maximum.at(
        max_term_freqs, offsets_to_row_indices(offsets), np.bincount(codes)[codes]
    )
    order = np.argsort(max_term_freqs, kind="stable")
    lengths = np.diff(offsets)[order]
    codes = codes[concat_ranges(offsets[order], lengths)]
    return block["query_id"].take(order), terms, codes, lengths_to_offsets(lengths)


def _plan_shard_batches(shards: int, n_cores: int) -> list[tuple[int, int]]:
    """Return exponentially growing ranges of shard ids, starting with one shard per core."""
    boundaries = [0, n_cores]
    while boundaries[-1] < shards:
        boundaries.append(8 * boundaries[-1])
    return list(pairwise(boundaries))


def _search_block(
    shards: DataFrame,
    waves: list[tuple[int, int]],
    block: pa.Table,
    scoring: Bm25,
    k: int,
) -> DataFrame:
    broadcast_queries = shards.sparkSession.sparkContext.broadcast(
        _encode_queries(block)
    )
    thresholds = np.ones(len(block), np.int64)
    top_hits = None
    for start, stop in waves:
        if top_hits is not None:
            kth_hits = (
                top_hits.filter(col("position") == k).select("query", "units").toArrow()
            )
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["units"].to_numpy()
        shard_batch = shards.filter(col("shard").between(start, stop - 1))
        hits = _search_shards(shard_batch, broadcast_queries, thresholds, scoring, k)
        hits = hits if top_hits is None else hits.union(top_hits.drop("position"))
        top_hits = materialize(
            top_n_per_group(hits, ["query"], [desc("units"), "doc_id"], k)
        )
    broadcast_queries.destroy()
    return top_hits


def _search_shards(
    shards: DataFrame, queries: Broadcast, thresholds: np.ndarray, scoring: Bm25, k: int
) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> pa.Table:
        query_ids, terms, codes, offsets = queries.value
        arrays = {
            name: unpack_binary(shard[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        index = scoring.shard_index(arrays)
        doc_ids = shard["doc_ids"].flatten()
        tiebreak_keys = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        term_indices = (
            pc.index_in(terms, pa.array(arrays["terms"])).fill_null(-1).to_numpy()
        )
        results = [np.zeros((2, 0), np.int64)]
        for doc_indices, scores in index.search_each(
            term_indices[codes], offsets, k, thresholds
        ):
            if len(doc_indices) > k:
                top_k = np.lexsort((tiebreak_keys[doc_indices], -scores))[:k]
                doc_indices = doc_indices[top_k]
                scores = scores[top_k]
            results.append((doc_indices, scores))
        doc_indices, quantized_scores = map(np.concatenate, zip(*results, strict=True))
        query_indices = np.repeat(
            np.arange(len(thresholds)), [len(hits) for hits, _ in results[1:]]
        )
        return pa.table(
            {
                "query": query_indices.astype(np.int32),
                "query_id": query_ids.take(query_indices),
                "doc_id": doc_ids.take(doc_indices),
                "units": quantized_scores,
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                release_memory()
                yield from search_shard(batch.slice(i, 1)).to_batches()

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)
