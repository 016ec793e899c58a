"""An exact Jaccard self-join on word shingles using vertical partitioning.

All shingles are sorted into one global order, rarest first, which is split into fragments of
equal volume, as in Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics" (ICDE 2017). A pair's overlap is computed per fragment and then summed.

Candidate pairs are pruned without false negatives:

- A shingle unique to one document cannot overlap, so it is not stored, and a document with too
  many unique shingles is pruned immediately. Identical sets are deduplicated into one node.
- Prefix filtering: two similar sets share a shingle in their prefixes under the global order, so
  candidates come from the *posting list* of nodes that have a shingle in their prefix. Upper bounds
  on the overlap prune them further.
- A posting list is not expanded into all pairs. Its members are first compared with one central
  member, and after that only pairs that are not yet connected are checked.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from martwright.llm.arrays import to_list_array, lengths_to_offsets
from martwright.llm.corpus_counts import Blocks, map_with_totals
from martwright.llm.lookups import Lookup
from martwright.llm.text import id_and_text, row_key
from martwright.llm.words import Bags, shingle_bags, split_words
from martwright.operators.components import component_roots
from martwright.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
FRAGMENTS = 8
# To limit skew, long posting lists are split across tasks in tiles of about this many members.
TILE_MEMBERS = 256

_SKETCH_WORDS = 8
_SETS_SCHEMA = "doc_id long, text_hash long, size long, digest binary, shared array<long>, sketch array<long>"


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each document.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set is its distinct
    shingles of `shingle_words` words, or all its words as one shingle if it has fewer. Two
    documents are linked if their Jaccard similarity is at least `min_percent` percent.
    `component_id` is the minimum doc_id in the connected component, including the document's own.
    Shingles are compared by 56-bit hashes.

    A null, empty or blank text has no shingles and is never linked. Duplicate rows are preserved
    and linked like any other copies. A null doc_id can be linked, but is ignored when choosing the
    component_id. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(documents, shingle_words, min_percent).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep one full row per `jaccard_components` component, the one with the lowest doc_id."""
    linked = materialize(
        _assign_components(documents, shingle_words, min_percent).filter(
            "component_size > 1"
        )
    )
    is_first = col("key") == col("first")
    duplicate_keys = Lookup.of(
        linked.filter(is_first).groupBy("key").count().filter("count > 1")
    )
    excluded_keys = (
        linked.filter(~is_first).select("key").union(duplicate_keys.rows.select("key"))
    )

    def filter_by_keys(keys: Lookup, how: str) -> DataFrame:
        hinted_keys = keys.hinted()
        return documents.join(hinted_keys, row_key() == hinted_keys["key"], how)

    unique_docs = filter_by_keys(Lookup.of(excluded_keys.distinct()), "left_anti")
    if duplicate_keys.is_empty:
        return unique_docs
    row_struct = struct(documents["*"]).alias("row")
    duplicate_rows = filter_by_keys(duplicate_keys, "left_semi").select(
        row_key().alias("key"), row_struct
    )
    return unique_docs.union(duplicate_rows.dropDuplicates(["key"]).select("row.*"))


def jaccard_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all linked pairs of distinct sets as (a, b, jaccard), and a document-to-set mapping.

    The mapping has (doc_id, set_id) for each document that may be linked; identical sets share an
    id. Rows are handled as in `jaccard_components`. Prefer that function if you only need groups:
    this result grows quadratically with the size of a near-duplicate group.
    """
    sets, nodes = _build_sets_and_nodes(documents, shingle_words, min_percent)
    postings = materialize(_build_posting_lists(nodes, min_percent)).withColumn(
        "component", col("node")
    )
    candidates = (
        _generate_candidates(postings, postings, min_percent)
        .filter("a < b")
        .select("a", "b")
    )
    pairs = _linked_pairs(
        Lookup.of(candidates.distinct()),
        nodes,
        _fragment_boundaries(nodes),
        min_percent,
    )
    set_ids = Lookup.of(nodes.select("digest", col("node").alias("set_id")))
    doc_to_set = set_ids.attach_to(
        sets.select("doc_id", "digest"), "digest", col("doc_id"), "inner"
    )
    return pairs, doc_to_set.select("doc_id", "set_id")


def _build_sets_and_nodes(
    documents: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Build each row's shingle set, and one numbered node per distinct set that may be linked."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    sets = materialize(_shingle_sets(documents, shingle_words, percent))
    nodes = materialize(
        sets.filter(col("digest").isNotNull())
        .select("digest", "size", "shared", "sketch")
        .dropDuplicates(["digest"])
        .withColumn("node", monotonically_increasing_id())
    )
    return sets, nodes


def _assign_components(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's key and n_shingles, with its component's `first` key and size."""
    sets, nodes = _build_sets_and_nodes(documents, shingle_words, percent)
    rows = sets.select(
        struct("doc_id", "text_hash").alias("key"),
        col("size").alias("n_shingles"),
        "digest",
    )
    node_components = _with_component(
        nodes.select("digest", "node"), _find_component_roots(nodes, percent)
    )
    row_components = Lookup.of(node_components.drop("node")).attach_to(
        rows.filter(col("digest").isNotNull()), "digest", col("key")
    )
    first_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
    component_stats = Lookup.of(
        row_components.groupBy("component").agg(
            first_key, count("*").alias("component_size")
        )
    )
    singletons = rows.filter(col("digest").isNull()).select(
        "key", "n_shingles", "key", lit(1)
    )
    rows_with_stats = component_stats.attach_to(row_components, "component", col("key"))
    return rows_with_stats.select("key", "n_shingles", "first", "component_size").union(
        singletons
    )


def _shingle_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compute each document's set size and, if linkable, its shared shingles in global order."""

    def build_shingles(block: pa.Table) -> Bags:
        return shingle_bags(split_words(block["text"]), shingle_words)

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bags = build_shingles(block)
        return bags.keys, bags.texts_per_key()

    def build_sets(block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        set_columns = _compute_set_columns(
            build_shingles(block), len(block), frequencies, percent
        )
        return pa.table(
            {"doc_id": block["doc_id"], "text_hash": block["text_hash"], **set_columns}
        )

    texts = id_and_text(documents).withColumn("text_hash", row_key()["text_hash"])
    return map_with_totals(
        Blocks.of(texts), count_shingles, build_sets, _SETS_SCHEMA, np.uint32
    )


def _compute_set_columns(
    bags: Bags, texts: int, frequencies: np.ndarray, percent: int
) -> dict:
    """Compute the `size`, `digest`, `shared` and `sketch` columns.

    Each sketch bit is the parity of the number of shared shingles that hash to it.
    """
    sizes = np.bincount(bags.rows, minlength=texts)
    is_shared = (frequencies > 1)[bags.codes]
    n_shared = np.bincount(bags.rows[is_shared], minlength=texts)
    can_link = (sizes > 0) & (100 * n_shared >= percent * sizes)
    shared_indices = np.flatnonzero(is_shared & can_link[bags.rows])
    rows = bags.rows[shared_indices].astype(np.int64)
    codes = bags.codes[shared_indices]

    # The global order sorts shingles by log-scaled frequency, then by hash.
    frequency_buckets = np.minimum(4 * np.log2(frequencies[codes] + 0.5), 127).astype(
        np.int64
    )
    sort_keys = frequency_buckets << 56 | (bags.keys[codes] >> 8).astype(np.int64)

    sketch_indices = (sort_keys >> 6) % _SKETCH_WORDS + (np.cumsum(can_link) - 1)[
        rows
    ] * _SKETCH_WORDS
    sketches = np.zeros(can_link.sum() * _SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(sketches, sketch_indices, 1 << (sort_keys & 63))
    digests = [
        (
            xxhash.xxh3_128_digest(bags.keys[bags.codes[start:stop]])
            if is_linkable
            else None
        )
        for is_linkable, (start, stop) in zip(
            can_link, pairwise(lengths_to_offsets(sizes)), strict=True
        )
    ]
    return {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shared": to_list_array(
            sort_keys[np.lexsort((sort_keys, rows))],
            lengths_to_offsets(n_shared * can_link),
        ),
        "sketch": to_list_array(sketches, lengths_to_offsets(_SKETCH_WORDS * can_link)),
    }


def _find_component_roots(nodes: DataFrame, percent: int) -> Lookup:
    """Return (node, root) for every node linked, directly or transitively, to a lower node id."""
    cuts = _fragment_boundaries(nodes)
    postings = materialize(_build_posting_lists(nodes, percent))

    def merge_components(roots: Lookup | None, pairs: DataFrame) -> Lookup:
        distinct_pairs = Lookup.of(
            pairs.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
        if roots and distinct_pairs.is_empty:
            return roots
        edges = _linked_pairs(distinct_pairs, nodes, cuts, percent).select("a", "b")
        return Lookup.of(component_roots(edges.union(roots.rows) if roots else edges))

    singletons = postings.withColumn("component", col("node"))
    roots = merge_components(
        None,
        _generate_candidates(singletons.filter("node = centre"), singletons, percent),
    )

    # Only probe from members outside the centre's component: every cross-component pair has one.
    labelled = _with_component(
        _with_component(postings, roots), roots, "centre", "home"
    )
    labelled = materialize(
        labelled.withColumn("is_outsider", expr("component != home"))
    )
    best_candidates = materialize(
        _generate_candidates(labelled.filter("is_outsider"), labelled, percent)
        .groupBy("a", "b_component")
        .agg(
            max_by("b", "slack").alias("b"),
            (F.min("b") != F.max("b")).alias("has_more"),
        )
    )
    roots = merge_components(roots, best_candidates)

    # For nodes that still have unchecked candidates in another component, verify them all.
    candidate_roots = _with_component(
        best_candidates.filter("has_more"), roots, "a", "a_root"
    )
    candidate_roots = _with_component(candidate_roots, roots, "b", "b_root")
    unresolved_nodes = Lookup.of(
        candidate_roots.filter("a_root != b_root").selectExpr("a AS node").distinct()
    )
    if unresolved_nodes.is_empty:
        return roots
    labelled = _with_component(labelled, roots)
    probes = labelled.filter("is_outsider").join(
        unresolved_nodes.hinted(), "node", "left_semi"
    )
    return merge_components(roots, _generate_candidates(probes, labelled, percent))


def _build_posting_lists(nodes: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of prefix shingles, with one row per node and posting list.

    `rest` counts the node's shingles from the list's shingle onwards. Lists with identical members
    are deduplicated to the earliest, since it holds their first common shingle. A list's `centre`
    is the member with the smallest fraction of rarer shingles.
    """
    n_shared = size("shared")
    min_overlap = expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    postings = nodes.select(
        "node",
        "size",
        n_shared.alias("n_shared"),
        posexplode(prefix).alias("at", "shingle"),
    ).selectExpr("shingle", "node", "size", "n_shared - at AS rest")
    posting_lists = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("members"),
            bit_xor(xxhash64("node")).alias("signature"),
            F.min("node").alias("least"),
            max_by("node", col("rest") / col("size")).alias("centre"),
        )
        .filter("members > 1")
        .groupBy("members", "signature", "least")
        .agg(
            F.min("shingle").alias("shingle"),
            min_by("centre", "shingle").alias("centre"),
        )
        .select("shingle", "centre", ceil(col("members") / TILE_MEMBERS).alias("tiles"))
    )
    filtered_postings = Lookup.of(posting_lists).attach_to(
        postings, "shingle", col("node"), "inner"
    )
    node_sketches = nodes.select(
        "node", "sketch", (col("size") - n_shared).alias("n_own")
    )
    return filtered_postings.join(node_sketches, "node")


def _generate_candidates(
    probes: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Pair each probe `a` with possible matches `b` in its posting list but another component."""
    a = probes.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1))).alias(
        "a"
    )
    b = postings.withColumn("tile", pmod(F.hash("node"), "tiles")).alias("b")
    sizes = expr("a.size + b.size")
    hamming_sql = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
    )
    sketch_bound = expr(
        f"(a.size + b.size - a.n_own - b.n_own - ({hamming_sql})) div 2"
    )
    may_link = (
        expr("a.shingle = b.shingle AND a.tile = b.tile AND a.component != b.component")
        & (_overlap_margin(least("a.rest", "b.rest").cast("long"), sizes, percent) >= 0)
        & (_overlap_margin(sketch_bound, sizes, percent) >= 0)
    )
    return a.join(b, may_link).select(
        col("a.node").alias("a"),
        col("b.node").alias("b"),
        col("b.component").alias("b_component"),
        _overlap_margin(sketch_bound, sizes, percent).alias("slack"),
    )


def _fragment_boundaries(nodes: DataFrame) -> list[int]:
    """Return the sort keys that split the shared shingles into fragments of similar volume."""
    quantiles = [fragment / FRAGMENTS for fragment in range(1, FRAGMENTS)]
    sort_keys = nodes.select(explode("shared").alias("place"))
    split_points = (
        sort_keys.agg(percentile_approx("place", quantiles, 100)).first()[0] or []
    )
    return sorted({-1, *split_points, np.iinfo(np.int64).max})


def _linked_pairs(
    pairs: Lookup, nodes: DataFrame, cuts: Sequence[int], percent: int
) -> DataFrame:
    """Return the pairs (a, b) whose overlap, summed over all fragments, meets the threshold."""

    def extract_segment(low: int, high: int) -> Column:
        return F.filter(
            "shared", lambda sort_key: (sort_key > low) & (sort_key <= high)
        )

    def explode_segments(side: str) -> DataFrame:
        segments = array([extract_segment(low, high) for low, high in pairwise(cuts)])
        return (
            nodes.join(pairs.hinted(), col("node") == col(side))
            .select("a", "b", "size", posexplode(segments).alias("fragment", "segment"))
            .filter(size("segment") > 0)
            .withColumnsRenamed({"size": f"{side}_size", "segment": f"{side}_segment"})
        )

    partial_overlap = size(array_intersect("a_segment", "b_segment"))
    return (
        explode_segments("a")
        .join(explode_segments("b").hint("merge"), ["fragment", "a", "b"])
        .groupBy("a", "b", (col("a_size") + col("b_size")).alias("sizes"))
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(_overlap_margin(col("overlap"), col("sizes"), percent) >= 0)
        .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
    )


def _overlap_margin(overlap: Column, sizes: Column, percent: int) -> Column:
    """Return a margin that is non-negative exactly when `overlap` meets the Jaccard threshold.

    `sizes` is the sum of the two set sizes.
    """
    return 100 * overlap - percent * (sizes - overlap)


def _with_component(
    rows: DataFrame, roots: Lookup, node_col: str = "node", name: str = "component"
) -> DataFrame:
    """Add column `name` with the component root of `node_col`, defaulting to the node itself."""
    root_lookup = roots._replace(rows=roots.rows.toDF(node_col, "root"))
    rows_with_root = root_lookup.attach_to(rows, node_col, struct(*rows.columns))
    return rows_with_root.withColumn(name, coalesce("root", node_col)).drop("root")
