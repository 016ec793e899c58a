"""Detect benchmark passages in training text using winnowing. No Python runs on executors.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes every word k-gram and keeps the
minimum hash of each sliding window. Identical spans that cover a whole window select the same hash
at the same offset, so no shared span of that length can be missed. Document fingerprints are joined
to the benchmark's, and each match is extended to the full passage and verified word for word.
"""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martwright.llm.lookups import Lookup
from martwright.llm.text import row_key, text_or_empty
from martwright.sources.scratch import materialize

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
PASSAGE_WORDS = 10
# Maximum number of 64-bit rows in the Bloom filter, regardless of the benchmark's size.
BLOOM_FILTER_ROWS = 1 << 20

# A packed hash stores a k-gram's hash in the high bits and its position in the low bits, so taking
# the minimum selects the smallest hash and breaks ties by leftmost position.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Find where each document contains passages from `benchmark` (item_id, text).

    Text is split into words on ASCII punctuation, control characters and space, with A-Z
    lower-cased. A passage is `passage_words` consecutive words of an item, or all words of a
    shorter item.

    Returns doc_id, n_words, n_hit (words inside any matched passage), `spans` (contiguous ranges
    of such words, as zero-based start and stop) and the sorted matching `item_ids`. Null and empty
    texts have no words, in either input. An item with a null id matches but is not listed.
    Duplicate documents and null doc_ids are preserved, and other columns are ignored.
    """
    word_counts, matches = _find_matches(documents, benchmark, passage_words)
    hit_positions = transform(
        collect_set("span"), lambda span: sequence(span[0], span[1] - 1)
    )
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = coalesce("hit_words", F.array())
    return word_counts.join(matches_by_doc, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        _positions_to_spans(hit_positions).alias("spans"),
        coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, preserving all columns."""
    _, matches = _find_matches(documents, benchmark, passage_words)
    contaminated = Lookup.of(matches.select("key").distinct()).hinted()
    return documents.join(contaminated, row_key() == contaminated["key"], "left_anti")


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, passage_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, n_words) per document and (key, span, item_id) per match, from one scan."""
    passages = Lookup.of(_extract_passages(benchmark, passage_words))
    placements = collect_set(struct("lead", "length")).alias("placements")
    fingerprint_index = Lookup.of(passages.rows.groupBy("fingerprint").agg(placements))
    window_sizes = [
        row.window for row in passages.rows.select("window").distinct().collect()
    ]

    candidates = materialize(
        _candidate_fingerprints(
            documents, fingerprint_index.rows, window_sizes, passage_words
        )
    )
    start = col("position") - col("lead")
    # A passage cannot match if it would extend past either end of the document.
    words = when(
        start >= 0, F.slice("context", start - col("context_start") + 1, "length")
    )
    candidate_passages = (
        candidates.filter(col("context").isNotNull())
        .join(fingerprint_index.hinted(), "fingerprint")
        .select("*", inline("placements"))
        .withColumn("words", words)
        .filter(F.size("words") == col("length"))
        .select(
            "key",
            F.array(start, start + col("length")).alias("span"),
            array_join("words", " ").alias("passage"),
        )
    )
    matches = candidate_passages.join(passages.hinted(), "passage").select(
        "key", "span", "item_id"
    )
    return candidates.filter("opens_document").select("key", "n_words"), matches


def _extract_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Return each item's passages, with the first window's fingerprint and its offset (`lead`).

    Passages of short items use the largest power of two that fits as their window size, so
    documents are winnowed at only a few window sizes however many passage lengths there are.
    """
    words = col("words")
    starts = sequence(lit(1), greatest(F.size(words) - passage_words + 1, lit(1)))
    passages = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice(words, "start", passage_words).alias("words"))
        .distinct()
    )
    window_sizes = {
        passage_words,
        *(1 << power for power in range(passage_words.bit_length())),
    }
    window_cases = [
        when(F.size(words) >= size, F.array(lit(size), get(_winnow(words, size), 0)))
        for size in sorted(window_sizes, reverse=True)
    ]
    window_size = col("chosen")[0]
    packed_hash = col("chosen")[1]
    return passages.withColumn("chosen", coalesce(*window_cases)).select(
        "item_id",
        array_join(words, " ").alias("passage"),
        F.size(words).alias("length"),
        window_size.alias("window"),
        _unpack_fingerprint(packed_hash).alias("fingerprint"),
        _unpack_position(packed_hash).alias("lead"),
    )


def _candidate_fingerprints(
    documents: DataFrame,
    fingerprint_index: DataFrame,
    window_sizes: list[int],
    passage_words: int,
) -> DataFrame:
    """Return document fingerprints that may match the benchmark, with their surrounding words.

    Each document's first row is always kept, with null `context` unless it passes the Bloom filter.
    """
    words = col("words")
    fingerprint = col("fingerprint")
    position = col("position")
    bloom_row, mask = _bloom_row_and_mask(fingerprint)
    bloom_filter = fingerprint_index.groupBy(bloom_row.alias("sieve_row")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    packed_hashes = concat(
        _empty_fingerprints(), *(_winnow(words, size) for size in sorted(window_sizes))
    )
    may_match = col("sieve_bits").bitwiseAND(mask) == mask
    is_first_row = zeroifnull("number") == 0
    context_start = greatest(position - passage_words // 2, lit(0))
    context = F.slice(
        words, context_start + 1, position + passage_words - context_start
    )
    return (
        documents.select(row_key().alias("key"), _words().alias("words"))
        .select("*", packed_hashes.alias("marks"))
        .select("key", "words", posexplode_outer("marks").alias("number", "mark"))
        .withColumn("fingerprint", _unpack_fingerprint(col("mark")))
        .withColumn("position", _unpack_position(col("mark")))
        .join(broadcast(bloom_filter), bloom_row == col("sieve_row"), "left")
        .filter(is_first_row | may_match)
        .select(
            "key",
            is_first_row.alias("opens_document"),
            F.size(words).cast("long").alias("n_words"),
            fingerprint,
            position,
            context_start.alias("context_start"),
            when(may_match, context).alias("context"),
        )
    )


def _words() -> Column:
    """Tokenize the text, lower-casing and replacing separators in one pass to avoid a regex."""
    from_chars = string.ascii_uppercase + SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(SEPARATORS)
    return array_remove(
        split(translate(text_or_empty(), from_chars, to_chars), " "), ""
    )


def _winnow(words: Column, window_size: int) -> Column:
    """Return each window's minimum packed hash, deduplicated. k is just over half a window."""
    k = window_size // 2 + 1

    def pack_hash(word_hashes: list[Column], position: Column) -> Column:
        return xxhash64(*word_hashes).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    packed_hashes = _map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), k, pack_hash
    )
    return array_distinct(
        _map_sliding_windows(
            packed_hashes, window_size - k + 1, lambda window, _: reduce(least, window)
        )
    )


def _map_sliding_windows(
    values: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply `combine(window, position)` to each sliding window of `width` array elements."""

    def map_windows(array: Column) -> Column:
        first_elements = F.slice(array, 1, greatest(F.size(array) - width + 1, lit(0)))
        return transform(
            first_elements,
            lambda first, i: combine(
                [first, *(array[i + step] for step in range(1, width))], i
            ),
        )

    # Bind the array to a lambda argument so it is evaluated once rather than once per element.
    return transform(F.array(values), map_windows)[0]


def _empty_fingerprints() -> Column:
    return F.array().cast("array<bigint>")


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return shiftrightunsigned(packed_hash, _POSITION_BITS)


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_POSITION_MASK).cast("int")


def _bloom_row_and_mask(fingerprint: Column) -> tuple[Column, Column]:
    """Return a fingerprint's Bloom filter row and the mask of the two bits it sets there."""

    def bit_mask(value: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), (value % 64).cast("int"))

    mask = bit_mask(fingerprint).bitwiseOR(bit_mask(shiftright(fingerprint, 6)))
    return shiftright(fingerprint, 12) % BLOOM_FILTER_ROWS, mask


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted distinct positions into contiguous (start, stop) spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda value, i: ~get(positions, i + step).eqNullSafe(value + step),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )
