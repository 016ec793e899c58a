"""Train a hashed maximum-entropy language model on a corpus and use it to score documents.

Each of the most frequent words gets a dedicated slot (vocabulary bucket). All other words are
hashed into shared slots by their last two bytes. A word's probability is its slot's probability,
from `maxent`, times its relative frequency within that slot, so the vocabulary is open and grows
with the corpus while the weights stay a fixed size.

Training uses iterative parameter mixing (McDonald et al., 2010). In each round, every task takes
gradient steps on its own split of the tokens, and the weight updates are averaged in a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode

from martwright.llm.arrays import (
    Rows,
    to_list_array,
    pack_binary,
    offsets_to_row_indices,
    iter_text_slices,
    utf8_bytes,
)
from martwright.llm.corpus_counts import Blocks, map_with_totals, most_frequent
from martwright.llm.maxent import END_SLOT, SLOTS, UNSEEN_COUNT, WEIGHTS_SHAPE, MaxEnt
from martwright.llm.text import text_or_empty
from martwright.llm.words import Words, split_words
from martwright.sources.scratch import (
    materialize_with_metrics,
    scratch_path,
    scratch_step,
)

SHORTLIST_SIZE = 767
AVERAGING_ROUNDS = 4
LEARNING_RATE = 0.15

_WEIGHT_PARTS = 512
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double,"
    " vocabulary_share double, score double"
)


class LanguageModel(NamedTuple):
    """A trained model: shortlisted word hashes, per-slot training counts and weights."""

    frequent_words: np.ndarray
    slot_counts: np.ndarray
    weights: np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column,
    n_rounds: int = AVERAGING_ROUNDS,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Train on every token of the documents that are not `held_out`, then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, `score` (the text's
    log10 probability) and `base_score` (the same under a unigram model with add-0.1 smoothing).

    Null or empty text yields only the end token. A null `held_out` is treated as false. Duplicate
    rows and rows with a null doc_id are counted and scored like any other. Without training data,
    all slots are equally likely. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    blocks = Blocks.of(texts)
    model = _train(texts.filter("NOT held_out"), blocks.count, n_rounds, learning_rate)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score(block: pa.Table, counts: np.ndarray) -> pa.Table:
        return _score_block(block, counts, LanguageModel(*broadcast_model.value))

    doc_scores, metrics = materialize_with_metrics(
        map_with_totals(blocks, _count_training_words, score, _SCORES_SCHEMA),
        distinct=F.sum("vocabulary_share"),
    )
    train_tokens = int(model.slot_counts.sum())
    smoothed_total = train_tokens + UNSEEN_COUNT * (round(metrics["distinct"] or 0) + 1)
    return doc_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * float(np.log10(smoothed_total))).alias(
            "base_score"
        ),
        "score",
    )


def _count_training_words(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(rows["text"])
    keys, key_indices = np.unique(words.hashes, return_inverse=True)
    is_training = np.repeat(~np.asarray(rows["held_out"]), np.diff(words.offsets))
    return keys, np.bincount(key_indices[words.codes[is_training]], minlength=len(keys))


def _slots(words: Words, frequent_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's slot ids, including its end token, as a ragged array (values, offsets)."""
    data, offsets = utf8_bytes(words.spellings)
    last_indices = offsets[1:] - 1
    suffixes = (
        data[np.maximum(last_indices - 1, offsets[:-1])].astype(np.uint32) << 8
        | data[last_indices]
    )
    slots = (
        1
        + SHORTLIST_SIZE
        + (suffixes * 0x9E3779B1 >> 16) % (SLOTS - 1 - SHORTLIST_SIZE)
    )
    _, shortlisted, rank = np.intersect1d(
        words.hashes, frequent_words, return_indices=True
    )
    slots[shortlisted] = 1 + rank
    sequence = np.insert(
        slots.astype(np.uint16)[words.codes], words.offsets[1:], END_SLOT
    )
    return sequence, words.offsets + np.arange(len(words.offsets))


def _train(
    texts: DataFrame, n_partitions: int, n_rounds: int, learning_rate: float
) -> LanguageModel:
    spark = texts.sparkSession
    frequent_words = most_frequent(
        texts, _count_training_words, n_partitions, SHORTLIST_SIZE
    )
    weights = np.zeros(WEIGHTS_SHAPE, np.float32)
    with scratch_step(spark):
        path = scratch_path(spark, "slots")
        splits = _encode_training_splits(texts, frequent_words, n_rounds)
        splits.write.partitionBy("exchange").parquet(path)
        splits = spark.read.schema(splits.schema).parquet(path)
        slot_counts = np.zeros(SLOTS, np.int64)
        counts = splits.select(posexplode("counts").alias("slot", "count"))
        for slot, count in counts.groupBy("slot").sum("count").collect():
            slot_counts[slot] = count
        for round_index in range(n_rounds):
            split = splits.filter(col("exchange") == round_index).select("slots")
            weights += _average_weight_update(
                split, slot_counts, weights, learning_rate / np.sqrt(1 + round_index)
            )
    return LanguageModel(frequent_words, slot_counts, weights)


def _encode_training_splits(
    texts: DataFrame, frequent_words: np.ndarray, n_rounds: int
) -> DataFrame:
    """Encode texts as slot ids, dividing each slice of rows into one split per training round."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(batches):
            slots, offsets = _slots(split_words(rows["text"]), frequent_words)
            split_offsets = offsets[np.arange(n_rounds + 1) * len(rows) // n_rounds]
            counts = np.bincount(
                offsets_to_row_indices(split_offsets) * SLOTS + slots,
                minlength=n_rounds * SLOTS,
            )
            yield pa.record_batch(
                {
                    "slots": pack_binary(slots, split_offsets),
                    "counts": to_list_array(counts, np.arange(n_rounds + 1) * SLOTS),
                    "exchange": np.arange(n_rounds),
                }
            )

    schema = "slots binary, counts array<long>, exchange long"
    return texts.select("text").mapInArrow(encode, schema)


def _average_weight_update(
    split: DataFrame, slot_counts: np.ndarray, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train on each partition of `split` and return the token-weighted mean update to `weights`."""
    broadcast_weights = split.sparkSession.sparkContext.broadcast(
        weights.astype(np.float16)
    )
    part_offsets = np.arange(_WEIGHT_PARTS + 1) * weights.size // _WEIGHT_PARTS

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEnt(slot_counts, broadcast_weights.value.astype(np.float32))
        n_tokens = 0
        for batch in batches:
            for value in batch["slots"]:
                slots = np.frombuffer(value.as_py(), np.uint16)
                model.learn(slots, learning_rate)
                n_tokens += len(slots)
        if n_tokens:
            model.weights -= broadcast_weights.value
            yield pa.record_batch(
                {
                    "part": np.arange(_WEIGHT_PARTS),
                    "tokens": np.full(_WEIGHT_PARTS, n_tokens),
                    "change": pack_binary(
                        model.weights.astype(np.float16).ravel(), part_offsets
                    ),
                }
            )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = defaultdict(float)
        token_totals = defaultdict(int)
        for batch in batches:
            for part, n_tokens, update in zip(*batch.columns, strict=True):
                update = np.frombuffer(update.as_buffer(), np.float16).astype(
                    np.float64
                )
                weighted_sums[part.as_py()] += n_tokens.as_py() * update
                token_totals[part.as_py()] += n_tokens.as_py()
        for part, total in token_totals.items():
            mean = (weighted_sums[part] / total).astype(np.float16)
            yield pa.record_batch({"part": [part], "change": [mean.tobytes()]})

    updates = split.mapInArrow(train_partition, "part long, tokens long, change binary")
    part_means = updates.repartition("part").mapInArrow(
        average_updates, "part long, change binary"
    )
    mean_update = np.zeros(weights.size, np.float16)
    for part, update in part_means.collect():
        mean_update[part_offsets[part] : part_offsets[part + 1]] = np.frombuffer(
            update, np.float16
        )
    broadcast_weights.destroy()
    return mean_update.reshape(weights.shape)


def _score_block(
    block: pa.Table, word_counts: np.ndarray, model: LanguageModel
) -> pa.Table:
    words = split_words(block["text"])
    slots, offsets = _slots(words, model.frequent_words)
    key_indices = np.unique(words.hashes, return_inverse=True)[1]
    end_count = model.slot_counts[END_SLOT]
    counts = np.insert(
        word_counts[key_indices][words.codes], words.offsets[1:], end_count
    )
    # Every slot except END_SLOT reserves probability mass for one unseen word.
    in_slot_probs = (
        np.maximum(counts, UNSEEN_COUNT) / (model.slot_counts + UNSEEN_COUNT)[slots]
    )
    in_slot_probs[offsets[1:] - 1] = 1
    slot_log_probs = MaxEnt(model.slot_counts, model.weights).log10_probabilities(slots)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    # A word with count c contributes 1 / c per occurrence, so these sum to the vocabulary size.
    vocabulary_share = sum_per_document(1 / np.maximum(counts, 1)) * ~np.asarray(
        block["held_out"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_document(counts > 0),
            "log_counts": sum_per_document(np.log10(counts + UNSEEN_COUNT)),
            "vocabulary_share": vocabulary_share,
            "score": sum_per_document(slot_log_probs + np.log10(in_slot_probs)),
        }
    )
