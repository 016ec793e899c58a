"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes ratios.

Implements the NBSVM of Wang and Manning, "Baselines and Bigrams" (ACL 2012): each n-gram's feature
value is the log ratio of its rates in toxic and clean examples. Values are scaled by sublinear term
frequency and divided by the square root of the text length. The length is capped at `LONG_TEXT`
so that padding with clean text cannot mask a toxic passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from martwright.llm.arrays import iter_text_slices, unpack_binary
from martwright.llm.svm import (
    Featurizer,
    confidence,
    fit_svms,
    decision_function,
    sparse_vector,
)
from martwright.llm.text import id_and_text, text_or_empty
from martwright.llm.words import character_ngrams
from martwright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_step,
)

NGRAM_SIZES = range(4, 9)
MAX_EXAMPLES = 30_000
MAX_FEATURES = 4096
# Larger samples are split across several tasks and the resulting weights are averaged.
EXAMPLES_PER_TASK = 4000
# Minimum log-likelihood ratio for selecting an n-gram as a feature. Without this threshold, long
# texts accumulate spurious features and score as toxic. With very few examples, the threshold
# drops to a fraction of the top n-gram's log-likelihood ratio.
MIN_EVIDENCE, SHARE_OF_BEST = 9.0, 0.7
COST = 20.0
# Lower and upper bounds, in characters, on the text length used for length normalisation.
SHORT_TEXT, LONG_TEXT = 1000, 4000

# N-grams are 32-bit hashes. The first counting pass buckets them by this many high bits.
_BUCKET_BITS = 22
_BUCKET_PARTS = 64
_COUNTS_SCHEMA = "ngram long, clean long, toxic long"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios and the fitted SVM weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1; 0.5 or more means toxic. Null is treated as empty."""

        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            featurize = _make_featurizer(self.ngrams, self.ratios)
            return pa.array(
                confidence(decision_function(texts, featurize, self.weights)[:, 0])
            )

        return score_batch(text_or_empty(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on up to `max_examples` documents labelled in `labels` (doc_id, toxic).

    Documents are sampled by a hash of doc_id. Rows with a null id or label are excluded, an id with
    both labels counts as toxic, and identical texts are deduplicated. Null text is treated as
    empty. With no toxic examples, every text scores below 0.5. Other columns are ignored.
    """
    with scratch_step(documents.sparkSession):
        examples, metrics = materialize_with_metrics(
            _sample_examples(documents, labels, max_examples),
            toxic=count_if("positive"),
            texts=count("*"),
        )
        if not metrics["toxic"]:
            return ToxicityModel(np.zeros(0, int), np.zeros(0), np.full((1, 1), -1.0))
        ngrams, ratios = _select_ngram_features(examples, max_features)
        vector = sparse_vector(col("text"), _make_featurizer(ngrams, ratios))
        num_tasks = -(-metrics["texts"] // EXAMPLES_PER_TASK)
        sharded = examples.withColumns(
            {"problem": pmod("draw", lit(num_tasks)), "vector": vector}
        )
        weights = fit_svms(sharded, num_tasks, len(ngrams), COST * num_tasks)
        return ToxicityModel(ngrams, ratios, weights.mean(axis=1, keepdims=True))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = id_and_text(documents)
    sampled_labels = materialize(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("positive"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("positive").alias("positive"))
        .withColumn("draw", xxhash64("text"))
    )


def _select_ngram_features(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most strongly associated with the label, and their log-count ratios.

    Counts hash buckets in fixed-size arrays first, then counts only the n-grams in the top buckets.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in iter_text_slices(batches):
            for text, is_toxic in zip(
                batch["text"], batch["positive"].to_pylist(), strict=True
            ):
                counts[int(is_toxic)][_bucket(_ngrams(text.as_py())[0])] += 1
        for part, part_counts in enumerate(np.split(counts, _BUCKET_PARTS, axis=1)):
            yield pa.record_batch({"part": [part], "counts": [part_counts.tobytes()]})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << _BUCKET_BITS) // _BUCKET_PARTS), np.int64)
        for batch in batches:
            first_bucket = batch["part"][0].as_py() * counts.shape[1]
            counts += (
                unpack_binary(batch["counts"], np.int32)
                .reshape(-1, *counts.shape)
                .sum(axis=0)
            )
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [first_bucket + nonzero, *counts[:, nonzero]], ["ngram", "clean", "toxic"]
        )

    sums = {label: F.sum(label).alias(label) for label in ("clean", "toxic")}
    parts = examples.mapInArrow(count_buckets, "part long, counts binary").groupBy(
        "part"
    )
    bucket_counts, totals = materialize_with_metrics(
        parts.applyInArrow(merge_counts, _COUNTS_SCHEMA), **sums
    )
    buckets, _ = _select_top_ngrams(bucket_counts, totals, limit)
    filter_ngrams = _make_bucket_filter(buckets)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            text_ngrams = [filter_ngrams(text.as_py())[0] for text in batch["text"]]
            toxic = np.repeat(
                np.asarray(batch["positive"], int), [len(row) for row in text_ngrams]
            )
            columns = [np.concatenate(text_ngrams).astype(int), 1 - toxic, toxic]
            yield pa.record_batch(columns, ["ngram", "clean", "toxic"])

    ngram_counts = (
        examples.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("ngram")
        .agg(*sums.values())
    )
    return _select_top_ngrams(ngram_counts, totals, limit)


def _select_top_ngrams(
    counts: DataFrame, totals: dict, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    class_sizes = {label: (total or 0) + 1 for label, total in totals.items()}
    priors = {
        label: size / sum(class_sizes.values()) for label, size in class_sizes.items()
    }

    def llr_term(label: str) -> Column:
        expected = (col("clean") + col("toxic")) * priors[label]
        return zeroifnull(col(label) * log(col(label) / expected))

    def log_rate(label: str) -> Column:
        return log((col(label) + 2 * priors[label]) / class_sizes[label])

    top_ngrams = (
        counts.withColumn("evidence", llr_term("clean") + llr_term("toxic"))
        .orderBy(desc("evidence"), "ngram")
        .limit(limit)
        .select(
            "ngram", "evidence", (log_rate("toxic") - log_rate("clean")).alias("ratio")
        )
        .toArrow()
    )
    ngrams, llr_scores, ratios = (column.to_numpy() for column in top_ngrams.columns)
    is_significant = llr_scores >= min(
        MIN_EVIDENCE, SHARE_OF_BEST * llr_scores.max(initial=0)
    )
    return ngrams[is_significant], ratios[is_significant]


def _make_featurizer(ngrams: np.ndarray, ratios: np.ndarray) -> Featurizer:
    filter_ngrams = _make_bucket_filter(_bucket(ngrams))
    sort_order = np.argsort(ngrams)
    vocabulary = np.append(ngrams[sort_order], 1 << 32)

    def featurize(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        candidates, counts = filter_ngrams(text)
        indices = vocabulary.searchsorted(candidates)
        in_vocabulary = vocabulary[indices] == candidates
        features = sort_order[indices[in_vocabulary]]
        length = min(max(len(text or ""), SHORT_TEXT), LONG_TEXT)
        return (
            features,
            ratios[features] * (1 + np.log(counts[in_vocabulary])) / length**0.5,
        )

    return featurize


def _make_bucket_filter(buckets: np.ndarray) -> Featurizer:
    """Build a function that returns a text's n-grams in `buckets`, along with their counts."""
    bitmap = np.zeros(1 << (_BUCKET_BITS - 3), np.uint8)
    np.bitwise_or.at(bitmap, buckets >> 3, (1 << (buckets & 7)).astype(np.uint8))

    def filter_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = _ngrams(text)
        bucket = _bucket(ngrams)
        matches = np.flatnonzero((bitmap.take(bucket >> 3) >> (bucket & 7)) & 1 == 1)
        return ngrams[matches], counts[matches]

    return filter_ngrams


def _ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    return character_ngrams(text, NGRAM_SIZES, 32)


def _bucket(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> (32 - _BUCKET_BITS)
