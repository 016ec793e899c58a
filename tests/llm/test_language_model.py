"""Test the language model against reference token counts and probability invariants."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod

from martwright.llm.corpus_counts import Blocks, map_with_totals
from martwright.llm.language_model import score_documents
from martwright.llm.maxent import SLOTS, WEIGHTS_SHAPE, MaxEnt
from martwright.llm.words import split_words, word_bags
from tests.llm.corpora import create_documents_df, edge_case_documents
from tests.support import assert_same_table, create_df, collect_sorted

COUNTS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long"
)


def test_counts_and_base_scores_match_reference(spark):
    documents = edge_case_documents()
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in documents]
    held_out = [doc_id is not None and doc_id % 4 == 1 for doc_id, _ in documents]
    counts = Counter(
        token
        for row, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in row
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected_rows = [
        (
            *(
                doc_id,
                is_held_out,
                len(row),
                sum(token in counts for token in row),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in row
            ),
        )
        for (doc_id, _), row, is_held_out in zip(
            documents, tokens, held_out, strict=True
        )
    ]
    actual = score_documents(
        create_documents_df(spark, documents), pmod("doc_id", 4) == 1
    ).toArrow()
    expected = create_df(
        spark, f"{COUNTS_SCHEMA}, base_score double", expected_rows
    ).toArrow()
    assert_same_table(actual.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_learns_word_order_and_skip_grams(spark):
    rng = random.Random(1)

    def make_text(correlated: bool) -> str:
        pairs = [
            (n, n if correlated else rng.randrange(8))
            for n in rng.choices(range(8), k=30)
        ]
        return " ".join(f"a{a} filler{rng.randrange(200)} b{b}" for a, b in pairs)

    texts = [make_text(True), make_text(False), *(make_text(True) for _ in range(1500))]
    texts.insert(2, " ".join(reversed(texts[0].split())))
    scores = score_documents(
        create_documents_df(spark, list(enumerate(texts))), col("doc_id") < 3
    )
    correlated_score, random_score, reversed_score = (
        row[1] for row in collect_sorted(scores, "doc_id", "score")[:3]
    )
    assert (
        correlated_score > random_score + 20 and correlated_score > reversed_score + 20
    )


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    model = MaxEnt(
        rng.integers(0, 50, SLOTS), rng.normal(size=WEIGHTS_SHAPE).astype(np.float32)
    )
    texts = np.array([[5, 900, slot, 0] for slot in range(SLOTS)], np.uint16)
    scores = model.log10_probabilities(texts.ravel()).reshape(texts.shape)
    assert (10 ** scores[:, 2]).sum() == pytest.approx(1, rel=1e-5)
    assert np.ptp(scores[:, :2], axis=0) == pytest.approx([0, 0], abs=1e-6)


def test_training_does_not_diverge_on_repeated_word():
    model = MaxEnt(np.ones(SLOTS), np.zeros(WEIGHTS_SHAPE, np.float32))
    slots = np.tile(np.array([7] * 99 + [0], np.uint16), 500)
    model.learn(slots, rate=0.15)
    assert model.log10_probabilities(slots).mean() > -0.2


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(SLOTS))
    assert score_documents(create_documents_df(spark, []), lit(False)).isEmpty()


def test_counting_shuffles_texts_only_once(spark):
    def count_doc_frequencies(block: pa.Table):
        bags = word_bags(split_words(block["text"]))
        return bags.keys, bags.texts_per_key()

    texts = spark.range(50).selectExpr("id AS doc_id", "'the w' || id AS text")
    totals = map_with_totals(
        Blocks.of(texts),
        count_doc_frequencies,
        lambda _, n: pa.table({"n": n}),
        "n long",
    )
    assert {row.n for row in totals.collect()} == {1, 50}
    assert "ReusedExchange" in totals._jdf.queryExecution().executedPlan().toString()
