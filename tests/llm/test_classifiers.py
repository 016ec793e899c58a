"""Tests for the language and toxicity classifiers, using synthetic languages and insults."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.llm import words
from martwright.llm.language_id import OneVsOneClassifier, fit_language_identifier
from martwright.llm.svm import solve_svm
from martwright.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

LABELLED = "text string, lang string"
LABELS = "doc_id long, toxic int"
# The first three differ in one syllable only; "xx" is in no known language family.
SYLLABLES = {
    "da": "og de ik ke hv ej",
    "no": "og de ik ke hv kj",
    "sv": "og de ik ke hv är",
    "it": "zi one gli che la di",
    "xx": "щу жа ны ко",
}


def generate_language_text(rng: random.Random, lang: str, num_words: int = 40) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def evaluate_column(spark, column_fn, texts) -> list:
    df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", column_fn(col("text"))
    )
    return [value for _, value in sorted(df.collect())]


def test_distinguishes_languages_within_a_family(any_plan):
    rng = random.Random(1)
    rows = [
        (generate_language_text(rng, lang), lang)
        for lang in SYLLABLES
        for _ in range(120)
    ]
    rows += [rows[0]] * 2000 + [
        (None, "da"),
        ("123", "zz"),
        (generate_language_text(rng, "it"), None),
    ]
    model = fit_language_identifier(
        with_conflicting_columns(create_df(any_plan, LABELLED, rows)), 90
    )
    assert model.between.sides == [["da", "no", "sv"], ["it"], ["xx"]]

    languages = [*SYLLABLES] * 20
    texts = [generate_language_text(rng, lang).upper() for lang in languages] + [
        generate_language_text(rng, "no", 200_000)
    ]
    predictions = evaluate_column(
        any_plan, model.identify, [*texts, None, "", "12 ?!", "😀"]
    )
    assert [row.lang for row in predictions] == [*languages, "no", *["und"] * 4]
    assert (
        all(0.5 < row.score <= 1 for row in predictions[:-4])
        and predictions[-1].score == 0
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("og", "da")], ("da", 1))]
)
def test_language_identifier_handles_empty_or_single_class_training_data(
    spark, rows, expected
):
    model = fit_language_identifier(create_df(spark, LABELLED, rows))
    assert [tuple(row) for row in evaluate_column(spark, model.identify, ["abc"])] == [
        expected
    ]
    assert evaluate_column(spark, model.identify, []) == []


def test_voting_tie_is_broken_by_smallest_losing_margin():
    winner, margin = OneVsOneClassifier([["a"], ["b"], ["c"]], 0).vote(
        np.array([[0.2, -0.9, 0.7]])
    )
    assert (winner[0], margin[0]) == (1, -0.2)


def test_detects_insults_in_spelling_variants_and_at_end_of_long_text(spark):
    rng = random.Random(2)
    insults = ["", "", "", "", " snarglewump", " you blorfing"]
    documents = [
        (n, generate_text(rng, rng.randint(5, 200)) + insults[n % 6])
        for n in range(100, 1300)
    ]
    labels = [(n, int(n % 6 > 3)) for n, _ in documents]
    labels += [(None, 1), (5, None), (37, 0), (9999, 1)]
    train_df = create_documents_df(
        spark, [*edge_case_documents(), *documents, *documents[:50]]
    )
    model = fit_toxicity(
        train_df,
        with_conflicting_columns(create_df(spark, LABELS, labels * 2)),
        max_examples=900,
    )

    long_text = generate_text(rng, 100_000)
    toxic_texts = [
        "SNARGLEWUMPS!",
        f"{generate_text(rng, 50)} you\nblorfing",
        long_text + " snarglewump" * 5,
    ]
    scores = evaluate_column(
        spark, model.score, [*toxic_texts, long_text, generate_text(rng, 50), "", None]
    )
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * 4
    assert scores[-1] == scores[-2] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_toxicity_model_handles_empty_or_single_class_labels(spark, labels, toxic):
    documents = create_documents_df(spark, [(1, "some words")])
    model = fit_toxicity(documents, create_df(spark, LABELS, labels))
    assert collect_sorted(documents.select(model.score(col("text")) >= 0.5)) == [
        (toxic,)
    ]


@pytest.mark.parametrize("piece", [7, words.PIECE_CHARACTERS])
def test_every_character_ngram_is_counted_once(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE_CHARACTERS", piece)
    text = f" {generate_language_text(random.Random(3), 'sv')} 😀 "
    expected = Counter(
        text[i : i + n] for n in (2, 3, 4) for i in range(len(text) - n + 1)
    )
    _, counts = words.character_ngrams(
        text.upper().replace(" ", "\n\t"), range(2, 5), 32
    )
    assert sorted(counts) == sorted(expected.values())


def test_svm_solver_converges_to_primal_optimum(monkeypatch):
    monkeypatch.setattr("martwright.llm.svm.TOLERANCE", 1e-9)
    rng, cost = np.random.default_rng(1), 0.05
    features = rng.normal(size=(200, 4))
    labels = np.sign(features @ [1, -2, 0, 1] + 0.5 + rng.normal(size=200))
    weights = solve_svm(
        [(np.arange(4), row) for row in features], labels.tolist(), 4, cost
    )
    features = np.column_stack([features, np.ones(200)])
    hinge_loss = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(
        2 * cost * (hinge_loss * labels) @ features, abs=1e-4
    )
