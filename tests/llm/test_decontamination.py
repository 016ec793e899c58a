"""Compare winnowing-based decontamination with a brute-force n-gram search."""

import random
import re

import pytest

from martwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    WORD,
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text) -> tuple[str, ...]:
    return tuple(re.findall(WORD, (text or "").encode().lower().decode()))


def brute_force_contamination(documents, items, width) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + width], set()).add(item_id)
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        rows.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return sort_rows(rows)


@pytest.mark.parametrize(("width", "vocabulary"), [(10, 4), (7, 300)])
def test_contamination_matches_brute_force(any_plan, width, vocabulary):
    rng = random.Random(width)
    texts = [
        generate_text(rng, length, vocabulary) for length in [*range(5, 14), 30, 30]
    ]
    items = [
        *enumerate([*texts, texts[-1], None, "", "?!", "ONE", "école İ"]),
        (None, "w1 w9 w2"),
    ]
    documents = edge_case_documents()
    for doc_id in range(100, 300):
        words = rng.choice(texts).split()
        start = rng.randrange(3)
        excerpt = rng.choice([" ", ",\n", "_"]).join(
            words[start : start + rng.randint(6, 14)]
        )
        prefix = generate_text(rng, doc_id % 7)
        suffix = generate_text(rng, doc_id % 3)
        documents.append((doc_id, f"{prefix} {excerpt.upper()} {suffix}"))
    benchmark = with_conflicting_columns(create_df(any_plan, ITEMS_SCHEMA, items * 2))
    actual = find_contamination(
        create_documents_df(any_plan, documents), benchmark, width
    )
    assert collect_sorted(actual.drop("spans")) == brute_force_contamination(
        documents, items, width
    )


def test_merges_overlapping_matches_and_drops_contaminated_documents(spark):
    rows = [(1, "x a b c d x b c d"), (1, "a b x"), (None, "a b c"), (None, None)]
    documents = create_documents_df(spark, rows)
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d")])
    [actual] = (
        find_contamination(documents, benchmark, 3).filter("n_words = 9").collect()
    )
    assert [tuple(span) for span in actual.spans] == [(1, 5), (6, 9)]
    clean_df = drop_contaminated(documents, benchmark, 3)
    assert clean_df.columns == documents.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [(None, None), (1, "a b x")]


def test_empty_tables(spark):
    rows, empty = [(1, "a b")], []
    actual = find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, empty)
    )
    assert collect_sorted(actual) == [(1, 2, 0, [], [])]
    assert find_contamination(
        create_documents_df(spark, empty), create_df(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
