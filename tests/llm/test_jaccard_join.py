"""Compare the Jaccard similarity join with a brute-force all-pairs implementation."""

import random
from itertools import combinations

import pytest

from martwright.llm import jaccard_join
from martwright.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted


def shingles(text, width) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(documents, width, percent) -> list[tuple]:
    sets = [shingles(text, width) for _, text in documents]
    clusters = [{row} for row in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        is_match = overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        )
        if is_match and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    ids = [doc_id for doc_id, _ in documents]
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            min({ids[row] for row in cluster} - {None}, default=None),
            len(cluster),
        )
        for doc_id, shingle_set, cluster in zip(ids, sets, clusters, strict=True)
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate groups of lightly edited texts, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length, max_edits in [(8, 1), (40, 2), (90, 3), (2500, 60)]:
        variants = [generate_text(rng, length, 300)]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(1, max_edits))
            )
        texts += variants
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_components_match_brute_force(any_plan, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 8)
    documents = [
        *edge_case_documents(),
        *enumerate(generate_near_duplicates(width), start=100),
    ]
    actual = jaccard_components(
        create_documents_df(any_plan, documents), width, percent
    )
    assert collect_sorted(actual) == brute_force_clusters(documents, width, percent)


def test_small_sketches_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SKETCH_WORDS", 1)
    documents = list(enumerate(generate_near_duplicates(seed=9)))
    actual = jaccard_components(create_documents_df(spark, documents), 5, 90)
    assert collect_sorted(actual) == brute_force_clusters(documents, 5, 90)


def test_pairs_and_membership_cover_all_matches_with_exact_similarity(spark):
    texts = generate_near_duplicates(seed=5)
    pairs, membership = jaccard_pairs(
        create_documents_df(spark, list(enumerate(texts)))
    )
    similarity = {(a, b): jaccard for a, b, jaccard in pairs.collect()}
    sets = [shingles(text, 5) for text in texts]
    set_id_by_doc = dict(membership.collect())
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(sets[i] & sets[j])
        expected = overlap / (len(sets[i]) + len(sets[j]) - overlap)
        a, b = sorted([set_id_by_doc.get(i, -1), set_id_by_doc.get(j, -2)])
        assert (1 if a == b else similarity.get((a, b))) == (
            expected if expected >= 0.8 else None
        )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(41)]
    texts = [words[:17], words[:20], words[21:37], words[21:40]]
    documents = create_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert collect_sorted(jaccard_components(documents, 1, 85), "component_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_linked_pairs = jaccard_join._linked_pairs

    def linked_pairs_spy(pairs, *args):
        pair_counts.append(pairs.rows.count())
        return original_linked_pairs(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_linked_pairs", linked_pairs_spy)
    text = generate_text(random.Random(3), 200)
    documents = create_documents_df(
        spark, [(row, f"{text} page {row}") for row in range(3000)]
    )
    assert collect_sorted(
        jaccard_components(documents).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 2 * 3000


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  B"),
        (None, "a b"),
        (3, "c"),
        (4, None),
        (5, None),
    ]
    documents = create_documents_df(spark, [*rows, (None, "d"), (None, "d")])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [(None, "d"), (2, "a b"), (3, "c"), (4, None), (5, None)]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input_and_blank_documents(spark):
    assert jaccard_components(create_documents_df(spark, [])).isEmpty()
    blank_df = create_documents_df(spark, [(1, None), (2, " ")])
    assert collect_sorted(jaccard_components(blank_df)) == [(1, 0, 1, 1), (2, 0, 2, 1)]
