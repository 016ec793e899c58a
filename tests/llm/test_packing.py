"""Test that sequence packing keeps every token once and follows the sum-of-squares heuristic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from martwright.llm import packing
from martwright.llm.packing import (
    SequencePacker,
    Piece,
    best_fill_level,
    pack_documents,
    to_sequences,
)
from tests.llm.corpora import create_documents_df, edge_case_documents


def get_fill_levels(sizes, capacity, min_gap) -> list[int]:
    packer = SequencePacker(capacity, min_gap)
    for size in sizes:
        packer.add(Piece(0, size, 0, np.zeros(size, np.int32)))
    packer.close_all()
    return [window.level for window in packer.take_closed()]


@pytest.mark.parametrize(("capacity", "min_gap"), [(1024, 32), (64, 1)])
def test_every_token_is_packed_exactly_once(spark, token_ids, capacity, min_gap):
    documents = edge_case_documents()
    pieces = pack_documents(
        create_documents_df(spark, documents), capacity, min_gap
    ).collect()
    expected = Counter()
    for doc_id, text in documents:
        ids = token_ids(text)
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual, fill_levels = Counter(), defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        assert piece.length == len(piece.ids) > 0
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        fill_levels[piece.sequence_id] += piece.length
        doc_key = (piece.doc_id, piece.doc_tokens)
        actual.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(piece.ids, piece.start)
        )
    assert actual == expected
    assert max(fill_levels.values()) == capacity


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    pieces = (
        pack_documents(create_documents_df(spark, edge_case_documents()))
        .coalesce(1)
        .collect()
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_to_sequences_concatenates_pieces_in_order(spark, token_ids):
    texts = {1: "one", 2: "two words", 3: "and three more"}
    pieces = pack_documents(create_documents_df(spark, list(texts.items())).coalesce(1))
    [sequence] = to_sequences(pieces).collect()
    parts = [token_ids(texts[doc_id]) for doc_id in sequence.doc_ids]
    assert (sequence.ids, sequence.lengths) == (
        sum(parts, []),
        [len(part) for part in parts],
    )


def test_best_fill_level_minimizes_sum_of_squares():
    rng, capacity = np.random.default_rng(1), 12
    for size in rng.integers(1, capacity + 1, 500).tolist():
        level_counts = np.pad(rng.integers(0, 4, capacity - 1), 1)
        costs = {}
        for level in range(capacity - size + 1):
            if level == 0 or level_counts[level]:
                updated_counts = level_counts.copy()
                updated_counts[[level, level + size]] += [-1, 1]
                costs[level] = (int((updated_counts[1:-1] ** 2).sum()), -level)
        assert best_fill_level(level_counts, size) == min(costs, key=costs.get)


def test_packing_is_efficient_without_splitting():
    sizes = np.random.default_rng(2).integers(1, 70, 20_000).tolist()
    assert sum(sizes) / (100 * len(get_fill_levels(sizes, 100, min_gap=100))) > 0.995


def test_equal_pieces_over_half_capacity_pack_without_padding(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 50)
    assert get_fill_levels([60] * 500, 100, min_gap=10) == [100] * 300


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()
