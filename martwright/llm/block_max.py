"""Vectorized block-max WAND over one shard's inverted index (Ding and Suel, SIGIR 2011).

WAND always advances the posting list of the rarest term, so short lists are fully scanned while
long lists lag behind and only skip forward. This implementation scans all short lists at once,
then applies the algorithm's three checks to arrays of documents instead of one cursor position:

1. A document is a *pivot* if its short-list score plus the maximum impact of each long list meets
   the threshold, which is the k-th best score so far.
2. A pivot is kept if it still meets the threshold using only its own block's long-list maxima.
3. The remaining pivots are scored against the long lists, highest upper bound first, and their
   exact scores raise the threshold for the rest.

Block sizes vary: a document with a high total long-list impact gets its own block, while low-impact
documents share one. This keeps the bounds tight even for queries with hundreds of long lists, so
few lists need a full scan. Block maxima are summed for many queries in one matrix multiplication.

Impacts are integer multiples of 1 / `SCORE_UNITS`, so sums and ties are exact in any order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from martwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    unique_counts,
)

SCORE_UNITS = 1 << 22
MAX_BLOCK_DOCUMENTS = 8
# Posting lists covering more than this fraction of the shard are long and are indexed by document.
LONG_LIST_FRACTION = 1 / 32
# Long lists cost one cell per (document, list), so only the longest that fit this budget qualify.
LONG_CELLS_PER_POSTING = 4

Hits = tuple[np.ndarray, np.ndarray]

_INITIAL_EVALUATIONS = 32
# Documents share a block until their combined weight reaches the document weight at this quantile.
_HEAVY_QUANTILE = 0.995
# Upper bounds are computed in batches of about this many (query, block or list) cells.
_BATCH_CELLS = 1 << 20
# Block maxima are quantized upward so sums fit in this many bits and a float32 holds two exactly.
_BOUND_BITS = 12
_BOUND_LEVELS = (1 << _BOUND_BITS) - 1
# Short lists are stored in pages, which are listed and fetched in batches that fit the CPU cache.
_PAGE_POSTINGS = 8
_LISTED_PAGES = 1 << 14
_FETCHED_PAGES = 1 << 11


class ShardIndex:
    """Inverted index for a shard, built from list lengths, documents and impacts in term order."""

    def __init__(
        self, size: int, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ):
        long_terms = np.flatnonzero(lengths > LONG_LIST_FRACTION * size)
        max_lists = min(
            LONG_CELLS_PER_POSTING * len(documents) // size, _BOUND_LEVELS // 2
        )
        long_terms = np.sort(
            long_terms[np.argsort(-lengths[long_terms], kind="stable")[:max_lists]]
        )
        self._long_number = np.full(len(lengths), -1, np.int16)
        self._long_number[long_terms] = np.arange(len(long_terms))
        is_short = self._long_number < 0
        short_mask = np.repeat(is_short, lengths)
        impacts = impacts.astype(np.int32, copy=False)
        self._long = _LongPostingLists(
            size, lengths[long_terms], documents[~short_mask], impacts[~short_mask]
        )
        slots = self._long.blocks.slot_of[documents[short_mask]]
        self._short = _ShortPostingLists(
            size, lengths * is_short, slots, impacts[short_mask]
        )
        self.evaluated = 0

    def search(self, terms: np.ndarray, k: int, threshold: int) -> Hits:
        """Return the top `k` documents that meet `threshold` and their scores, including ties."""
        return next(
            self.search_each(
                terms, lengths_to_offsets([len(terms)]), k, np.array([threshold])
            )
        )

    def search_each(
        self, terms: np.ndarray, offsets: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Run `search` on each row of a ragged array of distinct terms; negative means unknown."""
        batch_size = max(_BATCH_CELLS // self._long.cells_per_query, 1)
        for start in range(0, len(thresholds), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            term_ids = terms[batch_offsets[0] : batch_offsets[-1]]
            count = len(batch_offsets) - 1
            query_ids = offsets_to_row_indices(batch_offsets)[term_ids >= 0]
            term_ids = term_ids[term_ids >= 0]
            partial_scores = self._short.advance(
                term_ids, query_ids.searchsorted(np.arange(count + 1))
            )
            list_ids = self._long_number.take(term_ids)
            (long_indices,) = (list_ids >= 0).nonzero()
            maxima = self._long.maxima(
                count, query_ids.take(long_indices), list_ids.take(long_indices)
            )
            for threshold in thresholds[start : start + batch_size].tolist():
                yield self._best(next(partial_scores), *next(maxima), k, threshold)

    def _best(
        self,
        partial_scores: np.ndarray,
        long_list_ids: np.ndarray,
        max_long_score: int,
        block_bounds: np.ndarray,
        k: int,
        threshold: int,
    ) -> Hits:
        slots = scores = np.zeros(0, np.int64)
        if (
            max_long_score < threshold
            and partial_scores.max() < threshold - max_long_score
        ):
            return slots, scores
        upper_bounds = self._long.blocks.by_slot(block_bounds)
        upper_bounds += partial_scores
        (pivots,) = (upper_bounds >= threshold).nonzero()
        if max_long_score < threshold:
            pivots = pivots[partial_scores.take(pivots) >= threshold - max_long_score]

        batch_size = max(_INITIAL_EVALUATIONS, k)
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots.take(
                    upper_bounds.take(pivots).argpartition(-batch_size)
                )
            pivots, batch = pivots[:-batch_size], pivots[-batch_size:]
            exact_scores = partial_scores.take(batch) + self._long.skip_to(
                batch, long_list_ids
            )
            slots = np.concatenate([slots, batch])
            scores = np.concatenate([scores, exact_scores])
            if len(scores) >= k:
                threshold = max(threshold, np.sort(scores)[-k])
            pivots = pivots[upper_bounds.take(pivots) >= threshold]
            batch_size *= 8
        self.evaluated += len(scores)
        is_hit = scores >= threshold
        return self._long.blocks.document_in.take(slots[is_hit]), scores[is_hit]


class _DocumentBlocks:
    """Blocks of similarly weighted documents, largest block first, with a *slot* per document.

    Slots hold the first document of each block, then each block's second (if any), and so on.
    """

    def __init__(self, weights: np.ndarray):
        order = np.argsort(weights, kind="stable")
        capacities = np.quantile(weights, _HEAVY_QUANTILE) // np.maximum(
            weights[order], 1
        )
        _, sizes = unique_counts(
            np.floor(np.cumsum(1 / capacities.clip(1, MAX_BLOCK_DOCUMENTS)))
        )
        sizes = np.sort(sizes)[::-1]
        positions_in_block = concat_ranges(np.zeros_like(sizes), sizes)
        self.count = len(sizes)
        self.document_in = order[np.argsort(positions_in_block, kind="stable")]
        self.slot_of = np.argsort(self.document_in).astype(np.int32)
        self._blocks_per_place = np.bincount(positions_in_block).tolist()

    def by_slot(self, block_values: np.ndarray) -> np.ndarray:
        """Expand per-block values to one value per slot."""
        return np.concatenate(
            [block_values[:num_blocks] for num_blocks in self._blocks_per_place]
        )


class _ShortPostingLists:
    """Posting lists that are fully scanned. Each is padded to a page boundary with zero impacts."""

    def __init__(
        self, size: int, lengths: np.ndarray, slots: np.ndarray, impacts: np.ndarray
    ):
        page_counts = -(-lengths // _PAGE_POSTINGS)
        offsets = lengths_to_offsets(page_counts)
        self._extents = np.column_stack([offsets[:-1], page_counts]).astype(np.int32)
        positions = concat_ranges(offsets[:-1] * _PAGE_POSTINGS, lengths)
        self._pages = np.zeros((offsets[-1], _PAGE_POSTINGS), np.int64)
        self._pages.reshape(-1)[positions] = impacts.astype(np.int64) << 32 | slots
        self._size = size

    def advance(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-slot scores from the short lists for each row of a ragged array of terms."""
        starts, counts = self._extents.take(terms, axis=0).T
        page_offsets = lengths_to_offsets(counts)[offsets]
        for first, stop in pairwise(
            [*run_starts(page_offsets[:-1] // _LISTED_PAGES), len(page_offsets) - 1]
        ):
            term_slice = slice(offsets[first], offsets[stop])
            page_ids = concat_ranges(starts[term_slice], counts[term_slice])
            for start, end in pairwise(
                (page_offsets[first : stop + 1] - page_offsets[first]).tolist()
            ):
                partial_scores = np.zeros(self._size, np.int64)
                for batch_start in range(start, end, _FETCHED_PAGES):
                    page_batch = page_ids[
                        batch_start : min(batch_start + _FETCHED_PAGES, end)
                    ]
                    postings = self._pages.take(page_batch, axis=0).reshape(-1)
                    slots = postings & 0xFFFFFFFF
                    postings >>= 32
                    np.add.at(partial_scores, slots, postings)
                yield partial_scores


class _LongPostingLists:
    """Random-access posting lists: impacts indexed by slot, with per-list and per-block maxima."""

    def __init__(
        self, size: int, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ):
        self.blocks = _DocumentBlocks(np.bincount(documents, impacts, size))
        offsets = lengths_to_offsets(lengths)
        slots = self.blocks.slot_of[documents]
        list_ids = offsets_to_row_indices(offsets)
        self._impacts = np.zeros((size, len(lengths)), np.int32)
        self._impacts[slots, list_ids] = impacts
        self._list_max = np.maximum.reduceat(impacts, offsets[:-1])

        num_pairs = -(-self.blocks.count // 2)
        slot_to_block = self.blocks.by_slot(np.arange(self.blocks.count))
        maxima = np.zeros((len(lengths), 2 * num_pairs), np.int32)
        np.maximum.at(
            maxima.reshape(-1),
            list_ids * (2 * num_pairs) + slot_to_block[slots],
            impacts,
        )
        # Reserve one quantization level for rounding up each list with a posting in the block.
        available_levels = _BOUND_LEVELS - np.count_nonzero(maxima, axis=0)
        self._levels = maxima.sum(axis=0) // available_levels + 1
        self._block_max = np.zeros((len(lengths), num_pairs), np.float32)
        for list_id, block_maxima in enumerate(maxima):
            quantized = np.ceil(block_maxima / self._levels)
            self._block_max[list_id] = quantized[:num_pairs] + quantized[num_pairs:] * (
                1 << _BOUND_BITS
            )
        self.cells_per_query = 2 * num_pairs + len(lengths)

    def maxima(
        self, count: int, query_ids: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield list IDs, summed list maxima and summed block maxima for each of `count` queries."""
        offsets = query_ids.searchsorted(np.arange(count + 1))
        max_scores = np.diff(
            lengths_to_offsets(self._list_max.take(list_ids))[offsets]
        ).tolist()
        query_matrix = np.zeros((count, len(self._list_max)), np.float32)
        query_matrix[query_ids, list_ids] = 1
        (used_lists,) = np.bincount(list_ids).nonzero()
        sums = query_matrix.take(used_lists, axis=1) @ self._block_max.take(
            used_lists, axis=0
        )
        for query_id, (start, stop) in enumerate(pairwise(offsets.tolist())):
            packed_sums = sums[query_id].astype(np.int32)
            quantized = np.concatenate(
                [packed_sums & _BOUND_LEVELS, packed_sums >> _BOUND_BITS]
            )
            yield list_ids[start:stop], max_scores[query_id], quantized * self._levels

    def skip_to(self, slots: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return each slot's total impact across the given posting lists."""
        return self._impacts.take(slots[:, None] * len(self._list_max) + list_ids).sum(
            axis=1
        )
