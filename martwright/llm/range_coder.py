"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids. Each lane has its own range coder. All lanes share
one model and advance in lockstep, so every NumPy operation codes thousands of ids. The payload
starts with a bitmap of the ids present, and only their ranks are coded, so unused ids cost nothing.

The model starts empty and is never stored: the encoder and decoder both rebuild it from the ids
coded so far each time their count doubles, up to a sixteenth of the block, and once more at a
quarter. It mixes the predictions of orders 2, 1 and 0 by interpolated absolute discounting, so a
context with many distinct successors gives more weight to the lower orders. An id that has an entry
in its context is coded with its interpolated probability. The rest of the range is an escape to the
next lower order.

Order 2 is pruned: a trigram gets an entry only if it occurs at least twice and its context saves
bits. Pruned trigrams are modeled by order 1. Coding starts in the longest matching context, so most
ids take one coding step and the tables stay small.

All arithmetic is integer-valued, so decoding is deterministic across machines.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    unique_counts,
)

ID_BITS = 20
IDS_PER_LANE = 400
# The model is trained on at most this many recent ids, so every total fits in one coder word.
MEMORY_IDS = 1 << 21

_WORD_BITS = 24
_WORD = 1 << _WORD_BITS
_ID_MASK = (1 << ID_BITS) - 1
_PAIR_MASK = (1 << 2 * ID_BITS) - 1
# Each occurrence has weight 4, and a discount of 3 per distinct id goes to the lower orders.
_OCCURRENCE, _DISCOUNT = 4, 3
# Gains are measured on the training ids, so they must exceed the cost by this factor.
_MIN_GAIN_COST_RATIO = 3
_TILE_SIZE = 200
_ENTRY_BITS = 22
_SIGN_BIT = 1 << 63

# Indices of the lanes that code a symbol, or None for all lanes.
Lanes = np.ndarray | None
# A symbol's interval, next context and that context's total, stored together for one memory read.
_TRANSITION_DTYPE = np.dtype(
    [(name, np.int32) for name in ("start", "size", "context", "total")]
)


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress a non-empty array of ids below `vocab_size`, which may be up to `2 ** ID_BITS`."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= 1 << ID_BITS:
        raise ValueError(f"ids must lie in a vocabulary of at most {1 << ID_BITS}")
    grid = _empty_grid(len(ids))
    n_steps, n_lanes = grid[2:].shape
    is_present = np.zeros(vocab_size, bool)
    for chunk in np.array_split(ids, n_steps):
        is_present[chunk.astype(np.int64)] = True
    ranks = np.cumsum(is_present, dtype=np.int32) - 1
    ids_by_lane = np.pad(ids, (0, n_steps * n_lanes - len(ids)), "edge").reshape(
        n_lanes, n_steps
    )
    _transpose(ids_by_lane, grid[2:], ranks)
    encoder = _Encoder(n_lanes, 3 * n_steps)
    for model, rows in _iter_segments(
        grid, np.count_nonzero(is_present), selective=True
    ):
        model.write(encoder, rows)
    return zlib.compress(np.packbits(is_present)) + encoder.finish()


def decompress(
    payload: bytes, count: int, vocab_size: int, legacy: bool = False
) -> np.ndarray:
    """Decode the `count` ids in a `payload` produced by `compress`.

    A `legacy` payload has no bitmap of the ids present, and its model does not prune trigrams.
    """
    alphabet = np.arange(vocab_size, dtype=np.int32)
    if not legacy:
        inflater = zlib.decompressobj()
        is_present = np.unpackbits(
            np.frombuffer(inflater.decompress(payload), "u1"), count=vocab_size
        )
        alphabet = alphabet[is_present.view(bool)]
        payload = inflater.unused_data
    grid = _empty_grid(count)
    decoder = _Decoder(grid.shape[1], payload)
    for model, rows in _iter_segments(grid, len(alphabet), selective=not legacy):
        model.read(decoder, rows)
    ids = np.empty(grid[2:].T.shape, np.int32)
    _transpose(grid[2:], ids, alphabet)
    return ids.ravel()[:count]


def _transpose(source: np.ndarray, target: np.ndarray, id_map: np.ndarray) -> None:
    """Transpose `source` into `target` in cache-sized tiles, mapping values through `id_map`."""
    for top, left in product(*(range(0, size, _TILE_SIZE) for size in source.shape)):
        rows = slice(top, top + _TILE_SIZE)
        columns = slice(left, left + _TILE_SIZE)
        target[columns, rows] = id_map.take(source[rows, columns]).T


def _empty_grid(count: int) -> np.ndarray:
    """Allocate one column per lane and one row per step, after two zero rows of initial context."""
    n_lanes = -(-count // IDS_PER_LANE)
    return np.zeros((2 - (-count // n_lanes), n_lanes), np.int32)


def _iter_segments(
    grid: np.ndarray, vocab_size: int, selective: bool
) -> Iterator[tuple["_Model", np.ndarray]]:
    """Yield each segment's model, trained on earlier rows, and its rows after two context rows."""
    n_steps, n_lanes = grid[2:].shape
    for start, stop in pairwise(
        sorted({n_steps >> shift for shift in (0, 2, *range(4, 32))})
    ):
        history_start = max(start - MEMORY_IDS // n_lanes, 0)
        yield _Model(grid[history_start : start + 2], vocab_size, selective), grid[
            start : stop + 2
        ]


def _pack_trigrams(rows: np.ndarray) -> np.ndarray:
    trigrams = rows[:-2].astype(np.int64)
    for next_ids in (rows[1:-1], rows[2:]):
        trigrams <<= ID_BITS
        trigrams |= next_ids
    return trigrams


class _Encoder:
    """One range encoder per lane, with a 48-bit range that is renormalized a word at a time.

    Integer state is stored as doubles, which are exact for 48 bits and much faster to divide.
    """

    def __init__(self, n_lanes: int, max_symbols: int):
        self._low = np.zeros(n_lanes)
        self._range = np.full(n_lanes, float(_WORD * _WORD))
        self._next_word = np.arange(n_lanes)
        self._words = np.zeros((max_symbols + 1) * n_lanes, "<u4")

    def put(
        self, lanes: Lanes, start: np.ndarray, size: np.ndarray, total: np.ndarray
    ) -> None:
        low = _get_lane_state(self._low, lanes)
        width = _divide_range(_get_lane_state(self._range, lanes), total)
        low += width * start
        width *= size
        (renorm_indices,) = (width < _WORD).nonzero()
        renorm_low = low.take(renorm_indices).astype(np.int64)
        words = (renorm_low >> _WORD_BITS).astype(np.uint32)
        self._words[_advance_word_pointers(self._next_word, lanes, renorm_indices)] = (
            words
        )
        low[renorm_indices] = (renorm_low & (_WORD - 1)) * float(_WORD)
        width[renorm_indices] = width.take(renorm_indices) * _WORD
        self._low, self._range = _set_lane_state(
            self._low, lanes, low
        ), _set_lane_state(self._range, lanes, width)

    def finish(self) -> bytes:
        """Propagate carries and return the deflated per-lane word counts, followed by the words."""
        self._words[self._next_word] = np.ceil(self._low / _WORD)
        lengths = self._next_word // len(self._low) + 1
        words = self._words.reshape(-1, len(lengths))[: lengths.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        stream = words[np.arange(len(words))[:, None] < lengths]
        byte_planes = stream.view("u1").reshape(-1, 4).T[:3]
        return b"".join(
            [zlib.compress(lengths.astype("<u2")), *map(np.copy, byte_planes)]
        )


class _Decoder:
    """Decoder for `_Encoder` output: `peek` locates a symbol in the range, `drop` consumes it."""

    def __init__(self, n_lanes: int, payload: bytes):
        inflater = zlib.decompressobj()
        lengths = np.frombuffer(inflater.decompress(payload), "<u2", n_lanes)
        byte_planes = (
            np.frombuffer(inflater.unused_data, "u1").reshape(3, -1).astype(np.int32)
        )
        words = np.zeros((lengths.max() + 1, n_lanes), np.int32)
        has_word = np.arange(len(words))[:, None] < lengths
        words[has_word] = byte_planes[0] | byte_planes[1] << 8 | byte_planes[2] << 16
        self._words = words.ravel()
        self._code = words[0] * float(_WORD) + words[1]
        self._range = np.full(n_lanes, float(_WORD * _WORD))
        self._next_word = np.arange(2 * n_lanes, 3 * n_lanes)
        self._peeked = (self._code, self._range)

    def peek(self, lanes: Lanes, total: np.ndarray) -> np.ndarray:
        self._peeked = _get_lane_state(self._code, lanes), _divide_range(
            _get_lane_state(self._range, lanes), total
        )
        return np.divide(*self._peeked).astype(np.int64)

    def drop(self, lanes: Lanes, start: np.ndarray, size: np.ndarray) -> None:
        code, width = self._peeked
        code -= width * start
        width *= size
        (renorm_indices,) = (width < _WORD).nonzero()
        word = self._words.take(
            _advance_word_pointers(self._next_word, lanes, renorm_indices)
        )
        code[renorm_indices] = code.take(renorm_indices) * _WORD + word
        width[renorm_indices] = width.take(renorm_indices) * _WORD
        self._code, self._range = _set_lane_state(
            self._code, lanes, code
        ), _set_lane_state(self._range, lanes, width)


def _divide_range(width: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute `width // total` in place."""
    width /= total
    return np.floor(width, out=width)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]` for known-valid indices. Clipping is faster than bounds checking."""
    return table.take(indices, mode="clip")


def _get_lane_state(state: np.ndarray, lanes: Lanes) -> np.ndarray:
    return state if lanes is None else state.take(lanes)


def _set_lane_state(state: np.ndarray, lanes: Lanes, values: np.ndarray) -> np.ndarray:
    if lanes is None:
        return values
    state.put(lanes, values)
    return state


def _select_lanes(lanes: Lanes, indices: np.ndarray) -> np.ndarray:
    return indices if lanes is None else lanes.take(indices)


def _advance_word_pointers(
    word_pointers: np.ndarray, lanes: Lanes, renorm_indices: np.ndarray
) -> np.ndarray:
    """Advance the word pointers of the lanes being renormalized and return their old positions."""
    renorm_lanes = _select_lanes(lanes, renorm_indices)
    positions = word_pointers.take(renorm_lanes)
    word_pointers[renorm_lanes] = positions + len(word_pointers)
    return positions


class _ContextOrder:
    """One order's frequency table: each context has an interval per entry, then one for escape.

    An entry is a (context, next id) pair. Entries are sorted by context.
    """

    def __init__(self, contexts: np.ndarray, sizes: np.ndarray, mass: np.ndarray):
        self.contexts, self.sizes = contexts, sizes
        self.seen = _sum_by_group(contexts, sizes, len(mass))
        self.totals = np.maximum(mass, self.seen + 1)

    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1] - lengths_to_offsets(self.seen).take(
            self.contexts
        )

    def shares(self, entries: np.ndarray) -> np.ndarray:
        """Return the entries' probabilities in fixed point, scaled by `_WORD`."""
        totals = self.totals.take(self.contexts.take(entries))
        return (self.sizes.take(entries) << _WORD_BITS) // totals


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)


def _interpolate_order(
    contexts: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    backoff_probs: np.ndarray,
) -> _ContextOrder:
    """Build an order by interpolating discounted counts with the lower order's `backoff_probs`.

    Occurrences in `context_counts` that no entry covers go entirely to the backoff mass.
    """
    discounted_counts = _OCCURRENCE * counts - _DISCOUNT
    mass = _OCCURRENCE * context_counts
    backoff_mass = mass - _sum_by_group(contexts, discounted_counts, len(mass))
    backoff_counts = (
        backoff_mass.take(contexts) * backoff_probs + _WORD // 2
    ) >> _WORD_BITS
    return _ContextOrder(contexts, discounted_counts + backoff_counts, mass)


class _Triples(NamedTuple):
    """Trigram counts for order 2. Bigrams are identified by their entry index in order 1."""

    # Per context: its bigram and the number of times any id followed it.
    first_pairs: np.ndarray
    visits: np.ndarray
    # Per trigram: its context, count and suffix bigram.
    contexts: np.ndarray
    counts: np.ndarray
    last_pairs: np.ndarray

    @classmethod
    def among(
        cls, trigrams: np.ndarray, counts: np.ndarray, bigrams: np.ndarray, least: int
    ) -> "_Triples":
        """Select trigrams with a count of `least` or more. The rest only count toward `visits`."""
        prefixes = trigrams >> ID_BITS
        run_offsets = np.append(run_starts(prefixes), len(prefixes))
        (frequent,) = (counts >= least).nonzero()
        used_contexts, contexts = _factorize_sorted(
            offsets_to_row_indices(run_offsets).take(frequent)
        )
        starts = run_offsets.take(used_contexts)
        stops = run_offsets.take(used_contexts + 1)
        cum_counts = lengths_to_offsets(counts)
        prefix_bigrams = _find_indices(bigrams, prefixes.take(starts))
        context_counts = cum_counts[stops] - cum_counts[starts]
        suffix_bigrams = bigrams.searchsorted(trigrams.take(frequent) & _PAIR_MASK)
        return cls(
            prefix_bigrams,
            context_counts,
            contexts,
            counts.take(frequent),
            suffix_bigrams,
        )

    def within(self, context_mask: np.ndarray) -> "_Triples":
        """Filter to the contexts selected by `context_mask`."""
        (indices,) = context_mask.take(self.contexts).nonzero()
        used_contexts, contexts = _factorize_sorted(self.contexts[indices])
        context_fields = self.first_pairs[used_contexts], self.visits[used_contexts]
        return _Triples(
            *context_fields, contexts, self.counts[indices], self.last_pairs[indices]
        )

    def mixed_with(self, order1: _ContextOrder) -> _ContextOrder:
        return _interpolate_order(
            self.contexts, self.counts, self.visits, order1.shares(self.last_pairs)
        )

    def save_bits(self, order1: _ContextOrder) -> np.ndarray:
        """Return a mask of contexts whose gain over order 1 clearly exceeds their escape cost."""
        backoff_probs = order1.shares(self.last_pairs)
        order = _interpolate_order(
            self.contexts, self.counts, self.visits, backoff_probs
        )
        gain = _fixed_point_log2(order.sizes << _WORD_BITS) - _fixed_point_log2(
            order.totals.take(self.contexts) * backoff_probs
        )
        escape_sizes = order.totals - order.seen
        cost = escape_sizes * (
            _fixed_point_log2(order.totals) - _fixed_point_log2(escape_sizes)
        )
        return (
            _sum_by_group(self.contexts, order.sizes * gain, len(cost))
            > _MIN_GAIN_COST_RATIO * cost
        )


def _fixed_point_log2(values: np.ndarray) -> np.ndarray:
    """Approximate 1024 * log2 plus a constant from float64 bits, identically on every machine."""
    return values.astype(np.float64).view(np.int64) >> 42


class _Model:
    """An n-gram model of the ids coded so far, stored as transitions between contexts.

    Context 0 is order 0, followed by one context per id and then the order-2 contexts. Symbol i is
    entry i of the concatenated orders, followed by one escape symbol per context. An entry
    transitions to the longest context ending in its id, and an escape to the next shorter context.
    """

    def __init__(self, history: np.ndarray, vocab_size: int, selective: bool):
        trigrams, counts = unique_counts(_pack_trigrams(history))
        # Lower orders use continuation counts (distinct contexts per id), not raw frequencies.
        bigrams, bigram_counts = _count_suffix_bigrams(trigrams, vocab_size)
        ids = np.arange(vocab_size)
        first_ids = bigrams >> ID_BITS
        second_ids = bigrams & _ID_MASK
        sizes = 1 + _OCCURRENCE * np.bincount(second_ids, minlength=vocab_size)
        order0 = _ContextOrder(np.zeros_like(ids), sizes, np.zeros(1, np.int64))
        backoff_probs = order0.shares(second_ids)
        order1 = _interpolate_order(
            first_ids,
            bigram_counts,
            _sum_by_group(first_ids, bigram_counts, vocab_size),
            backoff_probs,
        )

        entries = _Triples.among(trigrams, counts, bigrams, least=2 if selective else 1)
        # Only a lane's first trigram can have a prefix bigram that is not any trigram's suffix.
        context_mask = entries.first_pairs < len(bigrams)
        if selective:
            context_mask &= entries.save_bits(order1)
            pruned_repeats = np.where(
                context_mask[entries.contexts], 0, entries.counts - 1
            )
            bigram_counts += _sum_by_group(
                entries.last_pairs, pruned_repeats, len(bigrams)
            )
            order1 = _interpolate_order(
                first_ids,
                bigram_counts,
                _sum_by_group(first_ids, bigram_counts, vocab_size),
                backoff_probs,
            )
        entries = entries.within(context_mask)
        order2 = entries.mixed_with(order1)
        prefix_bigrams = entries.first_pairs
        suffix_bigrams = entries.last_pairs

        self._orders = (order0, order1, order2)
        self._pairs = bigrams
        self._after_pair = bigram_targets = 1 + second_ids
        bigram_targets[prefix_bigrams] = 1 + vocab_size + np.arange(len(prefix_bigrams))
        escape_targets = [
            np.zeros(1 + vocab_size, np.int64),
            1 + second_ids[prefix_bigrams],
        ]
        self._after = np.concatenate(
            [1 + ids, bigram_targets, bigram_targets[suffix_bigrams], *escape_targets]
        )
        self._ids = np.concatenate(
            [ids, second_ids, second_ids[suffix_bigrams]], dtype=np.int32
        )
        self._contexts = np.concatenate(
            [0 * ids, 1 + first_ids, 1 + vocab_size + order2.contexts]
        )
        self._totals = np.concatenate(
            [order.totals for order in self._orders], dtype=np.int32
        )

    def write(self, encoder: _Encoder, rows: np.ndarray) -> None:
        """Encode all rows after the two context rows."""
        transitions, lane_state = self._moves(rows, np.arange(len(self._totals)))
        # Order 0 is rarely reached, so its entries get the lowest priority regardless of size.
        priorities = np.minimum(transitions["size"][: len(self._ids)], 255) * (
            self._contexts > 0
        )
        rare_first = np.argsort(priorities.astype(np.uint8), kind="stable")
        entry_table = _HashTable(
            _hash(self._contexts, self._ids)[rare_first] | rare_first.view(np.uint64)
        )
        for ids in rows[2:]:
            lanes, transition = None, lane_state
            for _ in range(2):
                context = transition["context"]
                total = transition["total"]
                symbol = entry_table.find(_hash(context, ids))
                (escaped,) = (symbol >= len(self._ids)).nonzero()
                symbol[escaped] = len(self._ids) + context[escaped].astype(np.int64)
                transition = _gather(transitions, symbol)
                encoder.put(lanes, transition["start"], transition["size"], total)
                lane_state = _set_lane_state(lane_state, lanes, transition)
                lanes = _select_lanes(lanes, escaped)
                transition = transition.take(escaped)
                ids = ids.take(escaped)
            # After two escapes a lane is in order 0, where the entry index equals the id.
            lane_state[lanes] = transition = transitions.take(ids)
            encoder.put(lanes, transition["start"], transition["size"], self._totals[0])

    def read(self, decoder: _Decoder, rows: np.ndarray) -> None:
        """Decode all rows after the two context rows, in place."""
        # The contexts' ranges are concatenated, and each context is identified by its start offset.
        transitions, lane_state = self._moves(rows, lengths_to_offsets(self._totals))
        symbols = np.arange(len(transitions), dtype=np.int32)
        n_entries = len(self._ids)
        context_ends = np.cumsum(
            np.bincount(self._contexts, minlength=len(self._totals))
        )
        ordered_symbols = np.insert(
            symbols[:n_entries], context_ends, symbols[n_entries:]
        )
        symbol_lookup = np.repeat(ordered_symbols, transitions["size"][ordered_symbols])
        for ids in rows[2:]:
            lanes = None
            transition = lane_state
            decoded = None
            while len(transition):
                position = (
                    decoder.peek(lanes, transition["total"]) + transition["context"]
                )
                symbol = _gather(symbol_lookup, position)
                (escaped,) = (symbol >= n_entries).nonzero()
                transition = _gather(transitions, symbol)
                decoder.drop(lanes, transition["start"], transition["size"])
                lane_state = _set_lane_state(lane_state, lanes, transition)
                decoded = _set_lane_state(decoded, lanes, symbol)
                lanes = _select_lanes(lanes, escaped)
                transition = transition.take(escaped)
            ids[:] = decoded
        # Map entries to ids in a separate pass for better CPU cache locality.
        for ids in rows[2:]:
            ids[:] = _gather(self._ids, ids)

    def _moves(
        self, rows: np.ndarray, context_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build per-symbol and initial per-lane transitions, labeling contexts by `context_ids`."""
        bigram_indices = _find_indices(
            self._pairs, rows[0].astype(np.int64) << ID_BITS | rows[1]
        )
        initial_contexts = 1 + rows[1]
        is_known = bigram_indices < len(self._pairs)
        initial_contexts[is_known] = self._after_pair[bigram_indices[is_known]]
        next_contexts = np.concatenate([self._after, initial_contexts])
        transitions = np.zeros(len(next_contexts), _TRANSITION_DTYPE)
        transitions["context"], transitions["total"] = context_ids.take(
            next_contexts
        ), self._totals.take(next_contexts)
        transitions, initial_transitions = np.split(transitions, [len(self._after)])
        escape_starts = np.concatenate([order.seen for order in self._orders])
        starts, sizes = zip(*((order.starts(), order.sizes) for order in self._orders))
        transitions["start"] = np.concatenate([*starts, escape_starts])
        transitions["size"] = np.concatenate([*sizes, self._totals - escape_starts])
        return transitions, initial_transitions


def _count_suffix_bigrams(
    trigrams: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the trigrams' suffix bigrams. Bigrams that fit in 32 bits sort twice as fast."""
    if vocab_size > 1 << 16:
        return unique_counts(trigrams & _PAIR_MASK)
    first_ids = (trigrams >> ID_BITS).astype(np.uint32)
    second_ids = trigrams.astype(np.uint16)
    bigrams, counts = unique_counts(first_ids << 16 | second_ids)
    return (bigrams >> 16).astype(np.int64) << ID_BITS | bigrams & 0xFFFF, counts


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of a sorted array and each element's index among them."""
    starts = run_starts(values)
    return values[starts], np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(values))
    )


def _find_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = keys.searchsorted(queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


class _HashTable:
    """An exact hash table. Each entry is a key's bijective `_hash` with a value in its low bits.

    Most lookups need one memory read. On a collision, the last entry keeps the slot with its sign
    bit flipped, and the others move to an overflow table.
    """

    def __init__(self, entries: np.ndarray, spare_bits: int = 2):
        bits = len(entries).bit_length() + spare_bits
        self._shift = 64 - bits
        self._slots = np.arange(1 << bits, dtype=np.uint64)
        self._slots <<= self._shift
        self._slots |= (1 << _ENTRY_BITS) - 1
        slot_indices = (entries >> self._shift).view(np.int64)
        self._slots[slot_indices] = entries
        (overflow,) = (self._slots.take(slot_indices) != entries).nonzero()
        self._slots[slot_indices.take(overflow)] ^= _SIGN_BIT
        self._further = (
            _HashTable(entries.take(overflow), spare_bits=5) if len(overflow) else None
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's value, or a number larger than any stored value if it is missing."""
        values = _gather(self._slots, (hashes >> self._shift).view(np.int64))
        values ^= hashes
        (overflow,) = (values >= _SIGN_BIT + (1 << _ENTRY_BITS)).nonzero()
        values = values.view(np.int64)
        values &= _SIGN_BIT - 1
        if len(overflow):
            values[overflow] = self._further.find(hashes.take(overflow))
        return values


def _hash(contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hash each 42-bit (context, id) key bijectively into the bits above `_ENTRY_BITS`."""
    keys = contexts.astype(np.int64)
    keys <<= ID_BITS
    keys |= ids
    hashes = keys.view(np.uint64)
    hashes *= 0x278DDE6E5FD << _ENTRY_BITS
    return hashes
