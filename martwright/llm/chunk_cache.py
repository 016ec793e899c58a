"""Per-worker cache of token IDs for text chunks, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import mix64, utf8_bytes

SLOT_BITS = 22

_KEY_BYTES = 16
_PROBES = 4
# Number of chunks per lookup batch, chosen to keep intermediate arrays small.
_STEP = 1 << 17
# Row n is a bitmask that keeps the first n bytes of a key.
_MASKS = (255 * np.tri(256, _KEY_BYTES, -1, np.uint8)).view(np.uint64)


class ChunkCache:
    """Open-addressing hash table whose lookup cost scales with batch size, not cache size.

    Chunks are indexed in insertion order. Index 0 is the empty chunk and marks a free slot. If
    probing finds no free slot for a chunk, its next lookup is simply another cache miss.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._keys = np.zeros((1, 2), np.uint64)
        self._chunks = self._ids = pa.array([b""])

    def ids(self, chunks: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return each chunk's packed token IDs, calling `encode` on the distinct cache misses."""
        indices = np.zeros(len(chunks), np.int32)
        for start in range(0, len(chunks), _STEP):
            indices[start : start + _STEP] = self._find(chunks[start : start + _STEP])
        (misses,) = (indices == 0).nonzero()
        new_chunks = chunks.take(misses).dictionary_encode()
        indices[misses] = len(self._chunks) + new_chunks.indices.to_numpy()
        self._add(new_chunks.dictionary, encode(new_chunks.dictionary))
        return self._ids.take(indices)

    def shrink(self, max_bytes: int) -> None:
        """Evict entries until the cached chunks and their token IDs fit within `max_bytes`."""
        while (
            len(self._chunks) > 1 and self._chunks.nbytes + self._ids.nbytes > max_bytes
        ):
            # Frequent words tend to be cached first, so evict the newest half.
            new_size = len(self._chunks) // 2
            self._slots[self._slots >= new_size] = 0
            self._chunks, self._ids = self._chunks[:new_size], self._ids[:new_size]
            self._keys = self._keys[:new_size]

    def _find(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, or 0 on a cache miss."""
        keys, long_rows = _keys(chunks)
        home_slots = self._homes(keys)
        indices, pending = self._probe(home_slots, keys)
        for probe in range(1, _PROBES):
            pending = pending[indices.take(pending) > 0]
            found, misses = self._probe(
                home_slots.take(pending) ^ probe, keys.take(pending, axis=0)
            )
            indices[pending] = found
            pending = pending.take(misses)
        indices[pending] = 0
        is_mismatch = pc.not_equal(
            chunks.take(long_rows), self._chunks.take(indices.take(long_rows))
        )
        indices[long_rows[np.asarray(is_mismatch)]] = 0
        return indices

    def _probe(
        self, slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache indices stored in `slots` and the positions of key mismatches."""
        indices = self._slots.take(slots)
        mismatch_flags = (self._keys.take(indices, axis=0) != keys).view(np.uint16)
        return indices, np.flatnonzero(mismatch_flags != 0)

    def _add(self, chunks: pa.Array, ids: pa.Array) -> None:
        keys, _ = _keys(chunks)
        home_slots = self._homes(keys)
        indices = len(self._chunks) + np.arange(len(chunks))
        for probe in range(_PROBES):
            slots = home_slots ^ probe
            is_free = self._slots.take(slots) == 0
            self._slots[slots[is_free]] = indices[is_free]
            pending = self._slots.take(slots) != indices
            home_slots = home_slots[pending]
            indices = indices[pending]
        self._keys = np.concatenate([self._keys, keys])
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, ids])

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * 0xBF58476D1CE4E5B9 + keys[:, 1] * 0x94D049BB133111EB
        return (hashes >> 65 - len(self._slots).bit_length()).view(np.int64)


def _keys(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's key (first 15 bytes plus length) and the positions of longer chunks.

    Keys for longer chunks also mix in a hash of the suffix, but can still collide.
    """
    data, offsets = utf8_bytes(chunks)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    lengths = np.minimum(np.diff(offsets), 255)
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    (long_rows,) = (lengths >= _KEY_BYTES).nonzero()
    suffixes = windows[offsets[1:].take(long_rows) - _KEY_BYTES].view(np.uint64)
    keys[long_rows, 0] ^= mix64(mix64(suffixes[::2]) + suffixes[1::2])
    return keys, long_rows
