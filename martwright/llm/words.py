"""Tokenization into hashed words, word shingles and character n-grams for counting with numpy."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import (
    Texts,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
    unique_counts,
    utf8_bytes,
)

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that lower-case A-Z and map word separators to whitespace.
WHITESPACE_SEPARATORS = bytes.maketrans(_UPPER, _LOWER)
PUNCTUATION_SEPARATORS = bytes.maketrans(
    _UPPER + _NOT_ALPHANUMERIC, _LOWER + b" " * len(_NOT_ALPHANUMERIC)
)

# Longer texts are processed in chunks, so memory scales with the number of distinct n-grams.
PIECE_CHARACTERS = 1 << 19


class Words(NamedTuple):
    """Tokenized texts. `codes` is a ragged array of indices into `spellings` and `hashes`."""

    spellings: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class Bags(NamedTuple):
    """Sparse term counts, ordered by text and then key. `codes` index into the sorted `keys`."""

    keys: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def texts_per_key(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.keys))


def split_words(texts: Texts, separators: bytes = WHITESPACE_SEPARATORS) -> Words:
    """Split texts into words with A-Z lower-cased. A null text yields no words."""
    data, offsets = utf8_bytes(texts)
    cleaned = np.frombuffer(data.tobytes().translate(separators), np.uint8)
    token_lists = pc.ascii_split_whitespace(
        pack_binary(cleaned, offsets).view(pa.string())
    )
    words = token_lists.values
    offsets = token_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    encoded = words.filter(is_nonempty).view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return Words(encoded.dictionary, hashes, encoded.indices.to_numpy(), offsets)


def word_bags(words: Words) -> Bags:
    """Count the occurrences of each word in each text."""
    keys, inverse = np.unique(words.hashes, return_inverse=True)
    return _build_bags(keys, inverse[words.codes], words.offsets)


def shingle_bags(words: Words, width: int) -> Bags:
    """Count each text's `width`-word shingles. A shorter text is one shingle if it has any words."""
    lengths = np.diff(words.offsets)
    num_shingles = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padding = np.maximum(width - lengths, 0)
    sequence = np.insert(
        words.hashes[words.codes], np.repeat(words.offsets[1:], padding), 0
    )
    hashes = np.zeros(max(len(sequence) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + sequence[offset : offset + len(hashes)])
    hashes = hashes[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], num_shingles)
    ]
    return _build_bags(
        *np.unique(hashes, return_inverse=True), lengths_to_offsets(num_shingles)
    )


def merge_bags(parts: list[Bags], texts: list[int]) -> Bags:
    """Merge the bags of consecutive slices. `texts` gives the number of texts in each slice."""
    keys, _ = unique_counts(np.concatenate([part.keys for part in parts]))
    rows = [
        part.rows + np.int32(offset)
        for part, offset in zip(parts, lengths_to_offsets(texts))
    ]
    codes = [
        np.searchsorted(keys, part.keys).astype(np.int32)[part.codes] for part in parts
    ]
    return Bags(
        keys, *map(np.concatenate, (rows, codes, [part.counts for part in parts]))
    )


def character_ngrams(
    text: str | None, sizes: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct character n-grams, hashed to `bits` bits, and their counts.

    The text is lower-cased and each word is surrounded by single spaces. Null is treated as empty.
    """
    padded = " ".join(["", *(text or "").lower().split(), ""])
    ngrams, counts = _count_chunk_ngrams(padded, 0, sizes, bits)
    for start in range(PIECE_CHARACTERS, len(padded), PIECE_CHARACTERS):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(padded, start, sizes, bits)
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(
    text: str, start: int, sizes: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that begin in the chunk at offset `start`."""
    chunk = text[start : start + PIECE_CHARACTERS + sizes.stop]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for size in range(1, sizes.stop):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]) * 0x9E3779B1
        if size in sizes:
            ngrams.append(hashes[:PIECE_CHARACTERS] >> (32 - bits))
    return unique_counts(np.concatenate(ngrams))


def _build_bags(keys: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> Bags:
    entries, counts = unique_counts(offsets_to_row_indices(offsets) << 32 | codes)
    columns = (entries >> 32, entries & 0xFFFFFFFF, counts)
    return Bags(keys, *(column.astype(np.int32) for column in columns))
