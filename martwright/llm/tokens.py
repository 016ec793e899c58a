"""Tokenize text with a `tokenizers` file, caching the token ids of repeated words.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are therefore split
into chunks at guaranteed boundaries, and only cache misses are passed to the library. Plain words
skip pre-tokenization and go directly to the BPE model. The resulting ids are identical to encoding
each text whole, which is the fallback for all other tokenizer types.
"""

import json
import os
import string
import sys
import zlib
from collections.abc import Callable
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import Texts, lengths_to_offsets, pack_binary, utf8_bytes
from martwright.llm.chunk_cache import ChunkCache

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 0
CACHE_BYTES = 32 << 20

_CHUNKS_PER_CALL = 64
_SPACE, _LINE_FEED = ord(" "), ord("\n")
# This byte never occurs in valid UTF-8 and maps to itself in the byte-level alphabet.
_SEPARATOR_BYTE = 0xFF


def _byte_lookup_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


# Exclude "<": it may start an added token, which leaves a preceding space with the previous text.
_VISIBLE_ASCII = bytes(range(0x21, 0x7F)).replace(b"<", b"")
# In UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
_STARTS_VISIBLE = _byte_lookup_table(
    _VISIBLE_ASCII + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_PUNCTUATION = _byte_lookup_table(b'\n!"#$%&()*+,-./:;=?')
# Bit flags for a single lookup: 1 = starts a visible character, 2 = letter, 4 = punctuation.
_BYTE_CLASSES = bytes(
    a + 2 * b + 4 * c for a, b, c in zip(_STARTS_VISIBLE, _LETTER, _PUNCTUATION)
)


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def make_encoder_factory(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "TextEncoder"]:
    """Return a function that gets or creates the Python worker's encoder for a tokenizer file.

    The file is read on the driver. Workers retain broadcast values between tasks, so the encoder
    stored in the broadcast value is reused along with its cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(path)}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of token ids serialized as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<i4", copy=False))


class TextEncoder:
    """Encodes texts as token ids, caching up to `CACHE_BYTES` of encoded chunks."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._token_bytes = (
            _token_byte_lengths(config) if _supports_chunking(config) else None
        )
        self._joins = (
            _mergeable_byte_pairs(config) if self._token_bytes is not None else None
        )
        self._is_letter = np.full(sys.maxunicode + 1, -1, np.int8)
        self._cache = ChunkCache()

    def encode(
        self, texts: Texts, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ragged (ids, offsets), ending each text with `end_id`. Treat null as empty."""
        data, offsets = utf8_bytes(texts)
        if self._token_bytes is None:
            ids, id_offsets = utf8_bytes(self._encode_apart(pack_binary(data, offsets)))
        else:
            splits = _safe_split_points(data, offsets)
            self._cache.shrink(CACHE_BYTES)
            ids, id_offsets = utf8_bytes(
                self._cache.ids(pack_binary(data, splits), self._encode_new)
            )
            id_offsets = id_offsets[np.searchsorted(splits, offsets)]
        id_offsets = id_offsets // 4
        return np.insert(
            ids.view(np.int32), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        """Encode each uncached chunk with the cheapest of three strategies that gives exact ids."""
        data, offsets = utf8_bytes(chunks)
        next_is_visible = (
            _classify_bytes(data.take(offsets[:-1] + 1, mode="clip")) & 1 > 0
        )
        starts_word = (
            (data[offsets[:-1]] == _SPACE) & next_is_visible & (np.diff(offsets) > 1)
        )
        strategies = np.where(self._are_words(data, offsets), 2, starts_word).astype(
            np.uint8
        )
        encoded = [pa.array([], pa.binary())]
        for strategy, encode_fn in enumerate(
            (self._encode_apart, self._encode_together, self._encode_words)
        ):
            if strategy in strategies:
                encoded.append(encode_fn(chunks.filter(strategies == strategy)))
        inverse_order = np.argsort(np.argsort(strategies, kind="stable"), kind="stable")
        return pa.concat_arrays(encoded).take(inverse_order)

    def _are_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of chunks that contain only letters after an optional leading space.

        The mask is all false if the tokenizer does not support separator bytes between words.
        """
        if self._joins is None:
            return np.zeros(len(offsets) - 1, bool)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        # Use the pre-tokenizer to classify letters, since the definition varies by Unicode version.
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._is_letter.take(code_points) < 0]
        ).tolist():
            self._is_letter[code_point] = len(pre_tokenize(f"a{chr(code_point)}")) == 1
        non_letters = np.flatnonzero(data & 0xC0 != 0x80)[
            self._is_letter.take(code_points) == 0
        ]
        rows = np.searchsorted(offsets, non_letters, "right") - 1
        is_word = np.ones(len(offsets) - 1, bool)
        is_word[
            rows[(non_letters != offsets[rows]) | (data[non_letters] != _SPACE)]
        ] = False
        return is_word

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words by splitting at byte pairs that occur in no token and so can never merge."""
        data, offsets = utf8_bytes(words)
        splits = np.ones(len(data) + 1, bool)
        splits[1:-1] = ~self._joins[data[:-1], data[1:]]
        splits[offsets] = True
        (splits,) = splits.nonzero()
        segments = pack_binary(data, splits).dictionary_encode()
        ids, id_offsets = utf8_bytes(
            self._merge(segments.dictionary).take(segments.indices)
        )
        return pack_binary(ids, id_offsets[np.searchsorted(splits, offsets)])

    def _merge(self, segments: pa.Array) -> pa.Array:
        """Run the BPE model directly, inserting separators to prevent merges across segments."""
        data, offsets = utf8_bytes(segments)
        boundaries = offsets[1:-1]
        sep_offsets = boundaries[self._joins[data[boundaries - 1], data[boundaries]]]
        text = (
            _bytes_to_unicode()
            .take(np.insert(data, sep_offsets, _SEPARATOR_BYTE))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_bounds = np.append(offsets[:-1:_CHUNKS_PER_CALL], offsets[-1])
        batch_bounds = pairwise(
            (batch_bounds + np.searchsorted(sep_offsets, batch_bounds)).tolist()
        )
        tokens = (
            self._tokenizer.model.tokenize(text[start:stop])
            for start, stop in batch_bounds
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        ids = ids[ids != self._tokenizer.token_to_id(chr(_SEPARATOR_BYTE))]
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_together(self, chunks: pa.Array) -> pa.Array:
        """Concatenate and encode chunks that start a word, then split ids by token byte length."""
        data, offsets = utf8_bytes(chunks)
        batch_bounds = np.append(offsets[:-1:_CHUNKS_PER_CALL], offsets[-1])
        ids = utf8_bytes(self._encode_apart(pack_binary(data, batch_bounds)))[0].view(
            np.int32
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_apart(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start, stop in pairwise([*range(0, len(texts), 256), len(texts)]):
            strings = (
                texts[start:stop]
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            rows = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(rows), np.int32)
            encoded.append(
                pack_binary(ids, lengths_to_offsets([len(row) for row in rows]))
            )
        return pa.concat_arrays(encoded)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)


def _safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where splitting does not change the tokenization.

    Splits fall at text boundaries, before words, between a letter and punctuation, and after a
    single line feed.
    """
    classes = _classify_bytes(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == _SPACE) & (classes[1:] & 1).view(bool)
    is_split[offsets[1:] - 1] = (
        False  # The byte after a trailing space belongs to the next text.
    )
    is_letter = classes & 2 > 0
    is_split[1:-1] |= is_letter[:-1] & (classes[1:] >= 4)
    line_feeds = 1 + np.flatnonzero(data[1:-1] == _LINE_FEED)
    prev_is_visible = (data[line_feeds - 1] > _SPACE) & (data[line_feeds - 1] < 0x7F)
    is_split[line_feeds[prev_is_visible & is_letter[line_feeds + 1]] + 1] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _supports_chunking(config: dict) -> bool:
    """Check for a plain byte-level BPE whose added tokens never span or shift a split point."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["content"].startswith("<")
            or any(
                _PUNCTUATION[byte] or byte == _SPACE
                for byte in token["content"].encode()
            )
            for token in config["added_tokens"]
        )
    )


def _mergeable_byte_pairs(config: dict) -> np.ndarray | None:
    """Return a 256x256 mask of byte pairs adjacent in any token, or None if words can't be split."""
    vocab = config["model"]["vocab"]
    alphabet = _bytes_to_unicode()
    if config["model"].get("ignore_merges") or set("".join(vocab)) != set(
        map(chr, alphabet)
    ):
        return None
    # A space is not in the byte-level alphabet, so it is a safe token delimiter.
    code_points = np.frombuffer(" ".join(vocab).encode("utf-16-le"), "<u2")
    mergeable = np.zeros((alphabet.max() + 1,) * 2, bool)
    mergeable[code_points[:-1], code_points[1:]] = True
    mergeable = mergeable[np.ix_(alphabet, alphabet)]
    return (
        None
        if mergeable[_SEPARATOR_BYTE].any() or mergeable[:, _SEPARATOR_BYTE].any()
        else mergeable
    )


def _bytes_to_unicode() -> np.ndarray:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to 256 and up."""
    alphabet = np.arange(256, dtype="<u2")
    needs_remap = (
        (alphabet <= _SPACE)
        | (alphabet >= 0x7F) & (alphabet <= 0xA0)
        | (alphabet == 0xAD)
    )
    alphabet[needs_remap] = 256 + np.arange(needs_remap.sum())
    return alphabet


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. Each byte-level character is one byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    lengths_by_id = np.zeros(max(lengths) + 1, np.int64)
    lengths_by_id[list(lengths)] = list(lengths.values())
    return lengths_by_id
