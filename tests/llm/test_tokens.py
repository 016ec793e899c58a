"""Test token id parity with `tokenizers` and lossless range coder and token file round trips."""

import json
import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import chunk_cache, range_coder, tokens
from martwright.llm.range_coder import compress, decompress
from martwright.llm.token_files import (
    Block,
    CorruptBlockError,
    read_token_files,
    write_token_files,
)
from martwright.llm.tokens import TextEncoder, read_tokenizer_definition
from tests.llm.corpora import create_documents_df, sort_rows, edge_case_documents

PIECES = [*" \n\t\r.,!'<aZ1é日😀\x00\x1c\x85\xa0\u2003\u3000"]
PIECES += [" ", "\n", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(read_tokenizer_definition())


def encode_texts(encoder: TextEncoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_reference_tokenizer(encoder, token_ids, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    rng = np.random.default_rng(1)
    for _ in range(20):
        texts = ["".join(rng.choice(PIECES, rng.integers(12))) for _ in range(1000)]
        assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


@pytest.mark.parametrize("slot_bits", [2, 8, 22])
def test_chunk_cache_handles_slot_and_key_collisions(token_ids, monkeypatch, slot_bits):
    monkeypatch.setattr(chunk_cache, "SLOT_BITS", slot_bits)
    texts = [
        "a" * size + middle + "z" * size
        for size in (6, 7, 8, 20, 200)
        for middle in "bcé"
    ]
    texts += [
        filler * size for filler in "\x00a" for size in (*range(20), 255, 256, 257)
    ]
    encoder = TextEncoder(read_tokenizer_definition())
    for batch in (texts[::2], texts, texts):
        assert encode_texts(encoder, batch) == [token_ids(text) for text in batch]


def test_plain_words_skip_split_pattern(token_ids, monkeypatch):
    monkeypatch.setattr(
        TextEncoder, "_encode_apart", lambda *_: pytest.fail("a word was split")
    )
    texts = [
        "Plain words",
        "in",
        "to",
        "voilà déjà Größe",
        "привет мир",
        "日本語 한국어",
    ]
    assert encode_texts(TextEncoder(read_tokenizer_definition()), texts) == list(
        map(token_ids, texts)
    )


def test_encoder_respects_ignore_merges():
    definition = json.loads(read_tokenizer_definition()) | {"added_tokens": []}
    vocabulary = definition["model"]["vocab"]
    vocabulary["Ġzqzq"] = len(vocabulary)
    definition["model"]["ignore_merges"] = True
    expected = [vocabulary["a"], vocabulary["Ġzqzq"], vocabulary["Ġthe"], 0]
    assert encode_texts(TextEncoder(json.dumps(definition)), ["a zqzq the"]) == [
        expected
    ]


def test_other_tokenizer_types_fall_back_to_unchunked_encoding():
    definition = read_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    text = "Two  Words,\nand more."
    expected_ids = (
        Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )
    assert encode_texts(TextEncoder(definition), [text, None]) == [
        [*expected_ids, 0],
        [0],
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 599, 601, 50_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 1 << range_coder.ID_BITS])
def test_range_coder_round_trips_uniform_and_skewed_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    skewed_ids = vocabulary - 1 - rng.zipf(1.5, count) % vocabulary
    for ids in (rng.integers(vocabulary, size=count), skewed_ids):
        assert (decompress(compress(ids, vocabulary), count, vocabulary) == ids).all()


def test_range_coder_learns_second_order_context(monkeypatch):
    monkeypatch.setattr(range_coder, "MEMORY_IDS", 50_000)
    ids = [1, 1]
    for noise in np.random.default_rng(1).integers(2, size=300_000).tolist():
        ids.append((ids[-1] + ids[-2] + noise) % 32)
    payload = compress(np.array(ids), 32)
    assert decompress(payload, len(ids), 32).tolist() == ids
    assert 8 * len(payload) / len(ids) < 1.3


def test_uninformative_contexts_add_few_coding_steps(monkeypatch):
    symbol_counts = []
    original_put = range_coder._Encoder.put

    def put_and_count(coder, lanes, symbols, *args):
        symbol_counts.append(len(symbols))
        original_put(coder, lanes, symbols, *args)

    monkeypatch.setattr(range_coder._Encoder, "put", put_and_count)
    ids = np.random.default_rng(1).integers(64, size=400_000)
    assert (decompress(compress(ids, 64), len(ids), 64) == ids).all()
    assert len(ids) <= sum(symbol_counts) < 1.2 * len(ids)


def test_unused_vocabulary_ids_add_negligible_overhead():
    ids = np.random.default_rng(1).integers(64, size=50_000)
    assert len(compress(ids, 1 << range_coder.ID_BITS)) < 1.01 * len(compress(ids, 64))


@pytest.mark.parametrize("distinct", [1 << 16, (1 << 16) + 1])
def test_range_coder_round_trips_high_cardinality_ids(distinct):
    ids = np.tile(np.random.default_rng(1).permutation(distinct), 9)
    assert (decompress(compress(ids, distinct), len(ids), distinct) == ids).all()


def test_compress_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="vocabulary"):
        compress(np.array([5]), 5)


def test_token_files_contain_all_documents_in_order(scattered, tmp_path, token_ids):
    documents = edge_case_documents()
    path = str(tmp_path / "tokens")
    write_token_files(create_documents_df(scattered, documents), path, block_ids=300)
    rows = sorted(
        read_token_files(scattered, path).collect(), key=lambda row: row.start
    )
    expected = sort_rows((doc_id, token_ids(text)) for doc_id, text in documents)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert sort_rows((row.doc_id, row.ids) for row in rows) == expected
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    for row in rows:
        assert (row.n_tokens, row.ids_crc32) == (
            len(row.ids),
            zlib.crc32(np.array(row.ids, "<u4")),
        )

    files = sorted(Path(path).glob("*.parquet"))
    blocks = [block.as_py() for file in files for block in pq.read_table(file)["block"]]
    assert len(blocks) > len(files) > 1
    stored_ids = np.concatenate([Block.from_bytes(block).ids for block in blocks])
    assert stored_ids.tolist() == [token for row in rows for token in row.ids]


def test_detects_bit_flips_and_truncation_in_block():
    block = Block(
        pa.array([7]), np.array([40]), np.arange(40, dtype=np.int32)
    ).to_bytes()
    for offset in range(len(block)):
        # Deliberately corrupt the block by flipping one bit or truncating it.
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                Block.from_bytes(corrupted)


def test_reads_legacy_v1_block_format():
    v1_bytes = bytes.fromhex(
        "4d575431857576d005000000020000006ba81be213000000789c63674005131821740a4c8011000f2a00fe78"
        "9ce362e066000000420016fd6ecbcb1589468b1dcc65a1eabf45538452702167f6501745e0e091762b783ab6"
        "c4fcc68dcb8ba0f917058d343e777cd93755e5879e04bbc6ae471c971e9d"
    )
    block = Block.from_bytes(v1_bytes)
    assert (block.doc_ids.to_pylist(), block.lengths.tolist()) == (
        [7, None],
        [400, 100],
    )
    assert block.ids.tolist() == [position**2 // 7 % 5 for position in range(500)]
    # Deliberately corrupt both formats by swapping their magic bytes.
    for mislabelled in (b"MWT2" + v1_bytes[4:], b"MWT1" + block.to_bytes()[4:]):
        with pytest.raises(CorruptBlockError):
            Block.from_bytes(mislabelled)


def test_empty_input_produces_no_blocks(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
