"""Read and write a corpus as compressed token ids in doc_id order.

A *block* holds whole, consecutive documents totaling about `block_ids` tokens. `range_coder`
compresses each block with a fresh model, so blocks can be verified and decoded independently.
The binary layout, with all integers little-endian, is:

    "MWT2" | block CRC-32 | vocabulary size | document count | token ids CRC-32      4 bytes each
    index size (4) | zlib-compressed index | range-coded token ids

The block CRC-32 covers all other fields. The index stores the doc_ids (8 bytes each), then the
token counts (8), then the doc_id null flags (1). Blocks are stored as rows of uncompressed Parquet
files, so Spark can commit them on any file system. Each row also has the file number (`part`), the
block's token offset in that file (`part_offset`) and its token count. Blocks that start with "MWT1"
use the coder's legacy payload format and remain readable.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from martwright.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from martwright.llm.range_coder import compress, decompress
from martwright.llm.text import id_and_text
from martwright.llm.tokens import END_ID, TextEncoder, ids_crc32, make_encoder_factory

IDS_PER_BLOCK = 4 << 20

_MAGIC, _LEGACY_MAGIC = b"MWT2", b"MWT1"
_FRAME, _HEADER = "<4sI", "<IIII"
_FRAME_SIZE = struct.calcsize(_FRAME)
_HEADER_SIZE = struct.calcsize(_HEADER)
_BLOCKS_SCHEMA = "part long, part_offset long, n_ids long, block binary"
_DOCUMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class Block(NamedTuple):
    """The doc_ids, token counts and concatenated token ids of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        vocab_size = int(self.ids.max()) + 1
        index_values = np.concatenate([self.doc_ids.fill_null(0), self.lengths]).astype(
            "<i8"
        )
        index = zlib.compress(
            index_values.tobytes() + np.asarray(self.doc_ids.is_null()).tobytes()
        )
        header = (vocab_size, len(self.lengths), ids_crc32(self.ids), len(index))
        body = struct.pack(_HEADER, *header) + index + compress(self.ids, vocab_size)
        return _frame(_MAGIC, body) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        magic = _LEGACY_MAGIC if data.startswith(_LEGACY_MAGIC) else _MAGIC
        body = data[_FRAME_SIZE:]
        if data[:_FRAME_SIZE] != _frame(magic, body):
            raise CorruptBlockError("a block's bytes do not match its checksum")
        vocab_size, n_documents, checksum, index_size = struct.unpack_from(
            _HEADER, body
        )
        index = zlib.decompress(body[_HEADER_SIZE : _HEADER_SIZE + index_size])
        doc_ids, lengths = np.frombuffer(index, "<i8", 2 * n_documents).reshape(2, -1)
        is_null = np.frombuffer(index, bool, offset=16 * n_documents)
        payload = body[_HEADER_SIZE + index_size :]
        ids = decompress(
            payload, int(lengths.sum()), vocab_size, legacy=magic != _MAGIC
        )
        if ids_crc32(ids) != checksum:
            raise CorruptBlockError("a block's decoded ids do not match their checksum")
        return cls(pa.array(doc_ids, mask=is_null), lengths, ids)


def _frame(magic: bytes, body: bytes) -> bytes:
    """Pack the magic and CRC. The MWT2 CRC covers the magic, so corruption can't switch formats."""
    initial_crc = 0 if magic == _LEGACY_MAGIC else zlib.crc32(magic)
    return struct.pack(_FRAME, magic, zlib.crc32(body, initial_crc))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids, then `end_id`, to a new directory in ascending doc_id order.

    Null or empty text is encoded as just `end_id`. A document longer than `block_ids` produces an
    oversized block. Null doc_ids sort first, ties are broken by text hash, and duplicate rows are
    preserved. Other columns are ignored, and empty input writes a directory with no blocks.
    """
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        part_offset = 0
        for block in _iter_blocks(batches, get_encoder(), end_id, block_ids):
            row = {
                "part": partition_id,
                "part_offset": part_offset,
                "n_ids": len(block.ids),
            }
            yield pa.RecordBatch.from_pylist([row | {"block": block.to_bytes()}])
            part_offset += len(block.ids)

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    sorted_df = id_and_text(texts_df.orderBy("doc_id", xxhash64("text")))
    sorted_df.mapInArrow(encode, _BLOCKS_SCHEMA).write.parquet(path, compression="none")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's doc_id, start (global token offset), n_tokens, ids_crc32 and ids.

    Every block is decoded and verified, and a corrupt block fails the read. Pass `with_ids=False`
    to verify files without returning the token ids.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("ids")).collect())
    starts = dict(
        zip(
            [row.part for row in sizes],
            lengths_to_offsets([row.ids for row in sizes]).tolist(),
        )
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, part_offset, _, serialized in zip(
                *batch.columns, strict=True
            ):
                block = Block.from_bytes(serialized.as_py())
                offsets = lengths_to_offsets(block.lengths)
                columns = {
                    "doc_id": block.doc_ids,
                    "start": starts[partition_id.as_py()]
                    + part_offset.as_py()
                    + offsets[:-1],
                    "n_tokens": block.lengths,
                    "ids_crc32": [
                        ids_crc32(block.ids[a:b]) for a, b in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(block.ids, offsets)
                yield pa.record_batch(columns)

    return blocks.mapInArrow(
        decode, _DOCUMENTS_SCHEMA if with_ids else _DOCUMENTS_SCHEMA.rpartition(",")[0]
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[Block]:
    """Yield blocks of whole documents, flushing each once it has at least `block_ids` tokens."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int32)
    for batch in iter_text_slices(batches, 2 * SLICE_BYTES):
        new_ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        lengths = np.append(lengths, np.diff(offsets))
        ids = np.append(ids, new_ids)
        while len(ids) >= block_ids:
            n_documents = int(np.searchsorted(np.cumsum(lengths), block_ids)) + 1
            n_tokens = lengths[:n_documents].sum()
            yield Block(doc_ids[:n_documents], lengths[:n_documents], ids[:n_tokens])
            doc_ids = doc_ids[n_documents:]
            lengths = lengths[n_documents:]
            ids = ids[n_tokens:]
    if len(ids):
        yield Block(doc_ids, lengths, ids)
