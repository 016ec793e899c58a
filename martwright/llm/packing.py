"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). The algorithm is
online: each task packs documents in the order it reads them, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
)

from martwright.llm.arrays import to_list_array, lengths_to_offsets, iter_text_slices
from martwright.llm.text import id_and_text
from martwright.llm.tokens import END_ID, ids_crc32, make_encoder_factory

PIECE_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
# To bound memory use, a task closes all of its open bins once it has this many.
MAX_OPEN_WINDOWS = 8192


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, start: int, stop: int | None = None) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


@dataclass
class SequenceBin:
    """A sequence being packed; `level` is its current token count."""

    pieces: list[Piece] = field(default_factory=list)
    level: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.level += len(piece.ids)


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    min_gap: int = 32,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity`.

    Returns one row per piece: doc_id, start (offset in the document), length, ids_crc32,
    doc_tokens, sequence_id, offset (in the sequence, contiguous from 0) and ids. Sequence ids are
    unique but not consecutive. Packing depends on row order within each partition, so either read
    the documents from files or write the pieces before shuffling them.

    A long document fills whole sequences first, and its remainder is placed as one piece. Further
    splits happen only when a task closes its open bins: pieces from the emptiest bins fill gaps
    of at least `min_gap` in the others. Set `min_gap=capacity` to disable this.

    Null or empty text yields only `end_id`. Every row is packed, including duplicates and rows with
    a null doc_id. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(capacity, min_gap)
        sequence_ids = None
        for rows in iter_text_slices(batches):
            sequence_ids = sequence_ids or count(rows["partition"][0].as_py() << 32)
            ids, offsets = get_encoder().encode(rows["text"], end_id)
            ids_per_document = np.split(ids, offsets[1:-1])
            for doc_id, token_ids in zip(
                rows["doc_id"].to_pylist(), ids_per_document, strict=True
            ):
                packer.add(Piece(doc_id, len(token_ids), 0, token_ids))
            yield from _iter_piece_batches(packer.take_closed(), sequence_ids)
        packer.close_all()
        yield from _iter_piece_batches(packer.take_closed(), sequence_ids)

    schema = ", ".join(
        [*(f"{name} long" for name in PIECE_NUMERIC_COLUMNS), "ids array<int>"]
    )
    texts = id_and_text(documents).withColumn("partition", spark_partition_id())
    return texts.mapInArrow(pack_partition, schema)


def to_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def best_fill_level(bin_counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding `size` tokens minimizes the sum of squared bin counts.

    `bin_counts[h]` is the number of open bins at fill level h, and level 0 means a new bin. Empty
    and full bins are excluded from the sum. Ties go to the fullest bin.
    """
    source_counts = bin_counts[: len(bin_counts) - size]
    target_counts = bin_counts[size:]
    source_deltas = np.where(
        source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
    )
    target_deltas = 2 * target_counts + 1
    source_deltas[0] = target_deltas[-1] = 0
    return len(source_counts) - 1 - int((source_deltas + target_deltas)[::-1].argmin())


class SequencePacker:
    """An online bin packer that tracks one task's open bins by fill level."""

    def __init__(self, capacity: int, min_gap: int):
        if capacity < 1 or min_gap < 1:
            raise ValueError("capacity and min_gap must be positive")
        self._capacity, self._min_gap = capacity, min_gap
        self._levels = np.zeros(capacity + 1, np.int64)
        self._open: list[list[SequenceBin]] = [[] for _ in range(capacity)]
        self._closed: list[SequenceBin] = []

    def add(self, document: Piece) -> None:
        for start in range(0, len(document.ids), self._capacity):
            self._place(document.cut(start, start + self._capacity))
        if self._levels.sum() >= MAX_OPEN_WINDOWS:
            self.close_all()

    def take_closed(self) -> list[SequenceBin]:
        closed, self._closed = self._closed, []
        return closed

    def close_all(self) -> None:
        """Close all open bins, fullest first, filling their gaps from the emptiest bins."""
        bins = [seq_bin for level_bins in self._open for seq_bin in level_bins]
        self._levels[:] = 0
        self._open = [[] for _ in range(self._capacity)]
        source_index = 0
        while source_index < len(bins):
            seq_bin = bins.pop()
            while (
                source_index < len(bins)
                and self._capacity - seq_bin.level >= self._min_gap
            ):
                self._pour(bins[source_index], seq_bin)
                source_index += not bins[source_index].pieces
            self._closed.append(seq_bin)

    def _place(self, piece: Piece) -> None:
        level = best_fill_level(self._levels, len(piece.ids))
        seq_bin = self._open[level].pop() if level else SequenceBin()
        self._levels[level] -= level > 0
        seq_bin.add(piece)
        if seq_bin.level == self._capacity:
            self._closed.append(seq_bin)
        else:
            self._open[seq_bin.level].append(seq_bin)
            self._levels[seq_bin.level] += 1

    def _pour(self, source: SequenceBin, target: SequenceBin) -> None:
        piece = source.pieces.pop()
        gap = self._capacity - target.level
        source.level -= len(piece.ids)
        target.add(piece.cut(0, gap))
        if len(piece.ids) > gap:
            source.add(piece.cut(gap))


def _iter_piece_batches(
    bins: list[SequenceBin], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows, ids = [], []
    for seq_bin in bins:
        sequence_id, offset = next(sequence_ids), 0
        for piece in seq_bin.pieces:
            piece_fields = (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                ids_crc32(piece.ids),
            )
            rows.append((*piece_fields, piece.doc_tokens, sequence_id, offset))
            ids.append(piece.ids)
            offset += len(piece.ids)
    if rows:
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        columns.append(
            to_list_array(
                np.concatenate(ids), lengths_to_offsets([len(part) for part in ids])
            )
        )
        yield pa.record_batch(columns, [*PIECE_NUMERIC_COLUMNS, "ids"])
