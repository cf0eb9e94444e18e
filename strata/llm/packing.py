"""Packing tokenised documents into rows of equal length for training.

A document longer than a row is split into pieces without losing an id. Pieces are placed longest
first, each into the open row with the least room that still holds it; a segment tree over the
room left finds that row. Documents are packed in blocks of about ``BLOCK_IDS`` ids inside the task
that reads them, so nothing is shuffled and memory doesn't grow with the input; a block leaves
little more than one row part-filled.

Each result row holds:

- ``input_ids``: ``row_length`` little-endian 32-bit ids, filled up with ``PADDING``: a row of the id matrix
- ``position_ids``: as many positions, starting at 0 again with every piece
- ``cumulative_lengths``: where pieces begin and end, from 0 to the number of ids in the row
- ``doc_ids`` and ``doc_offsets``: the document of each piece and where in it the piece begins

Defined results: null and empty texts have no ids and take no place, repeated rows are packed as
often as they came, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.tokens import WordEncoder, load_ranks, split_words, tokenize
from strata.sources.tables import read_table

ROW_LENGTH = 2048
BLOCK_IDS = 4_000_000
#: One more than the largest id of the vocabulary, which it leaves free.
PADDING = 50_256


class RoomTree:
    """Open rows by the room they have left; finds the tightest one that holds a piece."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the row with the least room of at least ``length``, and that room."""
        node = length + self.size
        while not self.filled[node]:
            while node & 1:  # a right child: go up until there is something further right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not self.filled[node]:
                node += 1
        room = node - self.size
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers; every length lies between 1 and the capacity."""
    rows: list[list[int]] = []
    open_rows = RoomTree(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = open_rows.take(length)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, room = found
        rows[row].append(piece)
        if room > length:
            open_rows.add(room - length, row)
    return rows


def pack_block(doc_ids: list, ids: np.ndarray, bounds: np.ndarray, row_length: int) -> Iterator[pa.RecordBatch]:
    """Packs the documents whose ids lie between consecutive ``bounds``."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // row_length)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_length
    length = np.minimum(sizes[doc] - offset, row_length)
    start = bounds[:-1][doc] + offset
    out: dict[str, list] = {name: [] for name in ("input_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_offsets")}
    for row in best_fit(length, row_length):
        matrix = np.full((2, row_length), PADDING, dtype="<i4")
        matrix[1] = 0
        ends = np.concatenate([[0], np.cumsum(length[row])])
        for piece, begin, end in zip(row, ends[:-1], ends[1:]):
            matrix[0, begin:end] = ids[start[piece]:start[piece] + end - begin]
            matrix[1, begin:end] = np.arange(end - begin)
        for name, value in zip(out, (matrix[0].tobytes(), matrix[1].tobytes(), ends, [doc_ids[doc[p]] for p in row], offset[row])):
            out[name].append(value)
    if out["input_ids"]:
        yield pa.RecordBatch.from_pydict({
            **{name: pa.array(out[name], pa.binary()) for name in ("input_ids", "position_ids")},
            "cumulative_lengths": pa.array(out["cumulative_lengths"], pa.list_(pa.int32())),
            **{name: pa.array(out[name], pa.list_(pa.int64())) for name in ("doc_ids", "doc_offsets")}})


def pack(docs: DataFrame, ranks: dict[bytes, int], row_length: int = ROW_LENGTH) -> DataFrame:
    """Packed rows of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks)
        for batch in batches:
            ids, bounds = tokenize(batch, encoder)
            doc_ids, first = batch["doc_id"].to_pylist(), 0
            while first < len(doc_ids):
                last = min(len(doc_ids), max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_IDS)) - 1))
                yield from pack_block(doc_ids[first:last], ids, bounds[first:last + 1], row_length)
                first = last

    return split_words(docs).mapInArrow(
        run, "input_ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<long>, doc_offsets array<long>")


def pack_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All ``documents``, tokenised and packed."""
    return pack(read_table(spark, tables_dir, "documents"), load_ranks(spark, ranks_path))
