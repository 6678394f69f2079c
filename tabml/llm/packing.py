"""Pack tokenised documents into training sequences with next to no padding.

Each task packs the documents that it reads, one by one, by the sum-of-squares
rule: with N(f) sequences filled up to level f, a document goes where the sum
of all N(f) squared becomes smallest.  This keeps the levels varied, so that
later documents find a gap of their size.  The levels' counts are one array of
the sequence length, whatever the number of documents.

Only full-length parts of longer documents are cut beforehand.  When a task
ends, or holds OPEN_LIMIT unfilled sequences, the emptiest of these are taken
apart to fill up the fullest; the last remainder becomes sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.tokens import encoded_texts, id_lists, load_tokenizer, small_batches, tokenizer_file
from tabml.sources.tables import read_table

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids_crc32 bigint, ids array<int>"
OPEN_LIMIT = 4096

# A piece of a document: doc_id, ids before it, tokens of the document, its ids as bytes.
Piece = tuple[int | None, int, int, bytes]


def _size(piece: Piece) -> int:
    return len(piece[3]) // 4


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    return (doc_id, start, total, ids[: 4 * at]), (doc_id, start + at, total, ids[4 * at :])


class Packer:
    """Fills sequences of ``capacity`` tokens; finished ones collect in ``closed``."""

    def __init__(self, capacity: int, open_limit: int = OPEN_LIMIT):
        self.capacity = capacity
        self.open_limit = open_limit
        self.closed: list[list[Piece]] = []
        self._empty()

    def _empty(self) -> None:
        self.levels = np.zeros(self.capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def add(self, piece: Piece) -> None:
        while _size(piece) >= self.capacity:
            full, piece = _cut(piece, self.capacity)
            self.closed.append([full])
        if _size(piece):
            self._place(piece)
            if self.n_open >= self.open_limit:
                self.top_up()

    def _best_level(self, size: int) -> int:
        """The level whose sequences should take ``size`` more tokens; 0 opens a new one."""
        counts = self.levels[: self.capacity - size + 1]
        change = 2 * (self.levels[size:] - counts + 1)
        change[0] = 2 * self.levels[size] + 1
        change[-1] = 1 - 2 * counts[-1]  # a full sequence leaves the count
        change[1:][counts[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def _place(self, piece: Piece) -> None:
        level = self._best_level(_size(piece))
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        sequence.append(piece)
        filled = level + _size(piece)
        if filled == self.capacity:
            self.closed.append(sequence)
        else:
            self.open.setdefault(filled, []).append(sequence)
            self.levels[filled] += 1
            self.n_open += 1

    def top_up(self) -> None:
        """Fill the fullest open sequences with pieces of the emptiest; what then remains stays open."""
        waiting = [(level, sequence) for level in sorted(self.open) for sequence in self.open[level]]
        self._empty()
        loose: list[Piece] = []
        while waiting:
            level, sequence = waiting.pop()
            while level < self.capacity and (loose or waiting):
                piece = loose.pop() if loose else None
                if piece is None:
                    loose = waiting.pop(0)[1]
                    continue
                if _size(piece) > self.capacity - level:
                    piece, rest = _cut(piece, self.capacity - level)
                    loose.append(rest)
                sequence.append(piece)
                level += _size(piece)
            if level == self.capacity:
                self.closed.append(sequence)
            else:
                loose = sequence
        for piece in loose:
            self._place(piece)

    def finish(self) -> None:
        """Close everything; at most one unfilled sequence is left to be cut at powers of two."""
        self.top_up()
        rest = [piece for sequences in self.open.values() for sequence in sequences for piece in sequence]
        self._empty()
        left = sum(map(_size, rest))
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if _size(piece) > room:
                    piece, more = _cut(piece, room)
                    rest.insert(0, more)
                sequence.append(piece)
                room -= _size(piece)
            self.closed.append(sequence)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and pack them; one row per piece, with its ids and their checksum.

    ``sequence_id`` is unique over all tasks and ``offset`` has no gaps within a
    sequence.  A null text is an empty document, which still has its end id;
    repeated rows are packed as often as they occur.  Nothing is shuffled.
    """
    spec = load_tokenizer(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity)
        next_id = TaskContext.get().partitionId() << 40

        def emit() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in packer.closed:
                offset = 0
                for piece in sequence:
                    rows.append((piece[0], piece[1], _size(piece), piece[2], next_id, offset, zlib.crc32(piece[3])))
                    offset += _size(piece)
                next_id += 1
            ids = id_lists([piece[3] for sequence in packer.closed for piece in sequence])
            packer.closed = []
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 7
            return pa.RecordBatch.from_arrays([*columns, ids], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"])

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(spec.value, batch.column("text").to_pylist())):
                packer.add((doc_id, 0, len(ids) // 4 + 1, ids + end))
            yield emit()
        packer.finish()
        yield emit()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return pieces.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return piece_digests(pack_documents(docs, tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id))
