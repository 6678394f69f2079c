"""Hashed terms of texts, and in how many documents they occur.

Document frequencies are kept in a hashed table of fixed size, so that neither
the driver nor a broadcast grows with the vocabulary.  Terms that share a
bucket add up; against the frequencies that matter here (parts of a thousandth
of all documents and more) that is little.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

TABLE_BITS = 20
_SHIFT = np.uint64(64 - TABLE_BITS)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a whole text, in order."""
    return np.array(list(map(xxhash.xxh3_64_intdigest, (text or "").lower().split())), np.uint64)


def distinct_words(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct words."""
    words = set((text or "").lower().split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


@dataclass(frozen=True)
class DocumentFrequencies:
    """The number of documents, and by hash bucket how many hold a term."""

    documents: int
    counts: np.ndarray

    def shares(self) -> np.ndarray:
        """By bucket the share of all documents, as 32-bit floats."""
        return (self.counts / max(1, self.documents)).astype(np.float32)


def buckets(terms: np.ndarray) -> np.ndarray:
    """Each hashed term's bucket in the table."""
    return (terms * _MIX) >> _SHIFT


def document_frequencies(docs: DataFrame, terms: Callable[[str | None], np.ndarray], text: str = "text") -> DocumentFrequencies:
    """Count over all texts in how many of them each hashed term occurs.

    Every task sends one table; the tables are added up in a tree, so no task
    and not the driver receives all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, documents = np.zeros(1 << TABLE_BITS, np.uint32), 0
        for batch in batches:
            documents += batch.num_rows
            for value in batch.column(0):
                table[buckets(terms(value.as_py()))] += 1
        yield pa.RecordBatch.from_arrays([pa.array([documents], pa.int64()), pa.array([_pack(table)], pa.binary())], ["documents", "counts"])

    def add(a: tuple[int, bytes], b: tuple[int, bytes]) -> tuple[int, bytes]:
        return a[0] + b[0], _pack(_unpack(a[1]) + _unpack(b[1]))

    # Adding tables up in a tree is what RDDs have and DataFrames have not.
    tables = docs.select(text).mapInArrow(count, "documents bigint, counts binary").rdd.map(lambda row: (row[0], bytes(row[1])))
    documents, counts = tables.treeAggregate((0, _pack(np.zeros(1 << TABLE_BITS, np.uint32))), add, add, depth=3)
    return DocumentFrequencies(documents, _unpack(counts))


def _pack(table: np.ndarray) -> bytes:
    return zlib.compress(table.astype("<u4").tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<u4")
