"""Document fingerprints from the terms of middling document frequency.

Very common terms say little and very rare ones change with every slip, so a
fingerprint rests on the distinct terms whose share of all documents lies in
BAND (an inverse-document-frequency band) and that LEAST_DOCUMENTS or more
hold, however few documents there are.  They are sorted, and a hash is
taken of those that fall into each of SUBSETS random parts of the lexicon.  An
edit changes the hashes of the parts whose terms it touches and leaves the
others, so the share of equal hashes tells how alike two texts are.

How large a part is depends on the number of terms, so that short and long
texts alike have at most about one term in each: LEVELS powers of two from the
text's own on, so that texts of different length still share some.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml.llm.frequencies import buckets, distinct_words, document_frequencies
from tabml.llm.tokens import small_batches
from tabml.sources.tables import read_table

BAND = (0.00001, 0.02)
LEAST_DOCUMENTS = 2
SUBSETS = 64
LEVELS = 3
DIGITS = 4
_ODD = np.random.default_rng(11).integers(1, 2**63, SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def fingerprint(text: str | None, in_band: np.ndarray) -> str:
    """``level:hashes`` of a whole text for each level; ``in_band`` tells by bucket which terms count.

    A text without such terms is judged by all its words; a text without words gives ``-``.
    """
    terms = distinct_words(text)
    kept = terms[in_band[buckets(terms)]]
    terms = kept if len(kept) else terms
    if not len(terms):
        return "-"
    draws = (terms[None, :] * _ODD[:, None]) >> _HALF
    folded = (terms ^ (terms >> _HALF)) * _FOLD
    level = len(terms).bit_length()
    parts = []
    for n in range(level, level + LEVELS):
        sums = np.where(draws < np.uint64(2**32 >> n), folded, np.uint64(0)).sum(axis=1, dtype=np.uint64)
        parts.append(f"{n}:" + "".join(f"{x >> 48:04x}" for x in sums.tolist()))
    return ",".join(parts)


def likeness(one: str, other: str) -> float:
    """Share of equal hashes among the lexicon parts that either text has terms in, 0 to 1."""
    if one == other:
        return 1.0
    a, b = (dict(part.split(":") for part in x.split(",") if ":" in part) for x in (one, other))
    same = either = 0
    for level in a.keys() & b.keys():
        for at in range(0, SUBSETS * DIGITS, DIGITS):
            x, y = a[level][at : at + DIGITS], b[level][at : at + DIGITS]
            if x != "0000" or y != "0000":
                either += 1
                same += x == y
    return same / either if either else 0.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of falling ``doc_id``, each range followed by the first document of the next.

    Columns ``doc_id``, ``text``, ``range`` and ``border`` (true for the row
    that only serves as a neighbour).  The last range is followed by the very
    first document.  A null ``doc_id`` counts as the smallest.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).cast("double").alias("key"))
    cuts = sorted({float(x) for x in keyed.approxQuantile("key", [i / n for i in range(1, n)], 0.1 / n)}) if n > 1 else []
    ranges = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="key", outputCol="range")
    dealt = ranges.transform(keyed).withColumn("range", F.col("range").cast("int"))
    falling = Window.orderBy(F.desc("range"))
    # One row for each range.
    heads = dealt.groupBy("range").agg(F.max("key").alias("head"))
    follows = F.coalesce(F.lag("range").over(falling), F.min("range").over(Window.partitionBy()))
    heads = heads.select(F.col("head").alias("key"), follows.alias("range"))
    borders = dealt.drop("range").join(F.broadcast(heads), "key").withColumn("border", F.lit(True))
    rows = dealt.withColumn("border", F.lit(False)).unionByName(borders)
    return rows.repartitionById(n, F.col("range")).sortWithinPartitions(F.desc("range"), "border", F.desc("doc_id"), "text").drop("key")


def spliced(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edited_fingerprints(spark: SparkSession, data_dir: str, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint all documents and, to see how well edits are told from other texts, an edited copy of each.

    The edited copy ends in the beginning of the next document by falling ``doc_id``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    frequencies = document_frequencies(docs, distinct_words)
    shares = frequencies.shares()
    in_band = spark.sparkContext.broadcast((frequencies.counts >= LEAST_DOCUMENTS) & (shares >= band[0]) & (shares <= band[1]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: deque = deque()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text, part, border in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                now = (doc_id, text, fingerprint(text, in_band.value), part, border)
                if held and held[0][3] == part and not held[0][4]:
                    rows.append(_compared(held[0], now, in_band.value))
                held.clear()
                held.append(now)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))

    return with_next(docs).mapInArrow(compare, COMPARED)


_FIELDS = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]


def _compared(row: tuple, following: tuple, in_band: np.ndarray) -> dict:
    doc_id, text, own = row[:3]
    edited = spliced(text, following[1])
    changed = own if edited == text else fingerprint(edited, in_band)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(),
        "fingerprint": own, "edited_fingerprint": changed, "near_edited": likeness(own, changed), "near_next": likeness(own, following[2]),
    }
