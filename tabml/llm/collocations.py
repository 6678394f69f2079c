"""Find word sequences that occur far more often together than their parts would by chance.

A corpus has too many different phrases to count them all, so the frequent ones
are found first.  Phrases are dealt by hash into parts, and each part is summed
up in a Misra-Gries summary: a limited number of counters from which, whenever
they run out, the same amount is taken off all.  With more counters than the
part's mass divided by the least count, less than that count is ever taken off,
so no frequent phrase is lost, whatever the order in which summaries merge.  A
second pass over the texts counts the phrases that are left exactly.

What a part keeps is passed on as bits of a table of fixed size.  Phrases that
share a bit with a frequent one are counted too and then left out, so the table
bounds memory and never changes a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.storage import saved
from tabml.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
NO_LANGUAGE = "und"
TABLE_BITS = 27
PART_CHARACTERS = 32_000_000
TEXT_BYTES = 3_000_000
HELD_PHRASES = 200_000
PHRASE_PARTS = 4096

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_random = np.random.default_rng(29)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FOLD
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """The words of several texts: where each lies in ``data``, its hash, its piece and its text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray

    def phrase(self, first: int, length: int) -> str:
        """``length`` words from word ``first`` on, with single spaces between them."""
        return b" ".join(self.data[self.starts[first] : self.ends[first + length - 1]].split()).decode()


def words_of(texts: list[bytes]) -> Words:
    """Split lower-cased texts at sentence marks and line ends into pieces, and these at spaces and tabs into words."""
    data = b"\n".join(texts) + b"\n"
    codes = np.frombuffer(data, np.uint8)
    kinds = _KIND[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (kinds == 0).astype(np.int8)])))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.multiply.accumulate(np.full(sizes.max(initial=0) + 1, _STEP))
    terms = _BYTE[codes[kinds == 0]] * powers[inside]
    hashes = _mixed(np.add.reduceat(terms, np.cumsum(sizes) - sizes)) if len(starts) else np.zeros(0, np.uint64)
    bounds = np.cumsum([len(text) + 1 for text in texts])
    return Words(data, starts, ends, hashes, np.cumsum(kinds == 2, dtype=np.int32)[starts], np.searchsorted(bounds, starts, "right"))


def phrase_hashes(words: Words, languages: list[str], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the length, the phrases' hashes and their first words."""
    seeds = np.array([xxhash.xxh3_64_intdigest(language) for language in languages], np.uint64)
    hashes = _mixed(seeds[words.texts] + words.hashes)
    first = np.arange(len(hashes))
    yield 1, hashes, first
    for length in range(2, longest + 1):
        whole = first + length - 1 < len(words.hashes)
        first, hashes = first[whole], hashes[whole]
        whole = words.pieces[first] == words.pieces[first + length - 1]
        first, hashes = first[whole], hashes[whole]
        hashes = _mixed(hashes * _STEP + words.hashes[first + length - 1])
        yield length, hashes, first


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts with A-Z lower-cased and their languages, in batches of about TEXT_BYTES bytes."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_buffer().to_pybytes().lower() if text.is_valid else b""
            texts.append(data)
            languages.append(language)
            size += len(data)
            if size >= TEXT_BYTES:
                yield texts, languages
                texts, languages, size = [], [], 0
    if texts:
        yield texts, languages


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _part(key: tuple[str, str, int]) -> int:
    """The part in which a language's phrase is added up."""
    return zlib.crc32(f"{key[0]} {key[1]}".encode()) % PHRASE_PARTS


class Summary:
    """A Misra-Gries summary of ``capacity`` counters; ``taken`` is what every count may lack.

    Added counts wait until they are several times the capacity, so that less is taken off.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)
        self.taken = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waits = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.waits += len(keys)
        if self.waits > 8 * self.capacity + 100_000:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.waiting, self.waits = [], 0
        self.keys, self.counts = summed(np.concatenate(keys), np.concatenate(counts))
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.taken += least
            kept = self.counts > least
            self.keys, self.counts = self.keys[kept], self.counts[kept] - least

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have been added ``least`` times or more."""
        self.merge()
        return self.keys[self.counts + self.taken >= least]


def frequent_table(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """Bits by the first TABLE_BITS bits of a phrase's hash; set for all that occur ``least`` times or more."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # Every part has a slice of the table, and a bounded share of the phrases.
    bits = min(TABLE_BITS - 3, max(6, int(characters // PART_CHARACTERS).bit_length()))
    parts, slice_bits = 1 << bits, TABLE_BITS - bits

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(parts, np.int64)
        for own, languages in _batches(batches):
            hashes, counts = np.unique(np.concatenate([h for _, h, _ in phrase_hashes(words_of(own), languages, longest)]), return_counts=True)
            ends = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(parts + 1))
            keys = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
            sums = np.concatenate([[0], np.cumsum(counts)])
            mass += np.diff(sums[ends])
            # Differences of sorted keys and small counts take little room once compressed.
            rows = [(p, np.diff(keys[a:b], prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), counts[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()) for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.nulls(len(rows), pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())], ["part", "mass", "keys", "counts"])
        found = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(mass[found]), pa.nulls(len(found), pa.binary()), pa.nulls(len(found), pa.binary())], ["part", "mass", "keys", "counts"])

    def column(data: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = summary = None
        mass = 0

        def slice_of() -> pa.RecordBatch:
            kept = np.zeros(1 << slice_bits, bool)
            if summary is not None:
                kept[summary.frequent(least) >> np.uint32(32 - slice_bits)] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(kept).tobytes()], pa.binary())], ["part", "bits"])

        for batch in batches:
            for row in range(batch.num_rows):
                at, own, keys, counts = (c[row].as_py() for c in batch.columns)
                if at != part:
                    if part is not None:
                        yield slice_of()
                    part, summary, mass = at, None, 0
                if own is not None:
                    mass += own
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.cumsum(column(keys), dtype=np.uint32), column(counts).astype(np.int64))
        if part is not None:
            yield slice_of()

    shares = texts.select("lang", "text").mapInArrow(dealt, "part int, mass bigint, keys binary, counts binary")
    # The parts' masses come first: they decide how many counters each summary needs.
    ordered = shares.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in ordered.mapInArrow(summarised, "part int, bits binary").collect():  # 2 ** TABLE_BITS bits in all
        at = row.part << (slice_bits - 3)
        table[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``a`` of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Occurrences may overlap but do not cross sentence marks or line ends.  One
    row a language with an empty phrase and 0 ``words`` has the number of all
    its words.  A null ``lang`` counts as NO_LANGUAGE, a null text as empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    table = docs.sparkSession.sparkContext.broadcast(frequent_table(texts, least, longest))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str, int], int] = {}

        def rows() -> pa.RecordBatch:
            """A row for each part of the phrases: a task's counts are many times as many as the parts."""
            keys = sorted(totals, key=_part)
            ends = np.searchsorted([_part(key) for key in keys], np.arange(PHRASE_PARTS + 1))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*keys), (pa.string(), pa.string(), pa.int32()))]
            counts = pa.StructArray.from_arrays([*columns, pa.array(map(totals.get, keys), pa.int64())], ["lang", "phrase", "words", "n"])
            return pa.RecordBatch.from_arrays([pa.array(np.arange(PHRASE_PARTS), pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counts)], ["part", "counts"])

        for own, languages in _batches(batches):
            words = words_of(own)
            for text, n in zip(*(x.tolist() for x in np.unique(words.texts, return_counts=True))):
                totals[languages[text], "", 0] = totals.get((languages[text], "", 0), 0) + n
            for length, hashes, first in phrase_hashes(words, languages, longest):
                bit = (hashes >> np.uint64(64 - TABLE_BITS)).view(np.int64)
                kept = (table.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                _, at, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                for word, n in zip(first[kept][at].tolist(), counts.tolist()):
                    key = languages[words.texts[word]], words.phrase(word, length), length
                    totals[key] = totals.get(key, 0) + n
            if len(totals) > HELD_PHRASES:
                yield rows()
                totals.clear()
        if totals:
            yield rows()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def sums() -> pa.Table:
            return pa.concat_tables(held).group_by(["lang", "phrase", "words"]).aggregate([("a", "sum")]).rename_columns(["lang", "phrase", "words", "a"])

        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column(0)[row].as_py() != part:
                    if held:
                        yield from sums().to_batches()
                    part, held = batch.column(0)[row].as_py(), []
                held.append(pa.Table.from_struct_array(batch.column(1)[row].values).rename_columns(["lang", "phrase", "words", "a"]))
                if sum(table.num_rows for table in held[1:]) > max(HELD_PHRASES, held[0].num_rows):
                    held = [sums()]
        if held:
            yield from sums().to_batches()

    shares = texts.mapInArrow(counted, "part int, counts array<struct<lang: string, phrase: string, words: int, n: bigint>>")
    totals = shares.repartition("part").sortWithinPartitions("part").mapInArrow(added, "lang string, phrase string, words int, a bigint")
    return totals.where((F.col("a") >= least) | (F.col("words") == 0))


def first_words(phrase: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(1), n), " ")


def last_words(phrase: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), -n, n), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int | None = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts suggest.

    A phrase of ``a`` occurrences, cut into two parts with ``l`` and ``r`` among
    ``n`` words, scores floor(1000 a n / (l r)); its lowest-scoring cut counts.
    Phrases that never occur outside one longer phrase are left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  ``docs`` has ``lang`` and ``text``; other columns are ignored.
    """
    counts = saved(phrase_counts(docs, least, longest), "phrase-counts")
    phrases = counts.where("words > 0").select("lang", "phrase", "words", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", "a", cut)
    cuts = cuts.withColumns({"left": first_words(F.col("phrase"), F.col("k")), "right": last_words(F.col("phrase"), F.col("words") - F.col("k"))})
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(n)), ["lang", part])
    cuts = saved(cuts, "phrase-cuts")
    # If a longer phrase is as frequent, so is the one that has just one word more.
    whole = F.when((F.col("k") == F.col("words") - 1) & (F.col("l") == F.col("a")), F.col("left")), F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.col("right"))
    inner = cuts.select("lang", F.explode(F.array(*whole)).alias("phrase")).where("phrase is not null").distinct()
    totals = saved(counts.where("words = 0").select("lang", F.col("a").alias("n")), "language-words")
    score = F.expr("(1000 * (cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.join(inner, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = best.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank")
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language in the documents that belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
