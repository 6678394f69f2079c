"""Group documents that are copies or near copies of each other.

Texts are compared by their word shingles, weighted by term frequency and
damped inverse document frequency, so that boilerplate counts less.  Improved
consistent weighted sampling draws the same shingle from two texts with a
chance equal to their weighted Jaccard similarity; texts that agree in a band
of draws are compared in full.

Equal texts are settled first, by hash.  The others meet in their bands, in
blocks of bounded size, which hold every text's shingles.  There each text is
compared with those that no link joins to it yet, most typical texts first, so a
block of texts that belong together costs about one comparison each and gives
fewer links than it has texts.  The first bands join nearly all texts that belong
together.  The others, and bands that fill several blocks, are gone through
afterwards, and only where they still hold several groups: there each text meets
all that are in another group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.frequencies import buckets, document_frequencies, word_hashes
from tabml.llm.storage import saved
from tabml.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
LEAST_WEIGHT = 0.75
RARE = 1000
FIRST_BANDS = 5
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 8_000_000

_DRAWS = BANDS * ROWS
_random = np.random.default_rng(17)
_ODD = _random.integers(1, 2**62, _DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = _random.integers(1, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Gamma(2, 1) and uniform variates of the sampling scheme, looked up by hash.
_RATE = _random.gamma(2, 1, 1 << 12).astype(np.float32)
_SHIFT = _random.random(1 << 12).astype(np.float32)
_LOG_COST = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)
_UNIT_STEP = _RATE * (1 - _SHIFT)
_FOLD = np.uint64(0xBF58476D1CE4E5B9)
_CHUNK = 2048


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _FOLD
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of SHINGLE_WORDS words; a shorter text is one shingle, a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    words = np.append(words, np.zeros(max(0, SHINGLE_WORDS - len(words)), np.uint64))
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for at, factor in enumerate(_WORDS):
        total += words[at : at + n] * factor
    return _mixed(total)


def rarity_weights(shares: np.ndarray) -> np.ndarray:
    """LEAST_WEIGHT for shingles in all documents, rising with the log of rarity to 1 at one in RARE."""
    rarity = np.log(1 / np.clip(shares, 1 / RARE, 1)) / np.log(RARE)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity).astype(np.float32)


def weighted_shingles(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles and their weights."""
    found, counts = np.unique(shingles(text), return_counts=True)
    return found, (1 + np.log(counts)).astype(np.float32) * rarity[buckets(found)]


def draws(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hashes of BANDS x ROWS consistent weighted samples."""
    least = np.full(_DRAWS, np.inf, np.float32)
    drawn = np.zeros(_DRAWS, np.uint64)
    rows = np.arange(_DRAWS)
    unit = weights == 1
    # Most shingles weigh 1, which needs no logarithm and no step.
    for own in (unit, ~unit):
        own_found, logs = found[own], np.log(weights[own])
        for at in range(0, len(own_found), _CHUNK):
            part = own_found[at : at + _CHUNK]
            bits = _ODD[:, None] * part[None, :]
            draw = (bits >> np.uint64(52)).view(np.int64)
            cost = _LOG_COST.take(((bits >> np.uint64(36)) & np.uint64(0xFFFF)).view(np.int64))
            if own is unit:
                cost -= _UNIT_STEP.take(draw)
                best = cost.argmin(axis=1)
                sample = part[best]
            else:
                rate, shift = _RATE.take(draw), _SHIFT.take(draw)
                step = np.floor(logs[at : at + _CHUNK] / rate + shift)
                cost -= rate * (step - shift + 1)
                best = cost.argmin(axis=1)
                sample = part[best] + step[rows, best].astype(np.int64).astype(np.uint64)
            lower = cost[rows, best] < least
            least[lower] = cost[rows, best][lower]
            drawn[lower] = _mixed(sample)[lower]
    return drawn


def band_keys(drawn: np.ndarray) -> np.ndarray:
    """One key for each band of draws."""
    keys = (drawn.reshape(BANDS, ROWS) * _WORDS[:ROWS]).sum(axis=1, dtype=np.uint64)
    return _mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 if both are empty."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][a], other[1][b]).sum())
    total = float(one[1].sum() + other[1].sum()) - shared
    return shared / total if total else 0.0


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for links ``a``-``b``; roots have no row.

    Nodes are hung on their smallest neighbour in turns, over larger and over
    smaller neighbours, until each hangs on one root.  Neighbours are never gathered in one place.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        between = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1")
        if not between.count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(smaller.union(least.toDF("a", "b")).distinct(), "links")


def links_within(shingles: list[np.ndarray], weights: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows that are alike and together join all groups of rows that any such pair joins.

    Rows with the same number in ``groups`` need no link.  Each found link joins
    two groups, so there are fewer links than rows.
    """
    _, common, counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    sizes = np.array([len(own) for own in shingles])
    starts = np.cumsum(sizes) - sizes
    totals = np.array([own.sum(dtype=np.float64) for own in weights])
    # The row that shares most with the others joins most of them at once.
    typical = np.argsort(-np.add.reduceat(counts[common], starts) / sizes, kind="stable")
    own = [common[at : at + n] for at, n in zip(starts.tolist(), sizes.tolist())]
    groups = np.unique(groups, return_inverse=True)[1]
    marked = np.zeros(len(counts), np.float32)
    links = []
    for turn, row in enumerate(typical.tolist()):
        others = typical[turn + 1 :]
        others = others[(groups[others] != groups[row]) & (np.minimum(totals[others], totals[row]) >= SIMILARITY * np.maximum(totals[others], totals[row]) * 0.9999)]
        if not len(others):
            continue
        marked[own[row]] = weights[row]
        both = np.minimum(marked[np.concatenate([own[other] for other in others])], np.concatenate([weights[other] for other in others]))
        marked[own[row]] = 0
        shared = np.add.reduceat(both, np.cumsum(sizes[others]) - sizes[others], dtype=np.float64)
        alike = others[shared >= SIMILARITY * (totals[others] + totals[row] - shared)]
        joined, first = np.unique(groups[alike], return_index=True)
        links += [(row, other) for other in alike[first].tolist()]
        groups[np.isin(groups, joined)] = groups[row]
    return links


def in_blocks(members: DataFrame) -> DataFrame:
    """Add ``block``: large bands are dealt into blocks; the first text is in each of them."""
    blocks = F.col("blocks")
    own = F.array(F.pmod(F.xxhash64("key", "order"), blocks))
    return members.withColumn("block", F.explode(F.when(F.col("order") == F.col("first"), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(own)))


def in_meeting_blocks(members: DataFrame) -> DataFrame:
    """Add ``block`` such that any two texts of a band that are in different groups share one.

    A band is a grid of blocks: all texts are dealt over its rows, and those outside
    the band's largest group over its columns too.  A text is in all blocks of its row and column.
    """
    sizes = members.groupBy("key", "root").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "root")).alias("largest"))
    placed = members.join(largest, "key")
    outside = F.col("root") != F.col("largest.root")
    rows = F.col("blocks")
    columns = F.ceil(rows * (F.col("n") - F.col("largest.size")) / F.col("n"))
    row, column = F.pmod(F.xxhash64("key", "order"), rows), F.pmod(F.xxhash64("order", "key"), columns)
    along = F.sequence(row * columns, (row + 1) * columns - 1)
    down = F.sequence(column, column + (rows - 1) * columns, columns)
    return placed.withColumn("block", F.explode(F.when(outside, F.array_union(along, down)).otherwise(along)))


def block_links(dealt: DataFrame) -> DataFrame:
    """Links ``a``-``b`` between texts of the same ``key`` and ``block`` that are alike and in different groups."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _blocks(batches):
            nodes, roots = (blocks.column(name).to_numpy() for name in ("node", "root"))
            shingles = [np.frombuffer(own.as_buffer(), np.uint32) for own in blocks.column("shingles")]
            weights = [np.frombuffer(own.as_buffer(), np.float32) for own in blocks.column("weights")]
            edges = np.flatnonzero(blocks.column("starts").to_numpy(zero_copy_only=False)).tolist()
            found = [(at + x, at + y) for at, end in zip(edges, [*edges[1:], len(nodes)]) if end > at + 1 for x, y in links_within(shingles[at:end], weights[at:end], roots[at:end])]
            ends = nodes[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    columns = ["key", "block", "node", "root", "shingles", "weights"]
    return dealt.select(columns).repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(links, "a bigint, b bigint")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that hold whole blocks; ``starts`` marks each block's first row."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        starts = _starts(batch)
        last = int(np.flatnonzero(starts)[-1]) if len(starts) else 0
        if last:
            yield batch.slice(0, last).append_column("starts", pa.array(starts[:last]))
        held = batch.slice(last)
    if held is not None and held.num_rows:
        yield held.append_column("starts", pa.array(_starts(held)))


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    keys, blocks = batch.column("key").to_numpy(), batch.column("block").to_numpy()
    starts = np.ones(len(keys), bool)
    starts[1:] = (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])
    return starts


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group, for every document.

    Equal texts belong together, empty ones too; a null text stays alone.  Rows
    with the same ``doc_id`` and text give one row; a null ``doc_id`` gives none.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    shares = document_frequencies(docs, lambda text: np.unique(shingles(text))).shares()
    rarity = docs.sparkSession.sparkContext.broadcast(rarity_weights(shares))

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        found = (weighted_shingles(text.as_py(), rarity.value) for text in texts)
        return pa.array([band_keys(draws(*own)) if len(own[0]) else [] for own in found], pa.list_(pa.int64()))

    own = F.col("text").isNull()
    content = F.struct(F.when(own, F.col("doc_id")).otherwise(F.xxhash64("text")).alias("one"), F.when(own, 0).otherwise(F.xxhash64(F.lit(1), "text")).alias("other"))
    signed = saved(docs.select("doc_id", content.alias("content"), keys("text").alias("keys")), "signatures")
    # A text's copies are represented by the one with the smallest id.
    distinct = saved(signed.groupBy("content").agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("content", "first.*"), "distinct-texts")
    roots = _linked(distinct.select(F.posexplode("keys").alias("band", "key"), F.col("doc_id").alias("node")), docs, rarity)
    by_text = distinct.join(roots, distinct.doc_id == roots.node, "left").select("content", F.coalesce("root", "doc_id").alias("group_id"))
    return signed.select("doc_id", "content").join(by_text, "content").select("doc_id", "group_id").distinct()


def _linked(members: DataFrame, docs: DataFrame, rarity) -> DataFrame:
    """Components of the texts (``node``) that are alike and share a band (its number, ``band``, and ``key``)."""

    @F.arrow_udf("struct<n: int, shingles: binary, weights: binary>")
    def weighted(texts: pa.Array) -> pa.Array:
        found = [weighted_shingles(text.as_py(), rarity.value) for text in texts]
        # Half of a shingle's hash tells the few thousand of two texts apart.
        short = [(own >> np.uint64(32)).astype(np.uint32).tobytes() for own, _ in found]
        columns = [pa.array([len(own) for own, _ in found], pa.int32()), pa.array(short, pa.binary()), pa.array([weights.tobytes() for _, weights in found], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n", "shingles", "weights"])

    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "key"), "band-members")
    # As a table of its own, whose size Spark knows, the ids need not send all texts through a shuffle.
    nodes = saved(members.select("node").distinct(), "compared-texts")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node")
    texts = saved(texts.select("node", weighted("text").alias("own")).select("node", "own.*"), "text-shingles")
    room = members.join(texts.select("node", F.col("n").alias("shingles")), "node").groupBy("key").agg(F.sum("shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    order = F.xxhash64("node")
    members = members.join(room, "key").select("band", "key", "node", "n", blocks.alias("blocks"), order.alias("order"))
    members = saved(members.join(members.groupBy("key").agg(F.min("order").alias("first")), "key"), "placed-members")

    dealt = in_blocks(members.where(F.col("band") < FIRST_BANDS)).withColumn("root", F.col("node"))
    links = saved(block_links(dealt.join(texts.drop("n"), "node")), "similar-texts")
    roots = connected(links)
    left = members.where((F.col("blocks") > 1) | (F.col("band") >= FIRST_BANDS))
    left = left.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = left.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = saved(left.join(several.select("key"), "key"), "open-members")
    more = block_links(in_meeting_blocks(left).join(texts.drop("n"), "node"))
    return connected(links.union(saved(more, "similar-texts")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without all but the first (by ``doc_id``) of each near-duplicate group.

    Of rows that repeat both ``doc_id`` and text one stays.  Rows without a ``doc_id`` all stay.
    """
    # One doc_id may stand on different texts, so both together tell documents apart.
    known = docs.where("doc_id is not null").withColumn("document", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(known.select(F.col("document").alias("doc_id"), "text")).withColumnRenamed("doc_id", "document")
    ids = saved(known.groupBy("document").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")), "document-ids")
    first = groups.join(ids, "document").groupBy("group_id").agg(F.min(F.struct("doc_id", "document", "rows")).alias("first"))
    first = saved(first.select("first.document", "first.rows"), "first-copies")
    kept = known.join(first.where("rows = 1"), "document", "left_semi")
    once = known.join(first.where("rows > 1"), "document", "left_semi").dropDuplicates(["document"])
    return kept.unionByName(once).drop("document").unionByName(docs.where("doc_id is null"))
