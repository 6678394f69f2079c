"""Which openings conversations share: a prefix trie over their turns.

Conversations are sorted by their turns' digests, so that all which start alike
are neighbours.  Blocks of the sorted rows are worked on by themselves.  In a
block the number of turns that neighbours share is kept in a sparse table for
range minima; every prefix then finds the first and the last conversation that
start with it by binary search, independently of all others.

A prefix at the edge of a block may go on in the next one.  These are few, the
paths of a block's first and last conversation, and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.storage import saved

BLOCK_TURNS = 1_000_000
DIGEST = 16

_NODE = "depth bigint, conv_id bigint, parent_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, ends_sha256 string"
_OPEN = "key binary, above array<binary>, size bigint, first bigint, ends string"


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (an array of ``role`` and ``text``) from one row a turn.

    Turns without a number come first; equal numbers are ordered by role and text.
    A null role or text is an empty one.  Repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return conversations.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digest(turn: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])))


class Minima:
    """Sparse table: the least of any run of values in two look-ups."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least of the values from each ``first`` to its ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] + 1 - (1 << k)])
        return out

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest rows around ``at`` whose neighbours all share ``least`` or more; value i is shared by rows i - 1 and i."""
        left, right = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            start = left + 1 - step
            fits = np.flatnonzero(start >= 1)
            left[fits[level[start[fits]] >= least[fits]]] -= step
            fits = np.flatnonzero(right + step < len(self.levels[0]))
            right[fits[level[right[fits] + 1] >= least[fits]]] += step
        return left, right


def shared_turns(digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    common = np.minimum(sizes[1:], sizes[:-1]) + 1  # one more, where a difference is certain
    begin = np.cumsum(common) - common
    turn = np.arange(common.sum()) - np.repeat(begin, common)
    row = np.repeat(np.arange(len(common)), common)
    inside = turn < common[row] - 1
    differ = np.where(inside, turn, common[row] - 1)
    one, other = digests[(starts[row] + turn)[inside]], digests[(starts[row + 1] + turn)[inside]]
    differ[np.flatnonzero(inside)[(one == other).all(axis=1)]] = np.iinfo(np.int64).max
    return np.concatenate([[-1], np.minimum.reduceat(differ, begin)]) if len(common) else np.array([-1])


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def block_nodes(ids: np.ndarray, paths: list[bytes], characters: np.ndarray) -> pa.RecordBatch:
    """The trie of one block of sorted conversations; ``characters`` has the text length of every turn, in order."""
    rows = len(ids)
    sizes = np.array([len(path) // DIGEST for path in paths], np.int64)
    starts = _running(sizes)[:-1]
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    shared = shared_turns(digests, starts, sizes)
    minima = Minima(shared)
    # Each row brings the prefixes that the row before it has not: a walk through the trie, tops first.
    new = sizes - shared
    first = _running(new)
    row = np.repeat(np.arange(rows), new)
    depth = np.arange(first[-1]) - first[row] + shared[row] + 1
    left, right = minima.extents(row, depth)
    above = np.maximum(np.arange(len(row)) - 1, 0)
    tops = first[:-1][(new > 0) & (np.arange(rows) > 0)]
    holder = minima.extents(row[tops], depth[tops] - 1)[0]
    above[tops] = first[holder] + depth[tops] - 1 - shared[holder] - 1
    members = right - left + 1
    smallest = Minima(ids).between(left, right)
    text = np.where(depth > 0, characters[np.minimum(starts[row] + np.maximum(depth, 1) - 1, max(len(characters) - 1, 0))] if len(characters) else 0, 0)
    open_ = (left == 0) | (right == rows - 1)
    past = first[right + 1]
    children = np.bincount(above[1:], weights=~open_[1:], minlength=len(row)).astype(np.int64)
    has_child = past > np.arange(len(row)) + 1
    leaves, saved_ = _running(~open_ & ~has_child), _running(np.where(open_, 0, (members - 1) * text))
    # Equal conversations follow each other; they end at the last prefix of the first of them.
    runs = np.flatnonzero(new > 0)
    ends = {int(first[a] + new[a] - 1): ",".join(map(str, ids[a:b].tolist())) for a, b in zip(runs, [*runs[1:], rows])}
    nothing = hashlib.sha256(b"").hexdigest()
    hashed = [nothing] * len(row)
    for node, text_ids in ends.items():
        hashed[node] = hashlib.sha256(text_ids.encode()).hexdigest()
    keys, lines = [None] * len(row), [None] * len(row)
    for node in np.flatnonzero(open_).tolist():
        path, d = paths[row[node]], int(depth[node])
        lines[node] = [hashlib.md5(path[: DIGEST * k]).digest() for k in range(d + 1)] if not node or above[node] != node - 1 else [*lines[node - 1], hashlib.md5(path[: DIGEST * d]).digest()]
        keys[node] = lines[node][-1]
    parents = [None if open_[p] else int(smallest[p]) for p in above.tolist()]
    # A closed prefix below an open one learns its parent's id later, by the parent's key.
    beside = [lines[n] if open_[n] else [keys[p]] if open_[p] else None for n, p in enumerate(above.tolist())]
    own_ends = [ends.get(n) if open_[n] else None for n in range(len(row))]
    nodes = np.arange(len(row))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(depth), pa.array(smallest), pa.array(parents, pa.int64()), pa.array(members), pa.array(children),
            pa.array(leaves[past] - leaves[nodes]), pa.array(saved_[past] - saved_[nodes]), pa.array(hashed, pa.string()),
            pa.array(keys, pa.binary()), pa.array(beside, pa.list_(pa.binary())), pa.array(np.asarray(text, np.int64)), pa.array(ids[row]), pa.array(own_ends, pa.string()),
        ],
        [field.split()[0] for field in f"{_NODE}, {_OPEN}".split(", ")],
    )


def _blocks(batches: Iterable[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows + batch.column("path").nbytes // DIGEST
        if size >= turns:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held and sum(batch.num_rows for batch in held):
        yield pa.Table.from_batches(held)


def _ends_hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the parts of each key's list, which come in order."""
    key = state = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["key", "ends_sha256"])

    for batch in batches:
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if key is not None:
                    yield row()
                key, state = own, hashlib.sha256(ends.encode())
            else:
                state.update(("," + ends).encode())
    if key is not None:
        yield row()


def conversation_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one (``depth`` 0) included.

    ``conversations`` has ``conv_id`` (a distinct whole number) and ``turns`` (``role`` and ``text``,
    without nulls); other columns are ignored.  An empty table has no openings.

    Returns ``conv_id``, the smallest conversation that starts so; ``depth`` in turns; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves``, the openings in its subtree that nothing follows;
    ``saved_tokens``, the characters in its subtree that need no second processing when
    equal openings are processed once; and ``ends_sha256``, a digest of the ids that end here.
    """
    path = F.array_join(F.transform("turns", lambda t: F.hex(_digest(t))), "")
    sequences = saved(conversations.select("conv_id", F.unhex(path).alias("path"), F.transform("turns", lambda t: F.length(t["text"])).alias("characters")), "conversation-digests")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_turns):
            characters = block.column("characters").combine_chunks()
            characters = characters if isinstance(characters, pa.Array) else pa.concat_arrays(characters.chunks)
            yield block_nodes(block.column("conv_id").to_numpy(), block.column("path").to_pylist(), characters.flatten().to_numpy(zero_copy_only=False).astype(np.int64))

    ordered = sequences.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = saved(ordered.mapInArrow(nodes, f"{_NODE}, {_OPEN}"), "conversation-prefixes")

    parts = found.where("key is not null")
    merged = parts.groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("above").alias("above"), F.first("size").alias("size"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    merged = saved(merged.withColumn("parent", F.when(F.col("depth") > 0, F.get("above", F.col("depth").cast("int") - 1))), "shared-prefixes")
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("more"))
    whole = merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What a merged prefix adds itself goes to all merged prefixes above it.
    own = whole.select(F.explode("above").alias("key"), (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    added = own.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    ends = parts.where("ends is not null").select("key", "first", "ends").repartition("key").sortWithinPartitions("key", "first")
    hashed = ends.mapInArrow(_ends_hashed, "key binary, ends_sha256 string")
    names = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_id"))
    shared = whole.join(added, "key").join(hashed, "key", "left").join(names, "parent", "left")

    columns = ["conv_id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    shared = shared.withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved": F.col("saved") + F.col("own"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))})
    inner = found.where("key is null").withColumn("parent", F.get("above", F.lit(0))).join(names.withColumnRenamed("parent_id", "named"), "parent", "left")
    inner = inner.withColumn("parent_id", F.coalesce("named", "parent_id"))
    return inner.select(columns).unionByName(shared.select(columns)).withColumnsRenamed({"parent_id": "parent_conv_id", "saved": "saved_tokens"})
