"""Nearest neighbours by a navigable small-world graph for each shard.

Vectors are dealt into shards of about SHARD_VECTORS.  A shard's graph is a row
of flat arrays: each vector's links on the bottom layer, and on the sparser
layers above it.  Queries go in blocks to all shards, and the shards' best
answers are merged by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml.llm.storage import saved
from tabml.sources.tables import read_table

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
LINKS = 16
BUILD_WIDTH = 80
SEARCH_WIDTH = 200


class SmallWorldGraph:
    """Hierarchical navigable small-world graph over the rows of ``vectors``.

    ``layers[0]`` has up to 2 x LINKS links for each row, higher layers LINKS;
    -1 means no link.  ``heights`` has the top layer of each row.
    """

    def __init__(self, vectors: np.ndarray, heights: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.heights, self.layers = vectors, heights, layers
        self.squares = (vectors**2).sum(axis=1)
        self.seen = np.zeros(len(vectors) + 1, np.int64)  # the last place is for -1, no link
        self.visit = 0
        self.entry = 0

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 1) -> SmallWorldGraph:
        draws = np.random.default_rng(seed).random(len(vectors))
        heights = np.minimum(-np.log(1 - draws) / np.log(LINKS), 6).astype(np.int64)
        layers = [np.full((len(vectors), LINKS * (1 if level else 2)), -1, np.int32) for level in range(heights.max(initial=0) + 1)]
        graph = cls(vectors.astype(np.float32), heights, layers)
        for row in range(1, len(vectors)):
            graph._insert(row)
        return graph

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Squared distances less the query's own square."""
        return self.squares.take(rows) - 2 * np.dot(self.vectors.take(rows, axis=0), query)

    def _walk(self, query: np.ndarray, starts: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest rows found on a layer, nearest first."""
        self.visit += 1
        seen, visit, links = self.seen, self.visit, self.layers[level]
        seen[starts] = seen[-1] = visit
        ahead = sorted(zip(self._distances(np.array(starts), query).tolist(), starts))
        best = [(-d, row) for d, row in reversed(ahead)]
        while ahead:
            distance, row = heappop(ahead)
            if len(best) >= width and distance > -best[0][0]:
                break
            near = links[row].astype(np.intp)
            near = near[seen.take(near) != visit]
            if not len(near):
                continue
            seen[near] = visit
            for d, other in zip(self._distances(near, query).tolist(), near.tolist()):
                if len(best) < width:
                    heappush(best, (-d, other))
                    heappush(ahead, (d, other))
                elif d < -best[0][0]:
                    heapreplace(best, (-d, other))
                    heappush(ahead, (d, other))
        return sorted((-d, row) for d, row in best)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` rows, those first that are nearer to the centre than to any row already chosen."""
        rows = np.array([row for _, row in found])
        near, squares = self.vectors.take(rows, axis=0), self.squares.take(rows)
        between = (squares + squares[:, None] - 2 * (near @ near.T)).astype(np.float64)
        chosen: list[int] = []
        closest = np.full(len(rows), np.inf)
        for at, (own, _) in enumerate(found):
            if own < closest[at]:
                chosen.append(at)
                np.minimum(closest, between[at], out=closest)
                if len(chosen) == most:
                    break
        taken = set(chosen)
        chosen += [at for at in range(len(rows)) if at not in taken][: most - len(chosen)]
        return rows[chosen].tolist()

    def _insert(self, row: int) -> None:
        query, square = self.vectors[row], float(self.squares[row])
        top, height = int(self.heights[self.entry]), int(self.heights[row])
        starts = [self.entry]
        for level in range(top, height, -1):
            starts = [self._walk(query, starts, 1, level)[0][1]]
        for level in range(min(top, height), -1, -1):
            found = self._walk(query, starts, BUILD_WIDTH, level)
            starts = [other for _, other in found]
            links = self.layers[level]
            chosen = self._spread([(d + square, other) for d, other in found], LINKS)
            links[row, : len(chosen)] = chosen
            for other in chosen:
                free = int(np.argmin(links[other]))
                if links[other, free] < 0:
                    links[other, free] = row
                else:
                    rows = np.append(links[other], row)
                    distances = self._distances(rows, self.vectors[other]) + self.squares[other]
                    links[other] = self._spread(sorted(zip(distances.tolist(), rows.tolist())), links.shape[1])
        if height > top:
            self.entry = row

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """The rows nearest to ``query`` that the graph leads to, nearest first."""
        starts = [self.entry]
        for level in range(int(self.heights[self.entry]), 0, -1):
            starts = [self._walk(query, starts, 1, level)[0][1]]
        return [row for _, row in self._walk(query, starts, width, 0)]


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each shard: its vectors, their ids and the graph's flat arrays.

    Repeated rows count once.  Equal vectors share a place, which keeps the
    ``k`` + 1 smallest of their ids: no answer can need more.  Vectors of different length go to different shards.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    places = vectors.select("vec_id", "vector").distinct().withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    places = saved(places, "vector-places")
    shards = -(-places.count() // SHARD_VECTORS)
    dealt = places.withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(max(1, shards)))})

    def graph(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["ids"].to_pylist(), table["vector"].to_pylist()))
        exact = np.array([vector for _, vector in rows], np.float64)
        built = SmallWorldGraph.build(exact)
        return pa.table({
            "size": table["size"][:1], "shard": table["shard"][:1], "ids": pa.array([[ids for ids, _ in rows]], pa.list_(pa.list_(pa.int64()))),
            "vectors": pa.array([exact.tobytes()], pa.binary()), "heights": pa.array([built.heights.tobytes()], pa.binary()),
            "links": pa.array([[layer.tobytes() for layer in built.layers]], pa.list_(pa.binary())), "entry": pa.array([built.entry], pa.int32()),
        })

    return saved(dealt.groupBy("size", "shard").applyInArrow(graph, "size int, shard bigint, ids array<array<bigint>>, vectors binary, heights binary, links array<binary>, entry int"), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows to each query but itself, ties to the smaller id.

    Each shard's graph is sent once, to a task that then reads the queries'
    blocks one after another.  A query id that occurs more than once is
    searched once, with the smallest of its vectors.
    """
    single = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = single.groupBy(F.size("vector").alias("size"), block.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    graphs = index.select("size", "shard", F.lit(-1).cast("bigint").alias("block"), F.struct("ids", "vectors", "heights", "links", "entry").alias("graph"))
    rows = graphs.unionByName(asked.join(index.select("size", "shard"), "size"), allowMissingColumns=True)
    by_shard = rows.repartition("size", "shard").sortWithinPartitions("size", "shard", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["graph"]:
                    shard = Shard(row["size"], **row["graph"])
                else:
                    yield shard.answers(row["queries"], k)

    found = by_shard.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


class Shard:
    """A shard's graph with the exact vectors and ids of its places."""

    def __init__(self, size: int, ids: list[list[int]], vectors: bytes, heights: bytes, links: list[bytes], entry: int):
        self.ids = ids
        self.exact = np.frombuffer(vectors, np.float64).reshape(-1, size)
        layers = [np.frombuffer(layer, np.int32).reshape(len(self.exact), -1) for layer in links]
        self.graph = SmallWorldGraph(self.exact.astype(np.float32), np.frombuffer(heights, np.int64), layers)
        self.graph.entry = entry

    def answers(self, queries: list[dict], k: int) -> pa.RecordBatch:
        """The best ``k`` answers to each query."""
        rows = []
        for query in queries:
            vector = np.array(query["vector"], np.float64)
            near = self.graph.search(vector.astype(np.float32))[: 2 * k + 2]
            distances = np.sqrt(((self.exact[near] - vector) ** 2).sum(axis=1)).tolist()
            best: dict[int, float] = {}
            for distance, i in sorted((d, i) for d, row in zip(distances, near) for i in self.ids[row] if i != query["vec_id"]):
                best.setdefault(i, distance)
            rows += [(query["vec_id"], i, d) for i, d in list(best.items())[:k]]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest embeddings to those whose id is divisible by ``every``, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    return search_index(build_index(vectors, k), vectors.where(F.col("vec_id") % every == 0), k)
