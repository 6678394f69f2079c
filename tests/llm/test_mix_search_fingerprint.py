"""Source mixing, neighbour search and fingerprints against plain versions."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import fingerprints, mixing, neighbours


def plain_targets(sizes):
    """Shares by weight with a cap at three times a source's size; the excess is shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: at % 3 + 1 for at, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        shares = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if shares[s] > 3 * sizes[s]]
        if not above:
            return fixed | shares
        fixed |= {s: 3.0 * sizes[s] for s in above}


def test_mix_takes_each_source_near_its_target(spark, medium_dir):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = mixing.source_mix(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id].text or "")) and r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    assert sorted(rows) == sorted(mixing.source_mix(spark, medium_dir).collect())


def test_mix_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (4, "z " * 100, "b"), (None, "q", "c")]
    docs = spark.createDataFrame([(*r, 9, 9) for r in rows], "doc_id bigint, text string, source string, size int, place int")
    mixed = mixing.mix_documents(docs)
    # The null text is all of its source, which has no words to take.
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {None, 2, 3, 4}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_documents_without_ids_are_mixed_one_by_one(spark):
    """Invented texts: the target of source a is a quarter of its words."""
    rows = [(None, f"word{i}", source) for source, n in (("a", 400), ("b", 100), ("c", 100)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = {r.source: r["count"] for r in mixing.mix_documents(docs).groupBy("source").count().collect()}
    assert taken == pytest.approx({"a": 100, "b": 200, "c": 300}, abs=1)


def test_neighbours_found_nearly_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 16))
    vectors[100:140] = vectors[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").where(neighbours.usable(F.col("vector")))
    assert frame.count() == len(vectors)
    found = {}
    for r in neighbours.search_index(neighbours.build_index(frame, 10), frame.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    right = 0
    for query in range(0, 2000, 50):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(2000), distances)) if i != query][:10]
        got = [found[query][rank] for rank in range(1, 11)]
        assert got == sorted(got, key=lambda x: (x[1], x[0])) and all(d == pytest.approx(distances[i], abs=1e-12) for i, d in got)
        right += len(set(best) & {i for i, _ in got})
    assert right / 400 >= 0.9
    assert [found[100][rank][0] for rank in range(1, 11)] == list(range(101, 111))


def test_graph_leads_to_every_row_of_a_small_shard():
    """Most places for links are empty there; an empty one must not stand for the last row."""
    for n in range(1, 40):
        vectors = np.random.default_rng(n).normal(size=(n, 4))
        graph = neighbours.SmallWorldGraph.build(vectors)
        query = vectors[0].astype(np.float32)
        best = np.argsort(((graph.vectors - query) ** 2).sum(axis=1))
        assert graph.search(query) == best.tolist()


def test_repeated_rows_and_several_blocks(spark, monkeypatch):
    """Every row stands there twice; one id also has a second vector."""
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    rows = [(i, [float(i), 1.0]) for i in range(200)] * 2 + [(199, [500.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = {}
    for r in neighbours.search_index(neighbours.build_index(frame, 4), frame.where("vec_id % 5 = 0"), 4).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert found.keys() == set(range(0, 200, 5))
    for query, got in found.items():
        best = sorted((abs(i - query), i) for i in range(200) if i != query)[:4]
        assert got == {rank: (i, float(d)) for rank, (d, i) in enumerate(best, 1)}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id bigint, vector array<double>")
    rows = neighbours.search_index(neighbours.build_index(few, 10), few, 10).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.search_index(neighbours.build_index(few.limit(0), 10), few.limit(0), 10).count() == 0


def test_fingerprints_of_documents_and_their_edits(spark, medium_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    order = sorted(docs, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, medium_dir).collect()}
    assert rows.keys() == docs.keys()
    prints = {}
    for doc_id, r in rows.items():
        text, after = docs[doc_id], docs[following[doc_id]]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    other = [r for i, r in rows.items() if docs[i] != docs[following[i]] and r.n_chars > 200]
    assert np.mean([r.near_edited > r.near_next for r in other]) > 0.9


def test_terms_of_a_single_document_do_not_change_its_fingerprint(spark, tmp_path):
    """Invented texts: two documents each share five words, and every document has one word of its own."""
    rows = [(i, " ".join([*(f"pair{i // 2}x{k}" for k in range(5)), f"single{i}"])) for i in range(120)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    prints = {r.doc_id: r.fingerprint for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert all(prints[i] == prints[i + 1] for i in range(0, 120, 2))
