"""Held-out accuracy of the text and url classifiers, and their answers to odd rows."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm import labelled, quality, toxicity, urls


def ranked_right(rows):
    """Share of (labelled 1, labelled 0) pairs that the scores put in order."""
    ones = np.array([r.score for r in rows if r.label == 1])
    zeros = np.array([r.score for r in rows if r.label == 0])
    return ((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2)


@pytest.mark.parametrize(("job", "label"), [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_documents_are_told_apart(spark, job, label):
    # The smaller tables hold too few toxic documents to learn and judge from.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    scored = job(spark, data_dir).cache()
    assert scored.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.3)").isEmpty()
    assert ranked_right(scored.where("held_out").join(labels, "doc_id").collect()) > 0.95


# Invented rows: no text, no words, one very long text, repeated rows.
ODD = [(1, None), (2, ""), (3, " \n"), (4, "word! " * 50_000), (5, "same"), (5, "same"), (None, "no id")]


def test_odd_documents_and_clashing_columns(spark, small_dir):
    docs = spark.createDataFrame([(i, t, 0.5, "f", 1) for i, t in ODD], "doc_id bigint, text string, score double, features string, label int")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    known = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    model = quality.train_quality_model(known, labels, F.lit(False))
    assert docs.select(quality.quality_score(model, F.col("text")).alias("q")).where("q between 0 and 1").count() == len(ODD)
    features, trees = toxicity.train_toxicity_model(known, labels, F.lit(False))
    scored = toxicity.score_toxicity(docs, features, trees)
    assert scored.where("score between 0 and 1").count() == len(ODD)
    assert toxicity.score_toxicity(docs.limit(0), features, trees).count() == 0


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in ODD], "doc_id bigint, text string, row int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for kept in (quality.keep_good_texts(docs, labels), toxicity.drop_toxic_texts(docs, labels)):
        assert kept.columns == docs.columns and kept.count() == len(ODD)


def test_few_toxic_documents_are_learned(spark):
    """Invented texts: 5 of 400 labelled documents hold made-up insults."""
    clean = "the river runs past seven quiet villages and turns north at mill number {}"
    toxic = "you are a grobnik and a filthy snarkle, number {}!"
    docs = spark.createDataFrame([(i, (toxic if i % 80 == 0 else clean).format(i)) for i in range(1600)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 80 == 0).cast("int").alias("toxic"))
    features, trees = toxicity.train_toxicity_model(docs, labels, F.col("doc_id") >= 400)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), features, trees).where("score >= 0.3")
    assert {r.doc_id for r in scored.collect()} == set(range(400, 1600, 80))


def test_sample_keeps_rare_labels_and_skips_absent_documents(spark, monkeypatch):
    monkeypatch.setattr(labelled, "LEAST_PER_LABEL", 20)
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 40 == 0).cast("int").alias("toxic"))
    docs = labels.where("doc_id < 1600").select("doc_id", F.lit("x").alias("text"))
    rows = labelled.labelled_texts(docs, labels, "toxic", F.lit(False), 100).groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()
    assert {r.label: (r.n, round(r.weight)) for r in rows} == {0.0: (80, 1560), 1.0: (20, 40)}


def test_attention_gradients():
    rng = np.random.default_rng(0)
    bags = [rng.random((n, quality.N_FEATURES)) for n in (1, 4, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = quality.fit_attention(bags, labels, epochs=1)
    passages, starts = np.concatenate(bags), np.array([0, 1, 5])

    def loss():
        score = model._forward(passages, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    slopes = model.gradients(passages, starts, labels)
    for name in ("encode", "look", "gate", "attend", "judge"):
        at = tuple(0 for _ in model.weights[name].shape)
        model.weights[name][at] += 1e-5
        above = loss()
        model.weights[name][at] -= 2e-5
        below = loss()
        model.weights[name][at] += 1e-5
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def plain_rule(host, path):
    found = [r for r in urls.RULES if (host == (own := r.pattern.split("/")[0]) or host.endswith(f".{own}")) and path.startswith(r.pattern[len(own) :])]
    return max(found, key=lambda r: len(r.pattern), default=None)


# Invented addresses around the rules' edges.
URLS = [
    None, "", "no scheme.net/", "http://a.net/", "http://A.NET/x", "http://anet/", "https://www.example.net/en/a?b=c&d#e", "http://example.net/EN/",
    "http://example.com/de/x", "http://xexample.com/de/x", "http://a.org/fr/", "http://org/fr/#x", "http://a.net?x://y.org/fr/", "x://y://z.net/", "http://a.net", "http://é.NET/ü",
    "http://two\nlines.net/a\nb",
]


def test_addresses_and_rules(spark, medium_dir):
    supplied = [r.url for r in spark.read.parquet(f"{medium_dir}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(u, 1, 2.0, "x") for u in URLS + supplied], "url string, label int, score double, host string")
    judged = urls.judge_urls(pages).collect()
    assert len(judged) == len(URLS) + len(supplied)
    for row in judged:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in found[1]) if found else ""
        path = found[2] if found else ""
        rule = plain_rule(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.pattern), row.url
        assert row.verdict == rule.verdict if rule else row.verdict in ("allow", "block")


def test_pages_below_one_suffix_are_not_judged_alike(spark, small_dir):
    """A rule for some .com pages says nothing about the others."""
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url", F.lit(1).alias("ruled"), F.lit(2).alias("url_features"))
    judged = urls.judge_urls(pages)
    assert judged.columns == [*pages.columns, *urls.ADDED]
    assert judged.where("rule is null and host like '%.com'").select("score").distinct().count() > 1


def test_no_pages(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0
