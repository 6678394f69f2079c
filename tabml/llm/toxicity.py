"""Toxicity from few dense features of a text, judged by boosted trees.

The lexicon is learned from labelled documents: words and word stems that
toxic documents hold far more often than others, in any language.  The other
features tell how a text uses them: near a second-person word, in capitals,
amid exclamation marks, or with characters swapped to hide them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.boosting import BoostedScorer, fit_boosted
from tabml.llm.labelled import in_fold, labelled_texts
from tabml.llm.tokens import small_batches
from tabml.sources.tables import read_table

TRAINING_DOCUMENTS = 12_000
LEXICON_SIZE = 2_000
STEMS = range(4, 9)
THRESHOLD = 0.3
# Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
# Characters written in place of letters to hide a word.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_]+")
_HIDDEN = re.compile(r"(?<!\S)(?=\S*[^\W\d_])[\w@$!*]*[^\W_][\d@$!*]+[^\W\d_][\w@$!*]*")
# Part of every hidden word, and found faster.
_SWAPPED = re.compile(r"[^\W_][\d@$!*]+[^\W\d_]")
_SPELLED = re.compile(r"(?<!\w)(?:\w[ .\-*_]){3,}\w(?!\w)")


def terms(text: str) -> set[str]:
    """The distinct words of a text and their stems, which end in ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{word[:n]}*" for word in words for n in STEMS if len(word) >= n}


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """At most ``size`` terms found in 1.5 % of toxic documents or more (at least four, or half of fewer than eight), and there 20 times as often as in others.

    Of stems that mark nearly the same toxic documents only the longest is kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            toxic: Counter[str] = Counter()
            clean: Counter[str] = Counter()
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                (toxic if label else clean).update(terms(text))
            found = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic[t] for t in found], pa.int64()), pa.array([clean[t] for t in found], pa.int64())], ["term", "toxic", "clean"])

    shares = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not shares.toxic or not shares.clean:
        return frozenset()
    counted = sample.select("label", "text").mapInArrow(count, "term string, toxic bigint, clean bigint")
    ratio = (F.sum("toxic") / shares.toxic) / ((F.sum("clean") + 0.5) / shares.clean)
    found = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), ratio.alias("ratio")).where((F.col("toxic") >= max(min(4, shares.toxic / 2), 0.015 * shares.toxic)) & (F.col("ratio") >= 20))
    held = {row.term: row.toxic for row in found.orderBy(F.desc("toxic"), "term").limit(size).collect()}
    longer: Counter[str] = Counter()
    for term, n in held.items():
        if term.endswith("*") and len(term) > STEMS.start + 1:
            shorter = f"{term[:-2]}*"
            longer[shorter] = max(longer[shorter], n)
    return frozenset(term for term, n in held.items() if longer[term] < 0.95 * n)


class ToxicFeatures:
    """Turns whole texts into dense features, given a lexicon."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon
        self.openings = {term.rstrip("*")[: STEMS.start] for term in lexicon}

    def is_toxic(self, word: str) -> bool:
        return word[: STEMS.start] in self.openings and (word in self.lexicon or any(f"{word[:n]}*" in self.lexicon for n in STEMS if len(word) >= n))

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        words = _WORD.findall(text.lower())
        openings = self.openings
        hits = [at for at, word in enumerate(words) if word[: STEMS.start] in openings and self.is_toxic(word)]
        n, size = max(1, len(words)), max(1, len(text))
        addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - 4) : at + 5]) for at in hits)
        hidden = _HIDDEN.findall(text) if _SWAPPED.search(text) else []
        spelled = _SPELLED.findall(text)
        unmasked = [re.sub(r"[\W_]", "", word.lower().translate(DISGUISES)) for word in (*hidden, *spelled)]
        counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
        return [
            float(min(len(hits), 50)),
            100 * len(hits) / n,
            float(min(len({words[at] for at in hits}), 50)),
            float(min(sum(map(self.is_toxic, unmasked)), 50)),
            addressed / max(1, len(hits)),
            100 * (len(hidden) + len(spelled)) / n,
            float(counts[65:91].sum()) / size,
            100 * float(counts[33]) / size,
            100 * float(counts[63]) / size,
            100 * float(counts[33:48].sum() + counts[58:65].sum()) / size,
            float(np.log1p(len(words))),
        ]

    def column(self, text: Column) -> Column:
        """The features as an array column."""

        @F.arrow_udf("array<double>")
        def features(texts: pa.Array) -> pa.Array:
            return pa.array([self(value.as_py()) for value in texts], pa.list_(pa.float64()))

        return features(text)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, held_out: Column, size: int = TRAINING_DOCUMENTS) -> tuple[ToxicFeatures, BoostedScorer]:
    """Learn lexicon, trees and calibration from at most ``size`` labelled documents that are not held out.

    The lexicon comes from three quarters of them and the calibration from the rest.
    """
    sample = labelled_texts(docs, labels, "toxic", held_out, size)
    features = ToxicFeatures(learn_lexicon(sample.where(F.col("place") % 4 != 3)))
    return features, fit_boosted(sample.select("place", "label", "weight", features.column(F.col("text")).alias("features")))


def score_toxicity(docs: DataFrame, features: ToxicFeatures, model: BoostedScorer) -> DataFrame:
    """Add ``score``, 0 to 1, for whole texts; null counts as empty."""
    return model.score(docs.withColumn("toxic_features", features.column(F.col("text"))), "toxic_features")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in four labelled documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(4, 2)
    features, model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"), held_out)
    scored = score_toxicity(docs, features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score stays below THRESHOLD, unchanged."""
    features, model = train_toxicity_model(docs, labels, in_fold(4, 2))
    nested = docs.select(F.struct("*").alias("row"), F.col("text"))
    return score_toxicity(nested, features, model).where(F.col("score") < THRESHOLD).select("row.*")
