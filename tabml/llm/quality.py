"""Text quality by attention over a document's passages.

A document is a bag of passages and only the bag has a label.  Each passage is
encoded from its shape (case, symbols, word lengths, repetition); a gated
attention layer learns which passages decide, and the weighted mean of their
encodings gives the document's score.  One bad stretch in a long text counts
this way, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.labelled import in_fold, labelled_texts
from tabml.sources.tables import read_table

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.3
SYMBOLS = b"!#$%&*|.,;:?-_/@<>{}=+~^'\"()[]\\"
N_FEATURES = len(SYMBOLS) + 10


def encode_passage(words: list[str]) -> list[float]:
    """Numbers that describe up to PASSAGE_WORDS words, whatever their language."""
    data = " ".join(words).encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(data))
    distinct = len(set(words))
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    shape = [
        counts[65:91].sum() / size,
        counts[97:123].sum() / size,
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        distinct / n,
        repeated / n,
        min(size / n, 40) / 10,
        min(max(map(len, words), default=0), 80) / 20,
        sum(map(str.isupper, words)) / n,
        len(words) / PASSAGE_WORDS,
    ]
    return [*np.sqrt(counts[list(SYMBOLS)] / n).tolist(), *map(float, shape)]


def encode_passages(text: str | None) -> list[list[float]]:
    """All passages of a whole text; a text without words is one empty passage."""
    words = (text or "").split()
    return [encode_passage(words[at : at + PASSAGE_WORDS]) for at in range(0, max(1, len(words)), PASSAGE_WORDS)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts`` tells at which passage each document begins."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(passages)))
        x = np.clip((passages - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_0"])
        looks, gate = np.tanh(hidden @ w["look"]), _sigmoid(hidden @ w["gate"])
        raw = (looks * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        pooled = np.add.reduceat(hidden * attention[:, None], starts)
        return {"x": x, "hidden": hidden, "looks": looks, "gate": gate, "attention": attention, "pooled": pooled, "sizes": sizes, "score": _sigmoid(pooled @ w["judge"] + w["judge_0"])}

    def scores(self, documents: list[list[list[float]]]) -> np.ndarray:
        """0 to 1 for each document, given its passages' encodings."""
        starts = np.cumsum([0, *map(len, documents[:-1])])
        return self._forward(np.array([p for d in documents for p in d], np.float64), starts)["score"]

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by weight."""
        w, f = self.weights, self._forward(passages, starts)
        error = (f["score"] - labels) / len(labels)
        pooled = np.repeat(error[:, None] * w["judge"][None, :], f["sizes"], axis=0)
        by_attention = (pooled * f["hidden"]).sum(axis=1)
        expected = np.repeat(np.add.reduceat(by_attention * f["attention"], starts), f["sizes"])
        raw = f["attention"] * (by_attention - expected)
        gated = raw[:, None] * w["attend"][None, :]
        looks = gated * f["gate"] * (1 - f["looks"] ** 2)
        gate = gated * f["looks"] * f["gate"] * (1 - f["gate"])
        hidden = pooled * f["attention"][:, None] + looks @ w["look"].T + gate @ w["gate"].T
        hidden *= 1 - f["hidden"] ** 2
        return {
            "encode": f["x"].T @ hidden, "encode_0": hidden.sum(axis=0), "look": f["hidden"].T @ looks, "gate": f["hidden"].T @ gate,
            "attend": (f["looks"] * f["gate"]).T @ raw, "judge": f["pooled"].T @ error, "judge_0": np.array(error.sum()),
        }


def fit_attention(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, width: int = 16) -> AttentionModel:
    """Learn from documents (passages by features) and their labels by Adam; the same input gives the same model.

    Without documents the model scores everything 1, so that nothing is rejected unseen.
    """
    random = np.random.default_rng(5)
    everything = np.concatenate(documents) if documents else np.zeros((1, N_FEATURES))
    shapes = {"encode": (N_FEATURES, width), "encode_0": (width,), "look": (width, width), "gate": (width, width), "attend": (width,), "judge": (width,), "judge_0": ()}
    weights = {k: random.normal(0, 0.3, shape) if shape and k != "encode_0" else np.zeros(shape) for k, shape in shapes.items()}
    if not documents:
        weights |= {"judge": np.zeros(width), "judge_0": np.array(30.0)}
    model = AttentionModel(everything.mean(axis=0), everything.std(axis=0) + 0.02, weights)
    first = {k: np.zeros(shape) for k, shape in shapes.items()}
    second = {k: np.zeros(shape) for k, shape in shapes.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(documents))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            bag = [documents[i] for i in chosen]
            slopes = model.gradients(np.concatenate(bag), np.cumsum([0, *map(len, bag[:-1])]), labels[chosen])
            step += 1
            for k, slope in slopes.items():
                slope = slope + 1e-5 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                pace = rate * (1 - epoch / epochs) / (1 - 0.9**step)
                weights[k] = weights[k] - pace * first[k] / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, held_out: Column, size: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model on at most ``size`` labelled documents that are not held out; their passages are encoded on the executors."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([np.array(encode_passages(t), np.float32).tobytes() for t in texts.to_pylist()], pa.binary())

    sample = labelled_texts(docs, labels, "quality", held_out, size).select("order", "label", encoded("text").alias("passages"))
    rows = sorted((row.order, row.label, bytes(row.passages)) for row in sample.toLocalIterator())
    passages = [np.frombuffer(data, np.float32).reshape(-1, N_FEATURES) for _, _, data in rows]
    return fit_attention(passages, np.array([label for _, label, _ in rows]))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """Quality of whole texts, 0 to 1; null and empty texts are scored as one empty passage."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scores: list[float] = []
            for at in range(0, len(column), 256):
                scores += model.scores([encode_passages(t.as_py()) for t in column[at : at + 256]]).tolist()
            yield pa.array(scores, pa.float64())

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in five labelled documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"), held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches THRESHOLD, unchanged."""
    model = train_quality_model(docs, labels, in_fold(5, 0))
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD)
