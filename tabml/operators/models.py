"""Classifier training and scoring with Spark MLlib.

Training input is ``(label double, features vector)``.  Fits are distributed
by MLlib (tree aggregates per iteration for the linear models, one aggregate
for naive Bayes, per-level histograms for the tree).  Scoring applies every
model in one pass over the rows and returns a long table
``(*keep, model, label, prediction, score)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import c

TREE_SEED = 42


def logistic_regression(**params) -> LogisticRegression:
    """Binomial logistic regression; unregularised by default (``regParam=0``)."""
    return LogisticRegression(**params)


def naive_bayes(**params) -> NaiveBayes:
    """Multinomial naive Bayes with additive smoothing 1; features must be non-negative."""
    params.setdefault("modelType", "multinomial")
    params.setdefault("smoothing", 1.0)
    return NaiveBayes(**params)


def linear_svm(**params) -> LinearSVC:
    """Hinge-loss linear classifier, 10 iterations by default; class 1 when the margin is > 0."""
    params.setdefault("maxIter", 10)
    return LinearSVC(**params)


def decision_tree(**params) -> DecisionTreeClassifier:
    """Gini tree of depth 5 with 32 bins and a fixed seed, so refits agree."""
    params.setdefault("maxDepth", 5)
    params.setdefault("maxBins", 32)
    params.setdefault("impurity", "gini")
    params.setdefault("seed", TREE_SEED)
    return DecisionTreeClassifier(**params)


ESTIMATORS = {
    "logistic_regression": logistic_regression,
    "naive_bayes": naive_bayes,
    "linear_svm": linear_svm,
    "decision_tree": decision_tree,
}

# Models whose score is a signed margin rather than a class-1 probability.
MARGIN_MODELS = {"linear_svm"}


def fit_models(
    train: DataFrame,
    names: Sequence[str],
    params: Mapping[str, dict] | None = None,
    parallelism: int | None = None,
) -> dict:
    """Fit each named model on ``train`` (``label``, ``features``).

    The fits are independent, so they are submitted as concurrent Spark jobs
    from a small thread pool (``parallelism``, default one per model); each
    fit is itself distributed.  The result keeps the order of ``names``.
    """
    params = params or {}
    workers = max(1, min(parallelism or len(names), len(names)))

    def fit(name):
        return ESTIMATORS[name](**params.get(name, {})).fit(train)

    if workers == 1:
        return {name: fit(name) for name in names}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fitted = list(pool.map(fit, names))
    return dict(zip(names, fitted))


def score_models(
    models: Mapping[str, object],
    df: DataFrame,
    keep: Sequence[str] = (),
    label: str = "label",
) -> DataFrame:
    """Apply every model to ``df`` in one pass; one output row per input row and model.

    ``score`` is the class-1 probability, or the margin for margin models, so
    ``prediction`` is 1.0 exactly when the score passes 0.5 (margin: 0).
    """
    scored = df
    entries = []
    for i, (name, model) in enumerate(models.items()):
        m = model.copy()
        m.setPredictionCol(f"_pred{i}")
        m.setRawPredictionCol(f"_raw{i}")
        if name in MARGIN_MODELS:
            score = vector_to_array(F.col(f"_raw{i}"))[1]
        else:
            m.setProbabilityCol(f"_prob{i}")
            score = vector_to_array(F.col(f"_prob{i}"))[1]
        scored = m.transform(scored)
        entries.append(
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"_pred{i}").alias("prediction"),
                score.alias("score"),
            )
        )
    return scored.select(*[c(k) for k in keep], c(label).alias("label"), F.inline(F.array(*entries))).select(
        *[c(k) for k in keep], "model", "label", "prediction", "score"
    )
