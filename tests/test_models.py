"""Checks of the trained models that do not depend on solver details."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabml.operators import models as ML
from tabml.operators.features import fit_fold_preparations, fit_preparation
from tabml.plans import classifiers as C
from tabml.plans.survey_features import prepare_survey, survey
from tabml.plans.survey_schema import FEATURES


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return prepare_survey(survey(spark, small_dir), vector=False)


def test_logistic_regression_is_at_the_optimum(spark, small_dir, prepared):
    coef = {r["term"]: r["coefficient"] for r in C.logistic_regression_train(spark, small_dir).collect()}
    w = [coef[f] for f in FEATURES]
    x = F.col("features")
    margin = F.lit(coef["intercept"])
    for j, wj in enumerate(w):
        margin = margin + F.lit(wj) * x[j]
    p = 1 / (1 + F.exp(-margin))
    train = prepared.frame.where("split = 'train'")
    resid = p - F.col("label")
    grads = train.agg(F.avg(resid).alias("g0"), *[F.avg(resid * x[j]).alias(f"g{j + 1}") for j in range(len(FEATURES))])
    assert max(abs(v) for v in grads.collect()[0]) < 1e-3


def test_logistic_scores_follow_the_coefficients(spark, small_dir):
    coef = {r["term"]: r["coefficient"] for r in C.logistic_regression_train(spark, small_dir).collect()}
    prepared = prepare_survey(survey(spark, small_dir), vector=False)
    feats = {r["row"]: r["features"] for r in prepared.frame.collect()}
    for r in C.logistic_regression_scores(spark, small_dir).collect():
        z = coef["intercept"] + sum(coef[f] * v for f, v in zip(FEATURES, feats[r["row"]]))
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-6)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_scores_decide_predictions(spark, small_dir):
    rows = C.score_test_rows(spark, small_dir).collect()
    assert {r["model"] for r in rows} == set(ML.ESTIMATORS)
    for r in rows:
        cut = 0.0 if r["model"] == "linear_svm" else 0.5
        assert r["prediction"] == (1.0 if r["score"] > cut else 0.0)
    keys = [(r["row"], r["model"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_comparison_report_is_complete(spark, small_dir):
    rows = C.classifier_comparison(spark, small_dir).collect()
    assert sorted(r["model"] for r in rows) == sorted(ML.ESTIMATORS)
    for r in rows:
        assert r["tp"] + r["fn"] + r["fp"] + r["tn"] == r["n_test"]
        assert r["positive_label"] == "dissatisfied"
        assert r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-12)
        assert r["error_rate"] == pytest.approx(1 - r["accuracy"])
    acc = {r["model"]: r["accuracy"] for r in rows}
    assert acc["logistic_regression"] > 0.75 and acc["linear_svm"] > 0.75 and acc["decision_tree"] > 0.7


def test_tree_is_repeatable(spark, small_dir):
    a = sorted(C.decision_tree_train(spark, small_dir).collect())
    b = sorted(C.decision_tree_train(spark, small_dir).collect())
    assert a == b


def _frame(spark, rows):
    return spark.createDataFrame([(float(y), Vectors.dense(x)) for y, x in rows], ["label", "features"])


def test_invalid_model_inputs_raise(spark):
    from pyspark.ml.feature import VectorAssembler

    with_null = spark.createDataFrame([(1.0, None), (0.0, 2.0)], "a double, b double")
    with pytest.raises(Exception):
        VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(with_null).collect()
    negative = _frame(spark, [(0, [1.0, -1.0]), (1, [2.0, 0.0])])
    with pytest.raises(Exception):
        ML.naive_bayes().fit(negative)
    three = _frame(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [0.0, 3.0])])
    with pytest.raises(Exception):
        ML.linear_svm().fit(three)


def test_raw_comparison_leaves_out_negative_features(spark, small_dir):
    prepared = prepare_survey(survey(spark, small_dir), scale=False, drop_negative=True, vector=False)
    neg = prepared.frame.where(F.exists("features", lambda v: v < 0)).count()
    assert neg == 0


def test_tree_importances_are_a_distribution(spark, small_dir):
    from tabml.plans.survey_insights import tree_feature_importance

    rows = tree_feature_importance(spark, small_dir).collect()
    assert [r["feature"] for r in rows] == FEATURES
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_fitting_on_training_rows_ignores_test_rows(spark, small_dir):
    from tabml.plans.survey_features import prepare_survey, survey, with_split

    rows = with_split(survey(spark, small_dir))
    changed = rows.withColumn("age", F.when(F.col("split") == "test", F.lit(9999)).otherwise(F.col("age"))).drop("split")
    one, two = (prepare_survey(df, fit_on="train", clip=True) for df in (rows.drop("split"), changed))
    assert (one.bounds, one.labels) == (two.bounds, two.labels)


def test_fold_preparations_leave_their_own_fold_out(spark):
    rows = [(0, "a", 1, None), (0, "a", 9, 2.5), (1, "b", -3, 0.5), (1, None, 99, 9.0), (2, "b", 4, None), (2, "c", 5, 7.0), (None, "c", -50, -1.0)]
    df = spark.createDataFrame(rows, "part int, kind string, x int, y double")
    found = fit_fold_preparations(df, ["x", "y"], "kind", "part", 4)
    assert found == [fit_preparation(df.where(F.col("part") != at), ["x", "y"], "kind") for at in range(4)]
    assert found[0].labels == ["b", "c"] and found[0].bounds == {"x": (-3.0, 5.0), "y": (0.5, 7.0)}
