"""Cleaning, scoring, drift, tuning and reporting on survey exports."""

import math

import pytest
from pyspark.sql import functions as F

from tabml.operators.drift import distribution_distances
from tabml.plans import classifiers, survey_exports, survey_insights
from tabml.plans.survey_features import survey
from tabml.plans.survey_ingest import quarantine, typed_survey, write_outcomes
from tabml.plans.survey_schema import CSV_LINES, FEATURES, MODEL_NAMES
from tabml.session import fresh_folder
from tabml.sources.tables import read_table


def test_errors_add_up_and_unknown_respondents_are_a_group(spark):
    scored = spark.createDataFrame([("m", 1, 0.0, 1.0), ("m", 1, 0.0, 1.0), ("m", 2, 1.0, 0.0), ("m", 9, 1.0, 1.0)], "model string, id bigint, label double, prediction double")
    answers = spark.createDataFrame([(1, 5, "2025-01-02", " F"), (1, 6, "2025-01-01", "M"), (2, 7, "2025-01-01", "male")], "id bigint, row bigint, submitted_at string, gender string")
    answers = answers.withColumns({name: F.lit("x") for name in survey_insights.SEGMENTS[1:]})
    found = survey_insights.errors_by_segment(scored, answers).where("segment_column = 'gender'").collect()
    assert {r.segment_value: (r.n, r.false_satisfied, r.false_dissatisfied, r.error_rate) for r in found} == {"male": (3, 2, 1, 1.0), None: (1, 0, 0, 0.0)}


def test_distances_are_symmetric_and_zero_for_equal_shares(spark):
    one = spark.createDataFrame([(1, 1, None), (2, 2, None), (None, 3, None)], "a int, b int, c int")
    other = spark.createDataFrame([(1, 7, 1), (2, 8, 1), (1, 9, 1), (2, 9, 1)], "a int, b int, c int")
    there, back = ({r.column_name: r.distance for r in distribution_distances(x, y, ["a", "b", "c"]).collect()} for x, y in ((one, other), (other, one)))
    assert there == back == {"a": 0.0, "b": 1.0, "c": None}
    empty = {r.column_name: (r.n_other, r.null_share_other, r.distance) for r in distribution_distances(one, other.limit(0), ["a", "b", "c"]).collect()}
    assert empty == {name: (0, None, None) for name in "abc"}


def test_a_saved_model_scores_each_line_by_its_features_alone(spark, small_dir):
    path = fresh_folder(spark, "test-model")
    survey_exports.save_satisfaction_model(survey(spark, small_dir), path)
    folder = fresh_folder(spark, "test-lines")
    write_outcomes(read_table(spark, small_dir, CSV_LINES), folder)
    lines = typed_survey(spark, folder)
    keep = ["file_name", "line_no"]
    score = lambda df: {(r.file_name, r.line_no): (r.satisfied_probability, r.prediction) for r in survey_exports.score_satisfaction(df, path, keep).collect()}
    every = score(lines)
    part = score(lines.where("line_no % 3 = 0").withColumn("satisfaction", F.lit("other")))
    assert part and all(every[key] == value for key, value in part.items())

    # The same model by hand: clipped scaling, then the logistic function.
    from pyspark.ml import PipelineModel

    prepared = classifiers.prepare_survey(survey(spark, small_dir))
    stages = PipelineModel.load(path).stages
    model, names = stages[2], stages[3].getLabels()
    for row in lines.collect():
        values = [row[name] for name in FEATURES]
        if None in values:
            assert every[row.file_name, row.line_no] == (None, None)
            continue
        scaled = [min(max((x - lo) / (hi - lo), 0.0), 1.0) if hi > lo else 0.5 for x, (lo, hi) in zip(values, (prepared.bounds[name] for name in FEATURES))]
        one = 1 / (1 + math.exp(-model.intercept - sum(w * x for w, x in zip(model.coefficients, scaled))))
        probability = one if names[1] == "satisfied" else 1 - one
        assert every[row.file_name, row.line_no][0] == pytest.approx(probability, abs=1e-9)


def test_comparison_of_order_lines(spark, small_dir):
    report = {r.model: r for r in classifiers.order_line_status_comparison(spark, small_dir).collect()}
    assert set(report) == set(MODEL_NAMES)
    lines = read_table(spark, small_dir, "lineitem").toPandas()
    import hashlib

    lines = lines[lines.l_linestatus.isin(["O", "F"])].dropna(subset=classifiers.LINE_FEATURES)
    x = lines[classifiers.LINE_FEATURES].astype(float)
    x = (x - x.min()) / (x.max() - x.min())
    counts = lines.l_linestatus.value_counts()
    first = sorted(counts.index, key=lambda k: (-counts[k], k))[0]
    train = lines.l_orderkey.map(lambda k: int(hashlib.md5(f"13156123:{k}".encode()).hexdigest()[:8], 16) % 10000 < 8000)
    scores = {}
    for status in ("O", "F"):
        own = x[train & (lines.l_linestatus == status)]
        theta = ((own.sum() + 1) / (own.sum().sum() + 4)).map(math.log)
        scores[status] = math.log((len(own) + 1) / (train.sum() + 2)) + x[~train] @ theta
    other = "F" if first == "O" else "O"
    predicted = (scores[other] > scores[first]).map({True: other, False: first})
    row = report["naive_bayes"]
    assert (row.n_test, row.positive_label) == ((~train).sum(), first)
    assert row.accuracy == pytest.approx((predicted == lines.l_linestatus[~train]).mean(), abs=1e-9)


def test_test_rows_change_only_the_test_accuracy(spark, small_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "TUNED", [("naive_bayes", "smoothing", "smoothing", [0.1, 10.0]), ("decision_tree", "depth", "maxDepth", [2.0, 3.0])])
    answers = survey(spark, small_dir).repartition(2, "row").sortWithinPartitions("row")
    test = classifiers.FE.keyed_split(F.col("id"), classifiers.SPLIT_SEED) == "test"
    # Made-up change: in test rows all ages are extreme and all answers satisfied.
    changed = answers.withColumns({"age": F.when(test, 100_000).otherwise(F.col("age")), "satisfaction": F.when(test, "satisfied").otherwise(F.col("satisfaction"))})
    found, again = ([tuple(r) for r in classifiers.tune_classifiers(df).collect()] for df in (answers, changed))
    assert [r[:5] for r in found] == [r[:5] for r in again]
    assert [r[5] for r in found] != [r[5] for r in again]
    for model in ("naive_bayes", "decision_tree"):
        own = [r for r in found if r[0] == model]
        assert sum(r[4] for r in own) == 1
        assert max(r[3] for r in own) == next(r[3] for r in own if r[4])
        assert all((r[5] is not None) == r[4] for r in own)


def test_report_chain_goes_on_after_its_last_step(spark, small_dir, monkeypatch):
    folder = fresh_folder(spark, "test-chain")
    lines = read_table(spark, small_dir, CSV_LINES)
    first = sorted(survey_exports.exports_to_report(lines, folder).collect())
    assert [r.model for r in first] == sorted(MODEL_NAMES)
    assert all(r.tp + r.fn + r.fp + r.tn == r.n_test for r in first)
    assert quarantine(spark, f"{folder}/survey").count() > 0
    monkeypatch.setattr(survey_exports, "compare_classifiers", None)
    assert sorted(survey_exports.exports_to_report(lines, folder).collect()) == first
