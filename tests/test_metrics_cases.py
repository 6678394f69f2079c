"""Small worked cases for the metric and ROC operators."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabml.operators import metrics as M
from tabml.operators.running import running_totals


def matrix_rows(model, cells):
    """Rows (model, label, prediction) for a 2x2 matrix [[tp, fn], [fp, tn]]."""
    (tp, fn), (fp, tn) = cells
    out = []
    for (y, p), n in {(0.0, 0.0): tp, (0.0, 1.0): fn, (1.0, 0.0): fp, (1.0, 1.0): tn}.items():
        out += [(model, y, p)] * n
    return out


@pytest.fixture(scope="module")
def two_models(spark):
    rows = matrix_rows("a", [[50, 10], [5, 35]]) + matrix_rows("b", [[6, 0], [4, 0]])
    return spark.createDataFrame(rows, "model string, label double, prediction double")


def metric(df, name):
    return {r["model"]: r[name] for r in M.metric_by_group(M.binary_counts(df), name).collect()}


def test_binary_metrics_on_worked_matrix(two_models):
    approx = lambda v: pytest.approx(v, abs=1e-6)
    assert metric(two_models, "accuracy")["a"] == approx(0.85)
    assert metric(two_models, "error_rate")["a"] == approx(0.15)
    assert metric(two_models, "sensitivity")["a"] == approx(0.833333)
    assert metric(two_models, "specificity")["a"] == approx(0.875)
    assert metric(two_models, "class_precision")["a"] == approx(0.909091)
    assert metric(two_models, "class_f1")["a"] == approx(0.869565)
    assert metric(two_models, "weighted_precision")["a"] == approx(0.856566)
    assert metric(two_models, "weighted_recall")["a"] == approx(0.85)
    assert metric(two_models, "weighted_f1")["a"] == approx(0.851151)


def test_kappa_and_its_legacy_form(two_models):
    got = {r["model"]: r for r in M.cohen_kappa(M.binary_counts(two_models)).collect()}
    assert got["a"]["chance_agreement"] == pytest.approx(0.51)
    assert got["a"]["kappa"] == pytest.approx(0.693878, abs=1e-6)
    assert got["a"]["marginal_product_sum"] == 5100.0
    assert got["b"]["kappa"] == pytest.approx(0.0)


def test_class_never_predicted_adds_zero(two_models):
    assert metric(two_models, "accuracy")["b"] == pytest.approx(0.6)
    assert metric(two_models, "weighted_precision")["b"] == pytest.approx(0.36)
    assert metric(two_models, "weighted_f1")["b"] == pytest.approx(0.45)


def test_models_keep_their_own_cells(two_models):
    cells = {(r["model"], r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(two_models).collect()}
    assert cells[("a", 0.0, 0.0)] == 50 and cells[("b", 1.0, 0.0)] == 4
    assert cells[("b", 0.0, 1.0)] == 0 and cells[("b", 1.0, 1.0)] == 0


def test_one_actual_class_gives_full_grid_and_null_specificity(spark):
    df = spark.createDataFrame([("m", 0.0, 0.0), ("m", 0.0, 0.0), ("m", 0.0, 1.0)], "model string, label double, prediction double")
    cells = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 1, (1.0, 0.0): 0, (1.0, 1.0): 0}
    assert metric(df, "specificity")["m"] is None


def test_weighted_metrics_match_mllib_evaluator(spark, two_models):
    df = two_models.where("model = 'a'")
    for ours, theirs in [("weighted_precision", "weightedPrecision"), ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1"), ("accuracy", "accuracy")]:
        ev = MulticlassClassificationEvaluator(metricName=theirs)
        assert metric(df, ours)["a"] == pytest.approx(ev.evaluate(df), abs=1e-12)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_over_many_ranges(spark, descending):
    rows = [(g, None if v == 3 else float(v * 7 % 101), v % 5) for g in ("a", "b") for v in range(101 if g == "a" else 7)]
    found = running_totals(spark.createDataFrame(rows, "g string, v double, n int").repartition(3), ["g"], "v", ["n"], descending).collect()
    place = lambda v: (v is None, -v if v is not None else 0) if descending else (v is not None, v or 0)
    expected = {(g, v): sum(m for h, w, m in rows if h == g and place(w) <= place(v)) for g, v, _ in rows}
    assert {(r.g, r.v): r.n_to for r in found} == expected
    assert {(r.g, r.n_all) for r in found} == {(g, sum(m for h, _, m in rows if h == g)) for g in ("a", "b")}


def test_roc_points_fall_as_threshold_rises(spark, medium_dir):
    from tabml.plans.scored_metrics import roc_curve_points

    pts = roc_curve_points(spark, medium_dir).where("model = 'logistic_regression'").orderBy("threshold").collect()
    fprs = [p["fpr"] for p in pts]
    tprs = [p["tpr"] for p in pts]
    assert fprs == sorted(fprs, reverse=True) and tprs == sorted(tprs, reverse=True)
    assert fprs[0] == pytest.approx(1.0) and tprs[0] == pytest.approx(1.0)


def test_legacy_report_reuses_svm_cells_for_tree(spark, medium_dir):
    from tabml.plans.scored_metrics import legacy_report_parity

    rows = {r["model"]: r for r in legacy_report_parity(spark, medium_dir).collect()}
    for col in ["sensitivity", "specificity", "legacy_kappa"]:
        assert rows["decision_tree"][col] == rows["linear_svm"][col]
    assert rows["linear_svm"]["legacy_error_rate"] == pytest.approx(1 - rows["linear_svm"]["legacy_accuracy"])


def brute_threshold_counts(rows, thresholds):
    """Count each (model, threshold) cell by looping over the rows."""
    out = {}
    for t in thresholds:
        for model in {r[0] for r in rows}:
            cells = {"tp": 0, "fp": 0, "fn": 0, "tn": 0}
            for m, y, s in rows:
                if m != model or s is None:
                    continue
                one = s > t
                cells[{(0.0, False): "tp", (1.0, False): "fp", (0.0, True): "fn", (1.0, True): "tn"}[(y, one)]] += 1
            out[(model, t)] = cells
    return out


def test_threshold_counts_match_a_row_by_row_count(spark):
    # Scores exactly on a threshold, ties, nulls, repeats and a model whose
    # scores all fall below every threshold.
    rows = [
        ("a", 0.0, 0.05), ("a", 0.0, 0.05), ("a", 1.0, 0.5), ("a", 0.0, 0.5), ("a", 1.0, 0.95),
        ("a", 1.0, 1.0), ("a", 0.0, 0.0), ("a", 1.0, None), ("a", 0.0, 0.49999),
        ("b", 1.0, 0.01), ("b", 0.0, 0.0),
    ]
    thresholds = [0.95, 0.05, 0.5, 0.25]
    df = spark.createDataFrame(rows, "model string, label double, score double")
    got = {
        (r["model"], r["threshold"]): {k: r[k] for k in ("tp", "fp", "fn", "tn")}
        for r in M.threshold_counts(df, thresholds).collect()
    }
    assert got == brute_threshold_counts(rows, thresholds)
