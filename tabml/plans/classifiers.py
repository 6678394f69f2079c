"""Training and comparing the four classifiers on the passenger survey.

The comparison job: profile the survey and preview the rows inside the
outlier bounds, prepare valid rows (cleaned label, keyed split, label index,
min-max scaling, vector assembly), fit logistic regression, naive Bayes, a
linear SVM and a decision tree on the training side, score the test side once
with all four, and report one row of metrics per model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import all_of, keyed_hash, spread, tasks_for
from tabml.operators import features as FE
from tabml.operators import metrics as M
from tabml.operators import models as ML
from tabml.operators.tuning import accuracies, cross_validate
from tabml.plans.scored_metrics import build_metrics_report
from tabml.plans.survey_features import PreparedSurvey, prepare_survey, survey
from tabml.plans.survey_profile import run_profile
from tabml.plans.survey_schema import CLASSES, FEATURES, LABEL, MODEL_NAMES, SPLIT_SEED, TRAIN_SHARE
from tabml.sources.tables import read_table


@dataclass
class Comparison:
    """The outcome of one comparison run."""

    report: DataFrame
    models: dict
    labels: list[str]
    profile: dict = field(default_factory=dict)


def fit_on_train(prepared: PreparedSurvey, names: list[str] = MODEL_NAMES, params: dict | None = None) -> dict:
    """Fit the named models on the training rows, which are cached only while fitting."""
    train = prepared.frame.where(F.col("split") == "train").select("label", "features")
    train = spread(train, tasks_for(train))
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return ML.fit_models(train, names, params)
    finally:
        train.unpersist()


def test_rows(prepared: PreparedSurvey, distinct: bool = False) -> DataFrame:
    """Test-side rows; ``distinct`` keeps one copy per export row."""
    test = prepared.frame.where(F.col("split") == "test")
    return test.dropDuplicates(["row"]) if distinct else spread(test)


def compare_prepared(prepared: PreparedSurvey, names: list[str] = MODEL_NAMES, params: dict | None = None) -> Comparison:
    """Fit, score once and report; the report (one row per model) is materialised."""
    models = fit_on_train(prepared, names, params)
    scored = ML.score_models(models, test_rows(prepared))
    scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = build_metrics_report(scored, positive_label=prepared.labels[0])
        rows = report.collect()
    finally:
        scored.unpersist()
    spark = prepared.frame.sparkSession
    return Comparison(spark.createDataFrame(rows, report.schema), models, prepared.labels)


def compare_classifiers(
    df: DataFrame,
    names: list[str] = MODEL_NAMES,
    scale: bool = True,
    dedupe: bool = False,
    remove_outliers: bool = False,
    profile: bool = True,
    fit_on: str = "all",
    features: list[str] = FEATURES,
    label: str = LABEL,
    classes: list[str] = CLASSES,
    key: str = "id",
    clean: bool = True,
) -> Comparison:
    """The full comparison over a table with two classes, by default the survey.

    ``features`` and ``label`` name its columns and ``classes`` the label's two
    values (compared trimmed and in lower case unless ``clean`` is off); all rows
    of one ``key`` are on the same side of the split.

    With ``fit_on="train"`` scaling bounds and class order come from training
    rows only, and test values beyond the bounds are clipped.

    With ``profile`` the survey is profiled first (row, duplicate, null and
    spread summary, class balance) and the first rows inside every outlier
    bound are previewed; these small results are logged and kept on the
    returned object.
    """
    info = {}
    if profile:
        info = run_profile(df, features=features, label=label)
        info.pop("profile")
    prepared = prepare_survey(
        df, scale=scale, dedupe=dedupe, remove_outliers=remove_outliers, drop_negative=not scale,
        fit_on=fit_on, clip=fit_on == "train",
        features=features, label=label, classes=classes, key=key, keep=[], clean=clean,
    )
    result = compare_prepared(prepared, names)
    result.profile = info
    return result


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifiers on scaled features, keyed split, metrics per model."""
    return compare_classifiers(survey(spark, data_dir)).report


def classifier_comparison_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same comparison on unscaled features; rows with a negative feature are left out."""
    return compare_classifiers(survey(spark, data_dir), scale=False, profile=False).report


def classifier_comparison_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison after removing exact repeats and mean ± 3σ outliers before scaling."""
    return compare_classifiers(survey(spark, data_dir), dedupe=True, remove_outliers=True, profile=False).report


def classifier_comparison_train_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison without leakage: everything fitted comes from training rows."""
    return compare_classifiers(survey(spark, data_dir), profile=False, fit_on="train").report


LINE_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
LINE_CLASSES = ["O", "F"]


def order_line_status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison on order lines: is a line's status open or fulfilled, judged by its amounts?

    Lines of one order stay together in the split.  Lines with a missing or
    infinite amount are left out.
    """
    lines = read_table(spark, data_dir, "lineitem")
    finite = all_of([F.abs(F.col(name).cast("double")) < float("inf") for name in LINE_FEATURES])
    return compare_classifiers(lines.where(finite), profile=False, features=LINE_FEATURES, label="l_linestatus", classes=LINE_CLASSES, key="l_orderkey", clean=False).report


TUNING_FOLDS = 3
# The model, its parameter's name in reports and in MLlib, and the values tried.
TUNED = [
    ("logistic_regression", "penalty", "regParam", [0.0, 0.01, 0.1]),
    ("naive_bayes", "smoothing", "smoothing", [0.1, 1.0, 10.0]),
    ("linear_svm", "penalty", "regParam", [0.0, 0.01, 0.1]),
    ("decision_tree", "depth", "maxDepth", [3.0, 5.0, 8.0]),
]


def tune_classifiers(df: DataFrame) -> DataFrame:
    """Try several settings of each model by cross-validation on training rows; test the best one.

    Everything fitted, class order and scaling included, comes from the rows
    trained on.  Test rows decide nothing but ``test_accuracy``, which only the
    chosen value of each model has.
    """
    valid = FE.valid_rows(FE.clean_label(df, LABEL, "class"), FEATURES, "class", CLASSES).withColumn("split_hash", keyed_hash(F.col("id"), SPLIT_SEED))
    columns = valid.select("class", *FEATURES, (F.col("split_hash") % 10000 < TRAIN_SHARE * 10000).alias("train"), (F.col("split_hash") % TUNING_FOLDS).alias("fold"))
    columns = spread(columns, tasks_for(df)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = columns.where("train"), columns.where("not train")
        settings = [(model, parameter, value) for model, _, parameter, values in TUNED for value in values]
        means = cross_validate(train, FEATURES, "class", "fold", TUNING_FOLDS, settings, {})
        chosen = {model: max(((model, parameter, value) for value in values), key=lambda s: (-1 if means[s] is None else means[s], -s[2])) for model, _, parameter, values in TUNED}
        tested = accuracies(train, test, FEATURES, "class", list(chosen.values()), {})
    finally:
        columns.unpersist()
    rows = [
        (model, name, value, means[model, parameter, value], chosen[model][2] == value, tested.get((model, parameter, value)))
        for model, name, parameter, values in TUNED for value in values
    ]
    return df.sparkSession.createDataFrame(rows, "model string, parameter string, value double, mean_accuracy double, chosen boolean, test_accuracy double")


def classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which setting of each classifier suits the survey best, and how it does on unseen respondents."""
    return tune_classifiers(survey(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str) -> PreparedSurvey:
    return prepare_survey(survey(spark, data_dir))


def naive_bayes_confusion(prepared: PreparedSurvey) -> DataFrame:
    """Test confusion matrix of multinomial naive Bayes: ``(label, prediction, n)``."""
    models = fit_on_train(prepared, ["naive_bayes"])
    scored = ML.score_models(models, test_rows(prepared))
    return M.confusion_matrix(scored).select("label", "prediction", "n")


def naive_bayes_minimum_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, index, split, fit naive Bayes and count test rows by actual and predicted class."""
    return naive_bayes_confusion(_prepared(spark, data_dir))


def naive_bayes_parameters(model, features: list[str]) -> list[tuple]:
    """``(label, feature, log_prior, log_theta)`` rows from a fitted naive Bayes model."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    return [
        (float(k), features[j], float(pi[k]), float(theta[k][j]))
        for k in range(len(pi))
        for j in range(len(features))
    ]


def naive_bayes_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and per-feature log likelihoods of naive Bayes fitted on the training split."""
    model = fit_on_train(_prepared(spark, data_dir), ["naive_bayes"])["naive_bayes"]
    return spark.createDataFrame(
        naive_bayes_parameters(model, FEATURES),
        "label double, feature string, log_prior double, log_theta double",
    )


def logistic_regression_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of unregularised logistic regression on the training split."""
    model = fit_on_train(_prepared(spark, data_dir), ["logistic_regression"])["logistic_regression"]
    rows = [("intercept", float(model.intercept))] + [
        (f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _scores_of(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    models = fit_on_train(prepared, names)
    return ML.score_models(models, test_rows(prepared, distinct=True), keep=["row", "id"])


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and prediction for each distinct test row."""
    return _scores_of(spark, data_dir, ["logistic_regression"]).select(
        "row", "id", "label", F.col("score").alias("probability"), "prediction"
    )


def linear_svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (10 iterations) fitted on training rows; margin and prediction per test row."""
    return _scores_of(spark, data_dir, ["linear_svm"]).select("row", "id", "label", "prediction", "score")


def decision_tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree fitted on training rows; class-1 probability and prediction per test row."""
    return _scores_of(spark, data_dir, ["decision_tree"]).select("row", "id", "label", "prediction", "score")


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four models applied to the distinct test rows, one long table."""
    return _scores_of(spark, data_dir, MODEL_NAMES).select("row", "id", "model", "label", "prediction", "score")


# Reference SQL (DuckDB dialect): naive Bayes in closed form on the same
# preparation -- valid rows, keyed split, label index and scaling over all
# valid rows -- so the fitted parameters and test predictions can be checked.
def _nb_sql_prefix() -> str:
    from tabml.plans.survey_features import SPLIT_EXPR_SQL

    clean = "lower(regexp_replace(satisfaction, '^\\s+|\\s+$', '', 'g'))"
    valid = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    scaled = ", ".join(
        f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 ELSE ({f} - lo_{f}) / CAST(hi_{f} - lo_{f} AS DOUBLE) END AS x_{f}"
        for f in FEATURES
    )
    sums = ", ".join(f"sum(x_{f}) AS s_{f}" for f in FEATURES)
    total = " + ".join(f"s_{f}" for f in FEATURES)
    thetas = ", ".join(f"ln((s_{f} + 1) / (({total}) + {len(FEATURES)})) AS t_{f}" for f in FEATURES)
    return (
        f"WITH v AS (SELECT *, {clean} AS clean_label, {SPLIT_EXPR_SQL} AS split FROM passenger_survey "
        f"WHERE {valid} AND {clean} IN ('satisfied', 'dissatisfied')), "
        "lab AS (SELECT clean_label, CAST(row_number() OVER (ORDER BY count(*) DESC, clean_label) - 1 AS DOUBLE) "
        "AS label FROM v GROUP BY clean_label), "
        "b AS (SELECT " + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FEATURES) + " FROM v), "
        f"s AS (SELECT v.row, v.split, lab.label, {scaled} FROM v JOIN lab USING (clean_label), b), "
        f"cls AS (SELECT label, count(*) AS n_c, {sums} FROM s WHERE split = 'train' GROUP BY label), "
        f"par AS (SELECT label, ln((n_c + 1) / CAST((SELECT sum(n_c) FROM cls) + 2 AS DOUBLE)) AS lp, {thetas} "
        "FROM cls) "
    )


NAIVE_BAYES_TRAIN_SQL = _nb_sql_prefix() + " UNION ALL ".join(
    f"SELECT label, '{f}' AS feature, lp AS log_prior, t_{f} AS log_theta FROM par" for f in FEATURES
)


def _nb_margin(p: str) -> str:
    return f"{p}.lp + " + " + ".join(f"s.x_{f} * {p}.t_{f}" for f in FEATURES)


NAIVE_BAYES_MINIMUM_SLICE_SQL = _nb_sql_prefix() + (
    ", pr AS (SELECT s.label, CASE WHEN " + _nb_margin("p1") + " > " + _nb_margin("p0")
    + " THEN 1.0 ELSE 0.0 END AS prediction FROM s, par p0, par p1 "
    "WHERE s.split = 'test' AND p0.label = 0 AND p1.label = 1) "
    "SELECT g.label, g.prediction, count(pr.label) AS n "
    "FROM (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) g(label, prediction) "
    "LEFT JOIN pr ON pr.label = g.label AND pr.prediction = g.prediction GROUP BY g.label, g.prediction"
)
