"""Further survey and model diagnostics built from the same tables.

* ``feature_correlation`` -- Pearson correlation of every pair of features,
  to spot redundant ratings before training;
* ``satisfaction_by_segment`` / ``satisfaction_by_flight`` -- satisfied share
  per cabin class and trip type, and per flight, to see where the label rate
  moves (a hot flight is collapsed map-side like any other key);
* ``score_calibration`` -- probability bins against the observed class-1
  share per model;
* ``late_submission_profile`` -- per flight month, how many answers came in
  more than 30 days after the flight or before it;
* ``tree_feature_importance`` -- which features the depth-5 tree splits on;
* ``model_agreement`` -- how often two models predict the same class for one
  respondent, to judge whether combining them could help;
* ``rating_not_applicable_share`` -- how often each rating is answered 0
  ("not applicable") per cabin class, to decide whether 0 should count as
  missing;
* ``feature_drift_by_month`` -- mean and spread of each feature per flight
  month, to see whether the surveyed population shifts over the year;
* ``threshold_sweep`` -- accuracy, sensitivity and specificity of each
  probability model at a grid of decision thresholds, to pick a threshold
  other than 0.5;
* ``model_errors_by_segment`` -- each model's errors by gender, customer type,
  trip type and cabin class, to see whom it serves badly.
"""

from __future__ import annotations

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import c, ratio, trimmed_lower
from tabml.operators import features as FE
from tabml.operators import metrics as M
from tabml.plans.classifiers import fit_on_train
from tabml.plans.survey_cleaning import category_sql, clean_categories
from tabml.plans.survey_features import prepare_survey, survey
from tabml.plans.survey_schema import CLASSES, FEATURES, LABEL, SCORED, SURVEY
from tabml.sources.tables import read_table

LATE_DAYS = 30


def feature_correlation_matrix(df: DataFrame, features: list[str]) -> list[list[float]]:
    """Pearson correlation matrix of ``features`` over rows where all are non-null.

    MLlib computes the covariance in one tree aggregate; the result is a
    features x features matrix.
    """
    complete = FE.valid_rows(df.select(*[c(f) for f in features]).withColumn("_y", F.lit("y")), features, "_y")
    vectors = FE.assemble_vector(complete, features, "v").select("v")
    return Correlation.corr(vectors, "v", "pearson").collect()[0][0].toArray().tolist()


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feature_a, feature_b, correlation)`` for every pair of distinct features, a before b."""
    matrix = feature_correlation_matrix(survey(spark, data_dir), FEATURES)
    rows = [
        (FEATURES[i], FEATURES[j], None if matrix[i][j] != matrix[i][j] else float(matrix[i][j]))
        for i in range(len(FEATURES))
        for j in range(i + 1, len(FEATURES))
    ]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def _labelled(df: DataFrame) -> DataFrame:
    clean = trimmed_lower(c(LABEL))
    return df.withColumn("_label", clean).where(F.col("_label").isin(CLASSES))


def satisfaction_share(df: DataFrame, keys: list) -> DataFrame:
    """``(*keys, n, n_satisfied, share_satisfied)`` over rows with a valid cleaned label."""
    return (
        _labelled(df)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == "satisfied").alias("n_satisfied"))
        .withColumn("share_satisfied", ratio(F.col("n_satisfied"), F.col("n")))
    )


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfied share per cleaned cabin class and trip type."""
    df = survey(spark, data_dir)
    keys = [trimmed_lower(c("travel_class")).alias("travel_class"), trimmed_lower(c("type_of_travel")).alias("type_of_travel")]
    return satisfaction_share(df, keys)


def satisfaction_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfied share per flight number."""
    return satisfaction_share(survey(spark, data_dir), [c("flight_no")])


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per probability model and score bin: rows, mean score and observed class-1 share.

    Margin scores (the linear SVM) are not probabilities and are left out.
    """
    scored = read_table(spark, data_dir, SCORED).where(
        F.col("score").isNotNull() & (F.col("model") != "linear_svm")
    )
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy("model", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("observed_rate"),
    )


def late_submission_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month: rows, answers more than 30 days after the flight date, answers before it."""
    df = survey(spark, data_dir)
    days_after = (F.unix_timestamp("submitted_at") - F.unix_date("flight_date").cast("bigint") * 86400) / 86400.0
    return (
        df.groupBy(F.trunc("flight_date", "month").alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(days_after > LATE_DAYS).alias("n_late"),
            F.count_if(days_after < 0).alias("n_before_flight"),
        )
        .select(
            F.date_format("_month", "yyyy-MM").alias("flight_month"),
            "n_rows",
            "n_late",
            "n_before_flight",
            ratio(F.col("n_late"), F.col("n_rows")).alias("share_late"),
        )
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feature, importance)`` of the depth-5 Gini tree fitted on the training split."""
    tree = fit_on_train(prepare_survey(survey(spark, data_dir)), ["decision_tree"])["decision_tree"]
    weights = tree.featureImportances.toArray()
    return spark.createDataFrame(
        [(f, float(w)) for f, w in zip(FEATURES, weights)], "feature string, importance double"
    )


RATINGS = FEATURES[2:16]


def model_agreement(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """``(model_a, model_b, n_ids, n_agree, share_agree)`` for every pair of models, a before b.

    Scored rows are pivoted to one row per respondent with one prediction
    column per model (repeated rows are copies, so any one is taken); each
    pair is then a pair of columns compared in a single aggregate.
    """
    scored = read_table(spark, data_dir, SCORED)
    names = sorted(models or [row.model for row in scored.select("model").distinct().collect()])
    wide = (
        scored.groupBy("id")
        .pivot("model", names)
        .agg(F.first("prediction"))
    )
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = c(a).isNotNull() & c(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.count_if(both & (c(a) == c(b))).alias(f"k{i}")]
    row = wide.agg(*aggs)
    rows = [
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(f"n{i}").alias("n_ids"), F.col(f"k{i}").alias("n_agree"))
        for i, (a, b) in enumerate(pairs)
    ]
    return row.select(F.inline(F.array(*rows))).withColumn("share_agree", ratio(F.col("n_agree"), F.col("n_ids")))


def rating_not_applicable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rating, travel_class, n, n_not_applicable, share)`` over non-null ratings.

    Ratings are unpivoted to narrow ``(rating, class, value)`` records and
    counted in one aggregate; the cabin class is cleaned (trimmed, lower-cased).
    """
    df = survey(spark, data_dir)
    recs = F.array(*[F.struct(F.lit(r).alias("rating"), c(r).alias("value")) for r in RATINGS])
    long = df.select(trimmed_lower(c("travel_class")).alias("travel_class"), F.inline(recs)).where(
        F.col("value").isNotNull()
    )
    return (
        long.groupBy("rating", "travel_class")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") == 0).alias("n_not_applicable"))
        .withColumn("share", ratio(F.col("n_not_applicable"), F.col("n")))
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(flight_month, feature, n, mean, stddev)`` over the non-null values of each feature.

    Every row counts as exported (no cleaning), so the figures describe what
    the survey received.  Features are unpivoted to narrow ``(month, feature,
    value)`` records inside the scan stage; the partial aggregate collapses
    them to months x features rows per task before the shuffle.
    """
    df = survey(spark, data_dir)
    recs = F.array(*[F.struct(F.lit(f).alias("feature"), c(f).cast("double").alias("value")) for f in FEATURES])
    # Group on the month's first day (a date) and format only the result rows.
    long = df.select(F.trunc("flight_date", "month").alias("_month"), F.inline(recs)).where(
        F.col("value").isNotNull()
    )
    stats = long.groupBy("_month", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )
    return stats.select(
        F.date_format("_month", "yyyy-MM").alias("flight_month"), "feature", "n", "mean", "stddev"
    )


# Decision thresholds of the sweep: 0.05 to 0.95 in steps of 0.05.
THRESHOLDS = [round(0.05 * j, 2) for j in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Per probability model and threshold ``t``: binary counts and three rates.

    A row is predicted class 1 when its score exceeds ``t``; class 0
    (dissatisfied) is the positive class, as in the metric reports.  Every
    scored row with a score counts, repeats included; the linear SVM's
    margins are not probabilities and are left out.
    """
    scored = read_table(spark, data_dir, SCORED).where(F.col("model") != "linear_svm")
    counts = M.threshold_counts(scored, thresholds)
    return counts.select(
        "model",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        M.accuracy_col().alias("accuracy"),
        M.sensitivity_col().alias("sensitivity"),
        M.specificity_col().alias("specificity"),
    )


SEGMENTS = ["gender", "customer_type", "type_of_travel", "travel_class"]


def errors_by_segment(scored: DataFrame, answers: DataFrame) -> DataFrame:
    """Each model's errors per value of the respondents' own details.

    Details come from a respondent's first answer; respondents without one form
    the null group.  Scores are counted per respondent before the join, so a
    respondent with many scores is joined once per model.
    """
    errors = scored.groupBy("model", "id").agg(
        F.count("*").alias("n"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("false_satisfied"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("false_dissatisfied"),
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"),
    )
    first = answers.groupBy("id").agg(F.min_by(F.struct(*SEGMENTS), F.struct("submitted_at", "row")).alias("first")).select("id", "first.*")
    details = clean_categories(first, SEGMENTS)
    segments = F.inline(F.array(*[F.struct(F.lit(name).alias("segment_column"), F.col(name).alias("segment_value")) for name in SEGMENTS]))
    counts = ["n", "false_satisfied", "false_dissatisfied", "wrong"]
    long = errors.join(details, "id", "left").select("model", *counts, segments)
    sums = long.groupBy("model", "segment_column", "segment_value").agg(*[F.sum(name).alias(name) for name in counts])
    return sums.withColumn("error_rate", ratio(F.col("wrong"), F.col("n"))).drop("wrong")


def model_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each model errs: by gender, customer type, trip type and cabin class."""
    return errors_by_segment(read_table(spark, data_dir, SCORED), read_table(spark, data_dir, SURVEY))


# Reference SQL (DuckDB dialect).
_CLEAN = "lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"

FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS correlation FROM passenger_survey WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    for i, a in enumerate(FEATURES)
    for b in FEATURES[i + 1:]
)

_LABELLED = (
    f"SELECT *, {_CLEAN.format(x='satisfaction')} AS lab FROM passenger_survey "
    f"WHERE {_CLEAN.format(x='satisfaction')} IN ('satisfied', 'dissatisfied')"
)

SATISFACTION_BY_SEGMENT_SQL = (
    f"SELECT {_CLEAN.format(x='travel_class')} AS travel_class, {_CLEAN.format(x='type_of_travel')} AS type_of_travel, "
    "count(*) AS n, count(*) FILTER (WHERE lab = 'satisfied') AS n_satisfied, "
    f"count(*) FILTER (WHERE lab = 'satisfied') / count(*) AS share_satisfied FROM ({_LABELLED}) GROUP BY 1, 2"
)

SATISFACTION_BY_FLIGHT_SQL = (
    "SELECT flight_no, count(*) AS n, count(*) FILTER (WHERE lab = 'satisfied') AS n_satisfied, "
    f"count(*) FILTER (WHERE lab = 'satisfied') / count(*) AS share_satisfied FROM ({_LABELLED}) GROUP BY 1"
)

SCORE_CALIBRATION_SQL = """
SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS observed_rate
FROM scored_responses WHERE score IS NOT NULL AND model <> 'linear_svm' GROUP BY 1, 2
"""

LATE_SUBMISSION_PROFILE_SQL = f"""
SELECT strftime(flight_date, '%Y-%m') AS flight_month, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch(submitted_at) - epoch(flight_date)) / 86400.0 > {LATE_DAYS}) AS n_late,
       count(*) FILTER (WHERE (epoch(submitted_at) - epoch(flight_date)) / 86400.0 < 0) AS n_before_flight,
       count(*) FILTER (WHERE (epoch(submitted_at) - epoch(flight_date)) / 86400.0 > {LATE_DAYS}) / count(*) AS share_late
FROM passenger_survey GROUP BY 1
"""

MODEL_AGREEMENT_SQL = """
WITH p AS (SELECT DISTINCT id, model, prediction FROM scored_responses),
m AS (SELECT DISTINCT model FROM scored_responses)
SELECT a.model AS model_a, b.model AS model_b,
       count(pa.id) AS n_ids,
       count(pa.id) FILTER (WHERE pa.prediction = pb.prediction) AS n_agree,
       count(pa.id) FILTER (WHERE pa.prediction = pb.prediction) / NULLIF(CAST(count(pa.id) AS DOUBLE), 0) AS share_agree
FROM m a JOIN m b ON a.model < b.model
LEFT JOIN p pa ON pa.model = a.model
LEFT JOIN p pb ON pb.model = b.model AND pb.id = pa.id
WHERE pb.id IS NOT NULL OR pa.id IS NULL
GROUP BY a.model, b.model
"""

RATING_NOT_APPLICABLE_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rating, {_CLEAN.format(x='travel_class')} AS travel_class, count(*) AS n, "
    f"count(*) FILTER (WHERE {r} = 0) AS n_not_applicable, "
    f"count(*) FILTER (WHERE {r} = 0) / count(*) AS share "
    f"FROM passenger_survey WHERE {r} IS NOT NULL GROUP BY 2"
    for r in RATINGS
)

FEATURE_DRIFT_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"SELECT strftime(flight_date, '%Y-%m') AS flight_month, '{f}' AS feature, count({f}) AS n, "
    f"avg({f}::DOUBLE) AS mean, stddev_samp({f}::DOUBLE) AS stddev "
    f"FROM passenger_survey WHERE {f} IS NOT NULL GROUP BY 1"
    for f in FEATURES
)

THRESHOLD_SWEEP_SQL = f"""
WITH t AS (SELECT unnest([{", ".join(str(t) for t in THRESHOLDS)}]::DOUBLE[]) AS threshold),
s AS (SELECT model, label, score FROM scored_responses WHERE score IS NOT NULL AND model <> 'linear_svm'),
k AS (
  SELECT model, threshold,
         count(*) FILTER (WHERE label = 0 AND score <= threshold) AS tp,
         count(*) FILTER (WHERE label = 1 AND score <= threshold) AS fp,
         count(*) FILTER (WHERE label = 0 AND score > threshold) AS fn,
         count(*) FILTER (WHERE label = 1 AND score > threshold) AS tn
  FROM s, t GROUP BY model, threshold)
SELECT model, threshold, tp, fp, fn, tn,
       (tp + tn) / NULLIF(CAST(tp + fp + fn + tn AS DOUBLE), 0) AS accuracy,
       tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS sensitivity,
       tn / NULLIF(CAST(tn + fp AS DOUBLE), 0) AS specificity
FROM k
"""


_SEGMENT_ROWS = " UNION ALL ".join(f"SELECT model, label, prediction, '{name}' AS segment_column, {name} AS segment_value FROM joined" for name in SEGMENTS)

MODEL_ERRORS_BY_SEGMENT_SQL = f"""
WITH details AS (
  SELECT id, {', '.join(f'{category_sql(name)} AS {name}' for name in SEGMENTS)} FROM passenger_survey
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at, row) = 1
), joined AS (SELECT s.*, {', '.join(SEGMENTS)} FROM scored_responses s LEFT JOIN details USING (id))
SELECT model, segment_column, segment_value, count(*) AS n,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_satisfied,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_dissatisfied,
       count(*) FILTER (label <> prediction) / count(*)::DOUBLE AS error_rate
FROM ({_SEGMENT_ROWS}) GROUP BY ALL
"""
