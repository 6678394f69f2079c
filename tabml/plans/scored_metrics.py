"""Metric jobs over ``scored_responses``: one row per model.

Every scored row counts, repeats included.  Class 0.0 (dissatisfied, the
more frequent class) is the positive class of the binary counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import metrics as M
from tabml.operators import roc
from tabml.plans.survey_schema import SCORED
from tabml.sources.tables import read_table

POSITIVE_LABEL = "dissatisfied"


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORED).select("model", "label", "prediction", "score")


def _counts(spark, data_dir) -> DataFrame:
    return M.binary_counts(scored_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model and (actual, predicted) class pair, empty pairs included."""
    return M.confusion_matrix(scored_rows(spark, data_dir))


def binary_counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positives and negatives per model, class 0 positive."""
    return M.binary_counts(scored_rows(spark, data_dir))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "accuracy")


def error_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "error_rate")


def sensitivity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "sensitivity")


def specificity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "specificity")


def class_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "class_precision")


def class_recall_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "class_recall")


def class_f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "class_f1")


def weighted_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "weighted_precision")


def weighted_recall_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "weighted_recall")


def weighted_f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_by_group(_counts(spark, data_dir), "weighted_f1")


def cohen_kappa_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa with the chance agreement and its unnormalised form."""
    return M.cohen_kappa(_counts(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_auc_exact(scored_rows(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_auc_binned(scored_rows(spark, data_dir), num_bins=1000)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_curve_points(scored_rows(spark, data_dir))


def build_metrics_report(scored: DataFrame, positive_label: str = POSITIVE_LABEL) -> DataFrame:
    """One row per model: matrix cells, every metric and the exact ROC area."""
    return M.report_from_counts(
        M.binary_counts(scored), roc.roc_auc_exact(scored), positive_label=positive_label
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metrics_report(scored_rows(spark, data_dir))


def legacy_report(scored: DataFrame, svm: str = "linear_svm", tree: str = "decision_tree") -> DataFrame:
    """The numbers a legacy text report printed, mislabelled values included.

    * ``legacy_accuracy`` is the binned ROC area for the SVM, accuracy otherwise;
    * the tree's sensitivity, specificity and kappa use the SVM's cells;
    * precision, recall and F1 are class-0 values for the SVM and weighted
      values for the others;
    * ``legacy_kappa`` is ``(TP+FP)(TP+FN) + (TN+FN)(TN+FP)``, not a kappa.
    """
    counts = M.binary_counts(scored)
    own = counts.select(
        "model",
        M.accuracy_col().alias("accuracy"),
        M.weighted_precision_col().alias("w_precision"),
        M.weighted_recall_col().alias("w_recall"),
        M.weighted_f1_col().alias("w_f1"),
        M.class_precision_col().alias("c_precision"),
        M.class_recall_col().alias("c_recall"),
        M.class_f1_col().alias("c_f1"),
    )
    # The SVM's four cells (one row) come back as literals for the tree's row.
    svm_row = counts.where(F.col("model") == svm).select(*M.COUNT_COLUMNS).collect()
    is_tree = F.col("model") == tree
    cells = counts.select(
        "model",
        *[
            F.when(is_tree, F.lit(svm_row[0][x] if svm_row else None).cast("bigint")).otherwise(F.col(x)).alias(x)
            for x in M.COUNT_COLUMNS
        ],
    ).select(
        "model",
        M.sensitivity_col().alias("sensitivity"),
        M.specificity_col().alias("specificity"),
        M.marginal_product_sum_col().alias("legacy_kappa"),
    )
    binned = roc.roc_auc_binned(scored.where(F.col("model") == svm), num_bins=1000)
    is_svm = F.col("model") == svm
    acc = F.when(is_svm, F.col("roc_auc")).otherwise(F.col("accuracy"))
    return (
        own.join(cells, on="model").join(binned, on="model", how="left")
        .select(
            "model",
            acc.alias("legacy_accuracy"),
            (F.lit(1.0) - acc).alias("legacy_error_rate"),
            "sensitivity",
            "specificity",
            F.when(is_svm, F.col("c_precision")).otherwise(F.col("w_precision")).alias("legacy_precision"),
            F.when(is_svm, F.col("c_recall")).otherwise(F.col("w_recall")).alias("legacy_recall"),
            F.when(is_svm, F.col("c_f1")).otherwise(F.col("w_f1")).alias("legacy_f1"),
            "legacy_kappa",
        )
    )


def legacy_report_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_report(scored_rows(spark, data_dir))


# Reference SQL (DuckDB dialect) for the metric jobs.  Each reads the table
# ``scored_responses`` and states the result independently of the Spark code.
_COUNTS_CTE = """
WITH c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction <> 0) AS fn,
         count(*) FILTER (WHERE label <> 0 AND prediction = 0) AS fp,
         count(*) FILTER (WHERE label <> 0 AND prediction <> 0) AS tn
  FROM scored_responses GROUP BY model
), m AS (
  SELECT *, CAST(tp + fn + fp + tn AS DOUBLE) AS n FROM c
)
"""

CONFUSION_MATRIX_SQL = """
SELECT s.model, g.label, g.prediction,
       CAST(count(r.model) AS BIGINT) AS n
FROM (SELECT DISTINCT model FROM scored_responses) s
CROSS JOIN (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) g(label, prediction)
LEFT JOIN scored_responses r
  ON r.model = s.model AND r.label = g.label AND r.prediction = g.prediction
GROUP BY s.model, g.label, g.prediction
"""

BINARY_COUNTS_SQL = _COUNTS_CTE + """
SELECT model, tp, fn, fp, tn, tp + fn AS n_pos, fp + tn AS n_neg FROM c
"""

ACCURACY_SQL = _COUNTS_CTE + "SELECT model, (tp + tn) / n AS accuracy FROM m"
ERROR_RATE_SQL = _COUNTS_CTE + "SELECT model, (fn + fp) / n AS error_rate FROM m"
SENSITIVITY_SQL = _COUNTS_CTE + "SELECT model, tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS sensitivity FROM m"
SPECIFICITY_SQL = _COUNTS_CTE + "SELECT model, tn / NULLIF(CAST(tn + fp AS DOUBLE), 0) AS specificity FROM m"
CLASS_PRECISION_SQL = _COUNTS_CTE + (
    "SELECT model, tp / NULLIF(CAST(tp + fp AS DOUBLE), 0) AS class_precision FROM m"
)
CLASS_RECALL_SQL = _COUNTS_CTE + "SELECT model, tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS class_recall FROM m"
CLASS_F1_SQL = _COUNTS_CTE + (
    "SELECT model, 2 * tp / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0) AS class_f1 FROM m"
)
WEIGHTED_PRECISION_SQL = _COUNTS_CTE + """
SELECT model,
       coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fp AS DOUBLE), 0)), 0)
     + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fn + tn AS DOUBLE), 0)), 0) AS weighted_precision
FROM m
"""
WEIGHTED_RECALL_SQL = _COUNTS_CTE + """
SELECT model,
       coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fn AS DOUBLE), 0)), 0)
     + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fp + tn AS DOUBLE), 0)), 0) AS weighted_recall
FROM m
"""
WEIGHTED_F1_SQL = _COUNTS_CTE + """
SELECT model,
       coalesce((tp + fn) / n * (2 * tp / NULLIF(CAST(2 * tp + fn + fp AS DOUBLE), 0)), 0)
     + coalesce((fp + tn) / n * (2 * tn / NULLIF(CAST(2 * tn + fp + fn AS DOUBLE), 0)), 0) AS weighted_f1
FROM m
"""
COHEN_KAPPA_SQL = _COUNTS_CTE + """
, k AS (
  SELECT model, (tp + tn) / n AS acc,
         CAST(tp + fp AS DOUBLE) * (tp + fn) + CAST(tn + fn AS DOUBLE) * (tn + fp) AS mps, n
  FROM m
)
SELECT model,
       (acc - mps / (n * n)) / NULLIF(1 - mps / (n * n), 0) AS kappa,
       mps / (n * n) AS chance_agreement,
       mps AS marginal_product_sum
FROM k
"""

ROC_AUC_EXACT_SQL = """
WITH d AS (
  SELECT model, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored_responses WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
         sum(pos) OVER (PARTITION BY model) AS n_pos,
         sum(neg) OVER (PARTITION BY model) AS n_neg
  FROM d
)
SELECT model,
       sum(pos * (coalesce(neg_below, 0) + neg / 2.0::DOUBLE))
         / NULLIF(CAST(max(n_pos) AS DOUBLE) * max(n_neg), 0) AS roc_auc
FROM r GROUP BY model
"""

ROC_CURVE_POINTS_SQL = """
WITH d AS (
  SELECT model, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored_responses WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_ge,
         sum(pos) OVER (PARTITION BY model ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_ge,
         sum(pos) OVER (PARTITION BY model) AS n_pos,
         sum(neg) OVER (PARTITION BY model) AS n_neg
  FROM d
)
SELECT model, score AS threshold,
       neg_ge / NULLIF(CAST(n_neg AS DOUBLE), 0) AS fpr,
       pos_ge / NULLIF(CAST(n_pos AS DOUBLE), 0) AS tpr
FROM r
"""

METRICS_REPORT_SQL = """
WITH c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction <> 0) AS fn,
         count(*) FILTER (WHERE label <> 0 AND prediction = 0) AS fp,
         count(*) FILTER (WHERE label <> 0 AND prediction <> 0) AS tn
  FROM scored_responses GROUP BY model
), m AS (
  SELECT *, CAST(tp + fn + fp + tn AS DOUBLE) AS n,
         CAST(tp + fp AS DOUBLE) * (tp + fn) + CAST(tn + fn AS DOUBLE) * (tn + fp) AS mps
  FROM c
), d AS (
  SELECT model, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored_responses WHERE score IS NOT NULL GROUP BY model, score
), r AS (
  SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
         sum(pos) OVER (PARTITION BY model) AS n_pos,
         sum(neg) OVER (PARTITION BY model) AS n_neg
  FROM d
), auc AS (
  SELECT model,
         sum(pos * (coalesce(neg_below, 0) + neg / 2.0::DOUBLE))
           / NULLIF(CAST(max(n_pos) AS DOUBLE) * max(n_neg), 0) AS roc_auc
  FROM r GROUP BY model
)
SELECT m.model, CAST(tp + fn + fp + tn AS BIGINT) AS n_test, 'dissatisfied' AS positive_label,
       tp, fn, fp, tn,
       (tp + tn) / n AS accuracy,
       1 - (tp + tn) / n AS error_rate,
       tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS sensitivity,
       tn / NULLIF(CAST(tn + fp AS DOUBLE), 0) AS specificity,
       tp / NULLIF(CAST(tp + fp AS DOUBLE), 0) AS class_precision,
       tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS class_recall,
       2 * tp / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0) AS class_f1,
       coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fp AS DOUBLE), 0)), 0)
         + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fn + tn AS DOUBLE), 0)), 0) AS weighted_precision,
       coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fn AS DOUBLE), 0)), 0)
         + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fp + tn AS DOUBLE), 0)), 0) AS weighted_recall,
       coalesce((tp + fn) / n * (2 * tp / NULLIF(CAST(2 * tp + fn + fp AS DOUBLE), 0)), 0)
         + coalesce((fp + tn) / n * (2 * tn / NULLIF(CAST(2 * tn + fp + fn AS DOUBLE), 0)), 0) AS weighted_f1,
       ((tp + tn) / n - mps / (n * n)) / NULLIF(1 - mps / (n * n), 0) AS kappa,
       auc.roc_auc
FROM m LEFT JOIN auc ON auc.model = m.model
"""

_BINNED_AUC_CTES = """
d AS (
  SELECT model, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored_responses WHERE score IS NOT NULL GROUP BY model, score
), cum AS (
  SELECT *, sum(pos) OVER w AS pos_ge, sum(neg) OVER w AS neg_ge, row_number() OVER w AS rank_ge,
         sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg,
         count(*) OVER (PARTITION BY model) AS n_distinct
  FROM d
  WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
  SELECT model,
         (rank_ge - 1) // ((n_distinct + 999) // 1000) AS point,
         max(pos_ge) AS pos_ge, max(neg_ge) AS neg_ge, max(n_pos) AS n_pos, max(n_neg) AS n_neg
  FROM cum GROUP BY 1, 2
), xy AS (
  SELECT model, point, n_pos, n_neg,
         neg_ge / NULLIF(CAST(n_neg AS DOUBLE), 0) AS x, pos_ge / NULLIF(CAST(n_pos AS DOUBLE), 0) AS y
  FROM pts
), binned AS (
  SELECT model,
         CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN
           sum((x - coalesce(lx, 0)) * (y + coalesce(ly, 0)) / 2) END AS roc_auc
  FROM (SELECT *, lag(x) OVER (PARTITION BY model ORDER BY point) AS lx,
               lag(y) OVER (PARTITION BY model ORDER BY point) AS ly FROM xy)
  GROUP BY model
)
"""

ROC_AUC_BINNED_SQL = "WITH " + _BINNED_AUC_CTES + "SELECT model, roc_auc FROM binned"

LEGACY_REPORT_PARITY_SQL = (
    "WITH " + _BINNED_AUC_CTES + """
, c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction <> 0) AS fn,
         count(*) FILTER (WHERE label <> 0 AND prediction = 0) AS fp,
         count(*) FILTER (WHERE label <> 0 AND prediction <> 0) AS tn
  FROM scored_responses GROUP BY model
), own AS (
  SELECT *, CAST(tp + fn + fp + tn AS DOUBLE) AS n FROM c
), cells AS (
  SELECT o.model,
         CASE WHEN o.model = 'decision_tree' THEN s.tp ELSE o.tp END AS tp,
         CASE WHEN o.model = 'decision_tree' THEN s.fn ELSE o.fn END AS fn,
         CASE WHEN o.model = 'decision_tree' THEN s.fp ELSE o.fp END AS fp,
         CASE WHEN o.model = 'decision_tree' THEN s.tn ELSE o.tn END AS tn
  FROM c o LEFT JOIN (SELECT * FROM c WHERE model = 'linear_svm') s ON TRUE
), a AS (
  SELECT own.model,
         CASE WHEN own.model = 'linear_svm' THEN b.roc_auc ELSE (tp + tn) / n END AS acc,
         tp / NULLIF(CAST(tp + fp AS DOUBLE), 0) AS c_precision,
         tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS c_recall,
         2 * tp / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0) AS c_f1,
         coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fp AS DOUBLE), 0)), 0)
           + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fn + tn AS DOUBLE), 0)), 0) AS w_precision,
         coalesce((tp + fn) / n * (tp / NULLIF(CAST(tp + fn AS DOUBLE), 0)), 0)
           + coalesce((fp + tn) / n * (tn / NULLIF(CAST(fp + tn AS DOUBLE), 0)), 0) AS w_recall,
         coalesce((tp + fn) / n * (2 * tp / NULLIF(CAST(2 * tp + fn + fp AS DOUBLE), 0)), 0)
           + coalesce((fp + tn) / n * (2 * tn / NULLIF(CAST(2 * tn + fp + fn AS DOUBLE), 0)), 0) AS w_f1
  FROM own LEFT JOIN binned b ON b.model = own.model
)
SELECT a.model,
       a.acc AS legacy_accuracy,
       1 - a.acc AS legacy_error_rate,
       cells.tp / NULLIF(CAST(cells.tp + cells.fn AS DOUBLE), 0) AS sensitivity,
       cells.tn / NULLIF(CAST(cells.tn + cells.fp AS DOUBLE), 0) AS specificity,
       CASE WHEN a.model = 'linear_svm' THEN c_precision ELSE w_precision END AS legacy_precision,
       CASE WHEN a.model = 'linear_svm' THEN c_recall ELSE w_recall END AS legacy_recall,
       CASE WHEN a.model = 'linear_svm' THEN c_f1 ELSE w_f1 END AS legacy_f1,
       CAST(cells.tp + cells.fp AS DOUBLE) * (cells.tp + cells.fn)
         + CAST(cells.tn + cells.fn AS DOUBLE) * (cells.tn + cells.fp) AS legacy_kappa
FROM a JOIN cells USING (model)
"""
)
