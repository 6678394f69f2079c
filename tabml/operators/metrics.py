"""Classifier evaluation from scored rows.

Scored rows are ``(*by, label, prediction[, score])`` with classes 0.0 and 1.0.
Everything starts from one aggregate per model (the four confusion cells), so
the metrics cost one pass over the scored rows however many are asked for.

Conventions: class ``positive`` (0.0 by default, the more frequent class) is
the positive class.  ``tp`` counts label 0 predicted 0, ``fn`` label 0
predicted 1, ``fp`` label 1 predicted 0 and ``tn`` label 1 predicted 1.  A
ratio with a zero denominator is null, except the per-class terms of the
weighted metrics, which then add 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import c, ratio

COUNT_COLUMNS = ["tp", "fn", "fp", "tn"]


def binary_counts(
    pred: DataFrame,
    by: Sequence[str] = ("model",),
    label: str = "label",
    prediction: str = "prediction",
    positive: float = 0.0,
) -> DataFrame:
    """``(*by, tp, fn, fp, tn, n_pos, n_neg)`` per group, in one aggregate."""
    y, p = c(label), c(prediction)
    pos = F.lit(positive)
    counts = pred.groupBy(*[c(b) for b in by]).agg(
        F.count_if((y == pos) & (p == pos)).alias("tp"),
        F.count_if((y == pos) & (p != pos)).alias("fn"),
        F.count_if((y != pos) & (p == pos)).alias("fp"),
        F.count_if((y != pos) & (p != pos)).alias("tn"),
    )
    return counts.withColumns(
        {"n_pos": F.col("tp") + F.col("fn"), "n_neg": F.col("fp") + F.col("tn")}
    )


def confusion_matrix(
    pred: DataFrame,
    by: Sequence[str] = ("model",),
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[float] = (0.0, 1.0),
) -> DataFrame:
    """``(*by, label, prediction, n)``: every (actual, predicted) class pair per group.

    Cells are counted in one aggregate and then laid out from a fixed class
    grid, so empty cells appear with ``n = 0``.
    """
    y, p = c(label), c(prediction)
    pairs = [(a, b) for a in classes for b in classes]
    aggs = [F.count_if((y == F.lit(a)) & (p == F.lit(b))).alias(f"n_{i}") for i, (a, b) in enumerate(pairs)]
    wide = pred.groupBy(*[c(b) for b in by]).agg(*aggs)
    cells = [
        F.struct(F.lit(float(a)).alias(label), F.lit(float(b)).alias(prediction), F.col(f"n_{i}").alias("n"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(*[c(b) for b in by], F.inline(F.array(*cells)))


def _n() -> Column:
    return F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")


def accuracy_col() -> Column:
    return ratio(F.col("tp") + F.col("tn"), _n())


def error_rate_col() -> Column:
    """``(fn + fp) / n``."""
    return ratio(F.col("fn") + F.col("fp"), _n())


def sensitivity_col() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def specificity_col() -> Column:
    return ratio(F.col("tn"), F.col("tn") + F.col("fp"))


def class_precision_col() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def class_recall_col() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def class_f1_col() -> Column:
    return ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def _per_class():
    """(actual, predicted, correct) counts of class 0 and class 1 from the cells."""
    tp, fn, fp, tn = (F.col(x) for x in COUNT_COLUMNS)
    return [(tp + fn, tp + fp, tp), (fp + tn, fn + tn, tn)]


def _weighted(term) -> Column:
    n = _n()
    total = F.lit(0.0)
    for a, p, d in _per_class():
        total = total + F.coalesce(ratio(a, n) * term(a, p, d), F.lit(0.0))
    return F.when(n > 0, total)


def weighted_precision_col() -> Column:
    """``Σ (a_c/n)·(d_c/p_c)``; a class never predicted adds 0."""
    return _weighted(lambda a, p, d: ratio(d, p))


def weighted_recall_col() -> Column:
    """``Σ (a_c/n)·(d_c/a_c)``, which always equals accuracy."""
    return _weighted(lambda a, p, d: ratio(d, a))


def weighted_f1_col() -> Column:
    """``Σ (a_c/n)·2d_c/(a_c+p_c)`` -- not the harmonic mean of the weighted averages."""
    return _weighted(lambda a, p, d: ratio(2 * d, a + p))


def marginal_product_sum_col() -> Column:
    """``(tp+fp)(tp+fn) + (tn+fn)(tn+fp)``: n² times the chance agreement."""
    tp, fn, fp, tn = (F.col(x).cast("double") for x in COUNT_COLUMNS)
    return (tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)


def chance_agreement_col() -> Column:
    n = _n().cast("double")
    return ratio(marginal_product_sum_col(), n * n)


def kappa_col() -> Column:
    """Cohen's kappa ``(accuracy - p_e) / (1 - p_e)``; null when ``p_e`` is 1."""
    pe = chance_agreement_col()
    return ratio(accuracy_col() - pe, F.lit(1.0) - pe)


METRIC_COLUMNS = {
    "accuracy": accuracy_col,
    "sensitivity": sensitivity_col,
    "specificity": specificity_col,
    "class_precision": class_precision_col,
    "class_recall": class_recall_col,
    "class_f1": class_f1_col,
    "weighted_precision": weighted_precision_col,
    "weighted_recall": weighted_recall_col,
    "weighted_f1": weighted_f1_col,
    "kappa": kappa_col,
    "chance_agreement": chance_agreement_col,
    "marginal_product_sum": marginal_product_sum_col,
}


def metric_by_group(counts: DataFrame, metric: str, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, metric)`` from binary counts; ``error_rate`` is ``(fn+fp)/n``."""
    expr = error_rate_col() if metric == "error_rate" else METRIC_COLUMNS[metric]()
    return counts.select(*[c(b) for b in by], expr.alias(metric))


def cohen_kappa(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, kappa, chance_agreement, marginal_product_sum)``."""
    return counts.select(
        *[c(b) for b in by],
        kappa_col().alias("kappa"),
        chance_agreement_col().alias("chance_agreement"),
        marginal_product_sum_col().alias("marginal_product_sum"),
    )


REPORT_COLUMNS = [
    "n_test", "positive_label", "tp", "fn", "fp", "tn", "accuracy", "error_rate", "sensitivity",
    "specificity", "class_precision", "class_recall", "class_f1", "weighted_precision",
    "weighted_recall", "weighted_f1", "kappa", "roc_auc",
]


def report_from_counts(
    counts: DataFrame,
    auc: DataFrame | None,
    by: Sequence[str] = ("model",),
    positive_label: Column | str | None = None,
) -> DataFrame:
    """One row per group with the matrix cells and every metric, correctly named.

    ``error_rate`` is ``1 - accuracy`` here; ``auc`` is ``(*by, roc_auc)``.
    """
    if isinstance(positive_label, Column):
        label_col = positive_label
    else:
        label_col = F.lit(positive_label).cast("string")
    metrics = counts.select(
        *[c(b) for b in by],
        _n().alias("n_test"),
        label_col.alias("positive_label"),
        *COUNT_COLUMNS,
        accuracy_col().alias("accuracy"),
        (F.lit(1.0) - accuracy_col()).alias("error_rate"),
        *[METRIC_COLUMNS[m]().alias(m) for m in REPORT_COLUMNS[8:17]],
    )
    if auc is None:
        metrics = metrics.withColumn("roc_auc", F.lit(None).cast("double"))
    else:
        metrics = metrics.join(auc.select(*by, "roc_auc"), on=list(by), how="left")
    return metrics.select(*[c(b) for b in by], *REPORT_COLUMNS)


def confusion_from_cells(
    cells: DataFrame,
    by: Sequence[str] = ("model",),
    label: str = "label",
    prediction: str = "prediction",
    count: str = "n",
    classes: Sequence[float] = (0.0, 1.0),
) -> DataFrame:
    """Lay pre-counted cells ``(*by, label, prediction, n)`` out on the full class grid."""
    y, p = c(label), c(prediction)
    pairs = [(a, b) for a in classes for b in classes]
    aggs = [
        F.coalesce(F.sum(F.when((y == F.lit(a)) & (p == F.lit(b)), c(count))), F.lit(0)).cast("bigint").alias(f"n_{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    wide = cells.groupBy(*[c(b) for b in by]).agg(*aggs)
    grid = [
        F.struct(F.lit(float(a)).alias(label), F.lit(float(b)).alias(prediction), F.col(f"n_{i}").alias("n"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(*[c(b) for b in by], F.inline(F.array(*grid)))


def accuracy(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, accuracy)``: correct rows over all rows."""
    return metric_by_group(counts, "accuracy", by)


def error_rate(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, error_rate)``: wrong rows over all rows."""
    return metric_by_group(counts, "error_rate", by)


def sensitivity(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, sensitivity)``: TP / (TP + FN)."""
    return metric_by_group(counts, "sensitivity", by)


def specificity(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, specificity)``: TN / (TN + FP)."""
    return metric_by_group(counts, "specificity", by)


def class_precision(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, class_precision)``: TP / (TP + FP)."""
    return metric_by_group(counts, "class_precision", by)


def class_recall(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, class_recall)``: TP / (TP + FN)."""
    return metric_by_group(counts, "class_recall", by)


def class_f1(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, class_f1)``: 2TP / (2TP + FP + FN)."""
    return metric_by_group(counts, "class_f1", by)


def weighted_precision(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, weighted_precision)``."""
    return metric_by_group(counts, "weighted_precision", by)


def weighted_recall(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, weighted_recall)``."""
    return metric_by_group(counts, "weighted_recall", by)


def weighted_f1(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``(*by, weighted_f1)``."""
    return metric_by_group(counts, "weighted_f1", by)


def threshold_counts(
    scored: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = ("model",),
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """``(*by, threshold, tp, fp, fn, tn)`` when class 1 is predicted for ``score > threshold``.

    Rows with a null score are skipped.  Each row is first reduced to how
    many thresholds its score exceeds, so one partial aggregate gives a
    table of at most groups x 2 x (thresholds + 1) rows; only that small
    table is expanded over the thresholds, however many rows are scored.
    """
    ts = sorted(float(t) for t in thresholds)
    keys = [c(b) for b in by]
    s = c(score)
    above = sum((s > F.lit(t)).cast("int") for t in ts)
    reduced = (
        scored.where(s.isNotNull())
        .groupBy(*keys, c(label).alias("_y"), above.alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grid = F.array(*[F.struct(F.lit(j + 1).alias("_j"), F.lit(t).alias("threshold")) for j, t in enumerate(ts)])
    one = F.col("_k") >= F.col("_j")
    y = F.col("_y")

    def cell(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    return (
        reduced.select(*keys, "_y", "_k", "_n", F.inline(grid))
        .groupBy(*keys, "threshold")
        .agg(
            cell((y == 0.0) & ~one).alias("tp"),
            cell((y == 1.0) & ~one).alias("fp"),
            cell((y == 0.0) & one).alias("fn"),
            cell((y == 1.0) & one).alias("tn"),
        )
    )
