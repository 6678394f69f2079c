"""Feature preparation: validity, label indexing, scaling, assembly, splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabml.functions.columns import all_of, c, keyed_split, quote, trimmed_lower
from tabml.operators.profiling import column_min_max, label_index

MinMax = Mapping[str, tuple[float | None, float | None]]


def clean_label(df: DataFrame, label: str, out: str = "clean_label") -> DataFrame:
    """Add ``out``: the label trimmed of surrounding white space and lower-cased."""
    return df.withColumn(out, trimmed_lower(c(label)))


def valid_rows(
    df: DataFrame, features: Sequence[str], label_col: str, classes: Sequence[str] | None = None
) -> DataFrame:
    """Rows with every feature non-null and, when ``classes`` is given, a label among them."""
    conds = [c(f).isNotNull() for f in features]
    if classes is not None:
        conds.append(c(label_col).isin(list(classes)))
    else:
        conds.append(c(label_col).isNotNull())
    return df.where(all_of(conds))


def fit_label_index(df: DataFrame, label_col: str) -> list[str]:
    """Label values ordered by falling frequency (ties ascending); position = class index.

    The result has one entry per class, so it is safe to bring to the driver.
    """
    rows = label_index(df, label_col, out="idx").orderBy("idx").collect()
    return [r[label_col] for r in rows]


def apply_label_index(df: DataFrame, label_col: str, labels: Sequence[str], out: str = "label") -> DataFrame:
    """Add ``out`` = position of the row's label in ``labels`` as a double (null if unseen)."""
    expr = F.lit(None).cast("double")
    for i, value in reversed(list(enumerate(labels))):
        expr = F.when(c(label_col) == F.lit(value), F.lit(float(i))).otherwise(expr)
    return df.withColumn(out, expr)


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict:
    """``{column: (min, max)}`` over non-null values, from one aggregate."""
    return {r["column_name"]: (r["min"], r["max"]) for r in column_min_max(df, cols).collect()}


def fit_labels_and_bounds(df: DataFrame, label_col: str, features: list[str]) -> tuple[list[str], dict]:
    """Label order and per-feature (min, max) from one aggregate grouped by label.

    One row per label value comes back: its count and its feature extremes.
    Labels are ordered by falling count, ties alphabetical; the bounds are the
    extremes over all labels.
    """
    return _labels_and_bounds(_extremes(df, [label_col], features), label_col, features)


def _extremes(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> list[Row]:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.min(c(f)).cast("double").alias(f"_lo{i}"), F.max(c(f)).cast("double").alias(f"_hi{i}")]
    return df.groupBy(*map(c, by)).agg(*aggs).collect()


def _labels_and_bounds(rows: Sequence[Row], label_col: str, features: Sequence[str]) -> tuple[list[str], dict]:
    rows = [r for r in rows if r[label_col] is not None]
    counts = Counter()
    for r in rows:
        counts[r[label_col]] += r["_n"]
    labels = sorted(counts, key=lambda label: (-counts[label], label))
    bounds = {}
    for i, f in enumerate(features):
        los = [r[f"_lo{i}"] for r in rows if r[f"_lo{i}"] is not None]
        his = [r[f"_hi{i}"] for r in rows if r[f"_hi{i}"] is not None]
        bounds[f] = (min(los) if los else None, max(his) if his else None)
    return labels, bounds


def min_max_column(x: F.Column, lo: float | None, hi: float | None, clip: bool = False) -> F.Column:
    """``(x - lo) / (hi - lo)``; 0.5 for a constant column; null stays null."""
    xd = x.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(xd.isNotNull(), F.lit(0.5))
    scaled = (xd - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    if clip:
        # greatest/least skip nulls, so keep a null input null explicitly.
        scaled = F.when(xd.isNotNull(), F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))
    return scaled


@dataclass(frozen=True)
class Preparation:
    """Fitted class order and scaling bounds; bounds are applied with clipping into [0, 1].

    ``plain`` names further features that are taken as they are.
    """

    label: str
    labels: list[str]
    bounds: MinMax
    plain: tuple[str, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``label`` (the class number, null for other values) and ``features`` (the scaled vector)."""
        scaled = apply_min_max(df, self.bounds, suffix="_s", clip=True)
        indexed = apply_label_index(scaled, self.label, self.labels, "label")
        return assemble_vector(indexed, [*(f"{name}_s" for name in self.bounds), *self.plain], "features")

    def scaling_stages(self) -> list:
        """The scaling and assembly as stages that a ``PipelineModel`` can save; a null feature becomes NaN."""
        from pyspark.ml.feature import SQLTransformer, VectorAssembler

        terms = [f"{_scaled_sql(name, *bounds)} AS {quote(name + '_s')}" for name, bounds in self.bounds.items()]
        return [
            SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__"),
            VectorAssembler(inputCols=[*(f"{name}_s" for name in self.bounds), *self.plain], outputCol="features", handleInvalid="keep"),
        ]


def _scaled_sql(name: str, lo: float | None, hi: float | None) -> str:
    x = f"CAST({quote(name)} AS DOUBLE)"
    if lo is None:
        return "CAST(NULL AS DOUBLE)"
    scaled = "0.5D" if lo == hi else f"LEAST(GREATEST(({x} - {float(lo)!r}D) / {float(hi) - float(lo)!r}D, 0D), 1D)"
    return f"IF({x} IS NULL, NULL, {scaled})"


def fit_preparation(df: DataFrame, features: Sequence[str], label: str) -> Preparation:
    """Class order and scaling bounds of ``df``."""
    return Preparation(label, *fit_labels_and_bounds(df, label, features))


def fit_fold_preparations(df: DataFrame, features: Sequence[str], label: str, fold: str, folds: int) -> list[Preparation]:
    """For each fold, class order and scaling bounds of the rows in all others, from one pass over ``df``."""
    rows = [r for r in _extremes(df, [fold, label], features) if r[fold] is not None]
    return [Preparation(label, *_labels_and_bounds([r for r in rows if r[fold] != at], label, features)) for at in range(folds)]


def apply_min_max(
    df: DataFrame,
    bounds: MinMax,
    suffix: str = "_s",
    clip: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Add ``<col><suffix>`` for every column in ``bounds``, in one projection.

    With ``replace=True`` the scaled value takes the column's own name instead.
    """
    cols = {
        (name if replace else name + suffix): min_max_column(c(name), lo, hi, clip)
        for name, (lo, hi) in bounds.items()
    }
    return df.withColumns(cols)


def minmax_scale(
    df: DataFrame,
    cols: Sequence[str],
    fit_df: DataFrame | None = None,
    suffix: str = "_s",
    clip: bool = False,
) -> DataFrame:
    """Min-max scale ``cols`` to [0, 1] with bounds fitted on ``fit_df`` (default ``df``)."""
    bounds = fit_min_max(fit_df if fit_df is not None else df, cols)
    return apply_min_max(df, {n: bounds[n] for n in cols}, suffix=suffix, clip=clip)


def assemble_array(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: an array of the columns as doubles in list order; nulls stay elements."""
    return df.withColumn(out, F.array(*[c(n).cast("double") for n in cols]))


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "features", handle_invalid: str = "error"):
    """Add an MLlib vector column ``out`` (``handle_invalid``: error, skip or keep)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid).transform(df)


def add_keyed_split(df: DataFrame, key: str, seed: int, train_share: float = 0.8, out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' or 'test' from a seeded hash of ``key``.

    Every row of one key falls on the same side, whatever the partitioning.
    """
    return df.withColumn(out, keyed_split(c(key), seed, train_share))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 13156123) -> list[DataFrame]:
    """Seeded random split with approximate sizes, as ``DataFrame.randomSplit``.

    Membership depends on how the input is laid out in partitions.
    """
    return df.randomSplit(list(weights), seed=seed)


def label_random_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 13156123, names=("train", "test"), out="split"
) -> DataFrame:
    """Every row once, tagged with a side drawn at random in proportion to ``weights``.

    One projection over the input: each row draws ``rand(seed)`` and takes the
    first side whose cumulative share exceeds the draw.  Like
    ``randomSplit``, the draw depends on the input's partitioning.
    """
    total = float(sum(weights))
    draw = F.rand(seed)
    expr = F.lit(names[-1])
    cumulative = 0.0
    bounds = []
    for w in weights[:-1]:
        cumulative += w / total
        bounds.append(cumulative)
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(draw < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 13156123,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: disjoint and together complete.

    With ``key`` the side is a seeded hash of the key, so every row of one key
    lands on the same side whatever the partitioning; without it the split is
    a seeded random split.
    """
    if key is None:
        train, test = random_split(df, weights, seed)
        return train, test
    share = float(weights[0]) / float(sum(weights))
    tagged = add_keyed_split(df, key, seed, share, out="_side")
    return (
        tagged.where(F.col("_side") == "train").drop("_side"),
        tagged.where(F.col("_side") == "test").drop("_side"),
    )


def feature_pipeline(
    features: Sequence[str],
    label: str,
    out: str = "features",
    scale: bool = True,
    handle_invalid: str = "error",
):
    """An MLlib ``Pipeline`` that fits and applies label indexing, assembly and scaling together.

    The label index orders values by falling frequency (ties alphabetical);
    scaling is MLlib's min-max scaler on the assembled vector.  This is the
    estimator form of :func:`fit_label_index`, :func:`assemble_vector` and
    :func:`minmax_scale` for users who keep fitted state as a ``PipelineModel``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler

    assembled = f"{out}_raw" if scale else out
    stages = [
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
        VectorAssembler(inputCols=list(features), outputCol=assembled, handleInvalid=handle_invalid),
    ]
    if scale:
        stages.append(MinMaxScaler(inputCol=assembled, outputCol=out))
    return Pipeline(stages=stages)
