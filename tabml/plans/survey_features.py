"""Feature preparation jobs over ``passenger_survey``.

Scaling, label indexing and vector assembly are plain column expressions fed
by one small aggregate (per-feature minimum and maximum, per-class counts),
so preparing any number of features costs one pass to fit and one to apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import c, trimmed_lower
from tabml.operators import cleaning, features as FE
from tabml.plans.survey_schema import CLASSES, FEATURES, LABEL, PROFILE_DROP, SPLIT_SEED, SURVEY, TRAIN_SHARE
from tabml.session import ensure_checkpoint_dir
from tabml.sources.tables import read_table

SCALED = [f + "_s" for f in FEATURES]


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split``: train or test by the seeded hash of the respondent id."""
    return FE.add_keyed_split(df, "id", SPLIT_SEED, TRAIN_SHARE)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature rescaled to [0, 1] with bounds over the whole survey."""
    df = survey(spark, data_dir)
    return FE.minmax_scale(df, FEATURES).select("row", "id", *SCALED)


def minmax_scale_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds fitted on training rows only; other rows are clipped into [0, 1]."""
    df = with_split(survey(spark, data_dir))
    scaled = FE.minmax_scale(df, FEATURES, fit_df=df.where(F.col("split") == "train"), clip=True)
    return scaled.select("row", "id", "split", *SCALED)


def scaled_value_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled features rounded half away from zero to 15 decimals."""
    scaled = minmax_scale_features(spark, data_dir)
    return scaled.select("row", "id", *[F.round(c(s), 15).alias(s) for s in SCALED])


def preprocess(
    df: DataFrame,
    features: list[str] = FEATURES,
    label: str = LABEL,
    drop: list[str] = PROFILE_DROP,
    keep: list[str] = ("row", "id"),
    scale: bool = True,
    dedupe: bool = False,
    remove_outliers: bool = False,
) -> DataFrame:
    """Scaled (or raw) features followed by the label, with the ``keep`` columns in front.

    By default no row is removed: duplicates and outliers stay, as in the
    original preprocessing.  ``dedupe`` and ``remove_outliers`` switch those
    steps on; outlier bounds are mean ± 3 standard deviations.
    """
    out = df
    if dedupe:
        out = cleaning.dedupe(out)
    if remove_outliers:
        out = cleaning.sigma_outlier_filter(out, features, 3.0, "mean")
    out = cleaning.drop_columns(out, [d for d in drop if d not in keep])
    if scale:
        out = FE.minmax_scale(out, features)
        cols = [f + "_s" for f in features]
    else:
        cols = list(features)
    return cleaning.move_column_last(out.select(*[c(k) for k in keep], c(label), *[c(x) for x in cols]), label)


def survey_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess(survey(spark, data_dir))


def feature_vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features of each row packed into an array of doubles, nulls kept."""
    return FE.assemble_array(survey(spark, data_dir), FEATURES).select("row", "id", "features")


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(survey(spark, data_dir)).select("row", "id", "split")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 seeded random split; membership depends on the input layout."""
    df = survey(spark, data_dir).select("row", "id")
    return FE.label_random_split(df, (0.8, 0.2), SPLIT_SEED)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split side and cleaned label, null label included."""
    df = with_split(survey(spark, data_dir))
    return df.groupBy("split", trimmed_lower(c(LABEL)).alias("label")).agg(F.count(F.lit(1)).alias("n"))


@dataclass
class PreparedSurvey:
    """Rows ready for training: the kept columns, ``split, label, features``, plus fitted state."""

    frame: DataFrame
    labels: list[str]
    bounds: dict | None


def prepare_survey(
    df: DataFrame,
    features: list[str] = FEATURES,
    label: str = LABEL,
    classes: list[str] = CLASSES,
    key: str = "id",
    keep: list[str] = ("row", "id"),
    clean: bool = True,
    scale: bool = True,
    fit_on: str = "all",
    clip: bool = False,
    dedupe: bool = False,
    remove_outliers: bool = False,
    drop_negative: bool = False,
    vector: bool = True,
) -> PreparedSurvey:
    """Validate, split, index the label and scale features for training.

    The defaults are the survey's; any table with two classes can be prepared by
    naming its ``features``, ``label``, ``classes``, the ``key`` that decides
    the split, and the columns to ``keep``.

    A row is valid when its label (trimmed and lower-cased, or with
    ``clean=False`` exactly as stored) is one of the
    two classes and every feature is non-null.  ``fit_on="train"`` fits the
    label index and scaling bounds on valid training rows only; ``"all"`` uses
    every valid row.  Class 0.0 is the more frequent label, ties alphabetical.
    """
    out = cleaning.dedupe(df) if dedupe else df
    out = FE.clean_label(out, label, "clean_label") if clean else out.withColumn("clean_label", c(label))
    out = FE.valid_rows(out, features, "clean_label", classes)
    if dedupe:
        # Bounds, fits, training and scoring all read the de-duplicated rows;
        # checkpointing shuffles them once and cuts the lineage.
        ensure_checkpoint_dir(out.sparkSession)
        out = out.checkpoint(eager=True)
    if remove_outliers:
        out = cleaning.sigma_outlier_filter(out, features, 3.0, "mean")
    if drop_negative:
        out = out.where(F.least(*[c(f) for f in features]) >= 0) if len(features) > 1 else out.where(c(features[0]) >= 0)
    out = FE.add_keyed_split(out, key, SPLIT_SEED, TRAIN_SHARE)
    fit_df = out.where(F.col("split") == "train") if fit_on == "train" else out
    labels, bounds = FE.fit_labels_and_bounds(fit_df, "clean_label", features if scale else [])
    out = FE.apply_label_index(out, "clean_label", labels, "label")
    cols = list(features)
    if scale:
        out = FE.apply_min_max(out, {f: bounds[f] for f in features}, suffix="_s", clip=clip)
        cols = [f + "_s" for f in features]
    else:
        bounds = None
    if vector:
        out = FE.assemble_vector(out, cols, "features")
    else:
        out = FE.assemble_array(out, cols, "features")
    return PreparedSurvey(out.select(*keep, "split", "label", "features"), labels, bounds)


def feature_prep_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling and label index fitted on training rows, applied to every valid row."""
    prepared = prepare_survey(survey(spark, data_dir), fit_on="train", clip=True, vector=False)
    return prepared.frame


# Reference SQL (DuckDB dialect) for the feature jobs.
def _scaled(f: str, over: str = "") -> str:
    return (
        f"CASE WHEN max({f}) OVER ({over}) = min({f}) OVER ({over}) THEN CASE WHEN {f} IS NOT NULL THEN 0.5 END "
        f"ELSE ({f} - min({f}) OVER ({over})) / CAST(max({f}) OVER ({over}) - min({f}) OVER ({over}) AS DOUBLE) END"
    )


SPLIT_EXPR_SQL = (
    "CASE WHEN CAST('0x' || substr(md5('13156123:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 8000 "
    "THEN 'train' ELSE 'test' END"
)

MINMAX_SCALE_FEATURES_SQL = (
    "SELECT row, id, " + ", ".join(f"{_scaled(f)} AS {f}_s" for f in FEATURES) + " FROM passenger_survey"
)

SCALED_VALUE_ROUNDING_SQL = (
    "SELECT row, id, " + ", ".join(f"round({_scaled(f)}, 15) AS {f}_s" for f in FEATURES) + " FROM passenger_survey"
)

SURVEY_PREPROCESS_SQL = (
    "SELECT row, id, " + ", ".join(f"{_scaled(f)} AS {f}_s" for f in FEATURES)
    + ", satisfaction FROM passenger_survey"
)

MINMAX_SCALE_TRAIN_FIT_SQL = (
    "WITH s AS (SELECT *, " + SPLIT_EXPR_SQL + " AS split FROM passenger_survey), "
    "b AS (SELECT " + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FEATURES)
    + " FROM s WHERE split = 'train') SELECT row, id, split, "
    + ", ".join(
        f"CASE WHEN {f} IS NULL THEN NULL WHEN hi_{f} = lo_{f} THEN 0.5 "
        f"ELSE least(greatest(({f} - lo_{f}) / CAST(hi_{f} - lo_{f} AS DOUBLE), 0.0), 1.0) END AS {f}_s"
        for f in FEATURES
    )
    + " FROM s, b"
)

FEATURE_VECTOR_ASSEMBLE_SQL = (
    "SELECT row, id, [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES) + "] AS features FROM passenger_survey"
)

KEYED_TRAIN_TEST_SPLIT_SQL = f"SELECT row, id, {SPLIT_EXPR_SQL} AS split FROM passenger_survey"

SPLIT_CLASS_BALANCE_SQL = (
    f"SELECT {SPLIT_EXPR_SQL} AS split, lower(regexp_replace(satisfaction, '^\\s+|\\s+$', '', 'g')) AS label, "
    "count(*) AS n FROM passenger_survey GROUP BY ALL"
)

_VALID_SQL = (
    "SELECT *, lower(regexp_replace(satisfaction, '^\\s+|\\s+$', '', 'g')) AS clean_label, "
    + SPLIT_EXPR_SQL + " AS split FROM passenger_survey WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    + " AND lower(regexp_replace(satisfaction, '^\\s+|\\s+$', '', 'g')) IN ('satisfied', 'dissatisfied')"
)

FEATURE_PREP_FIT_APPLY_SQL = (
    f"WITH v AS ({_VALID_SQL}), "
    "lab AS (SELECT clean_label, row_number() OVER (ORDER BY count(*) DESC, clean_label) - 1 AS idx "
    "FROM v WHERE split = 'train' GROUP BY clean_label), "
    "b AS (SELECT " + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FEATURES)
    + " FROM v WHERE split = 'train') "
    "SELECT row, id, split, CAST(lab.idx AS DOUBLE) AS label, ["
    + ", ".join(
        f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 "
        f"ELSE least(greatest(({f} - lo_{f}) / CAST(hi_{f} - lo_{f} AS DOUBLE), 0.0), 1.0) END"
        for f in FEATURES
    )
    + "] AS features FROM v JOIN lab USING (clean_label), b"
)
