"""Profiling and cleaning jobs over ``passenger_survey``.

These mirror the data-quality steps run before training: drop identifiers
and descriptive columns, count rows, duplicates, nulls and classes, measure
spread and filter outliers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import c, quote
from tabml.operators import cleaning, profiling
from tabml.plans.survey_schema import FEATURES, FIELDS, LABEL, NON_FEATURE_NUMERIC, PROFILE_DROP, SURVEY
from tabml.session import fresh_folder, run_concurrently
from tabml.sources.sql import sql_query
from tabml.sources.tables import read_table

PROFILE_COLUMNS = FEATURES + [LABEL]

log = logging.getLogger(__name__)


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def survey_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the survey, exact repeats and resubmissions included."""
    return profiling.row_count(survey(spark, data_dir))


def survey_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey without identifiers, descriptive columns and arrival delay."""
    return cleaning.drop_columns(survey(spark, data_dir), PROFILE_DROP)


def numeric_feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column outside the identifiers and arrival delay."""
    return cleaning.select_features(survey(spark, data_dir), NON_FEATURE_NUMERIC)


def label_last_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features followed by the label, which is found and moved by name."""
    df = survey(spark, data_dir)
    features = cleaning.select_features(df, NON_FEATURE_NUMERIC).columns
    return cleaning.move_column_last(df.select(c(LABEL), *[c(f) for f in features]), LABEL)


def survey_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_rows(survey(spark, data_dir), PROFILE_COLUMNS)


def survey_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(survey(spark, data_dir), PROFILE_COLUMNS)


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_row_groups(survey(spark, data_dir), PROFILE_COLUMNS)


def survey_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(survey(spark, data_dir))


def satisfaction_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(survey(spark, data_dir), LABEL)


def satisfaction_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_index(survey(spark, data_dir), LABEL, out="label")


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_stddev(survey(spark, data_dir), FEATURES)


def feature_sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sigma_bounds(survey(spark, data_dir), FEATURES, 3.0, "mean")


def feature_sigma_bounds_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sigma_bounds(survey(spark, data_dir), FEATURES, 3.0, "stddev").select(
        "column_name", "stddev", "lower", "upper"
    )


def feature_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_min_max(survey(spark, data_dir), FEATURES)


def feature_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.outlier_counts(survey(spark, data_dir), FEATURES, 3.0, "mean")


def column_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(survey(spark, data_dir))


def survey_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows in export order."""
    return profiling.preview(survey(spark, data_dir), 20, order_by=["row"])


def sigma_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every feature within mean ± 3 standard deviations."""
    return cleaning.sigma_outlier_filter(survey(spark, data_dir), FEATURES, 3.0, "mean")


def sigma_outlier_filter_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every feature within the sigma-centred bounds [-2σ, 4σ]."""
    return cleaning.sigma_outlier_filter(survey(spark, data_dir), FEATURES, 3.0, "stddev")


def valid_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose every feature is non-null and inside the catalogue's valid range."""
    bounds = cleaning.catalogue_bounds(read_table(spark, data_dir, FIELDS))
    return cleaning.range_filter(survey(spark, data_dir), bounds, require_all=True)


def outlier_sql_query(view: DataFrame, cols: list[str], k: float = 3.0, center: str = "stddev") -> DataFrame:
    """The range query over a view, as SQL text with bound parameters.

    Each column gets ``col >= :lo_i AND col <= :hi_i``; a column whose
    standard deviation is null gets no condition.
    """
    bounds = cleaning.sigma_outlier_bounds(view, cols, k, center)
    terms, args = [], {}
    for i, name in enumerate(cols):
        lo, hi = bounds[name]
        if lo is None or hi is None:
            continue
        terms.append(f"({quote(name)} >= :lo{i} AND {quote(name)} <= :hi{i})")
        args[f"lo{i}"], args[f"hi{i}"] = float(lo), float(hi)
    where = " AND ".join(terms) if terms else "TRUE"
    return sql_query(view, f"SELECT * FROM {{t}} WHERE {where}", args=args)


def outlier_sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    view = survey(spark, data_dir).select(*[c(x) for x in PROFILE_COLUMNS])
    return outlier_sql_query(view, FEATURES, 3.0, "stddev")


def repeated_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents seen under two or more export rows, and whether their labels disagree."""
    return profiling.repeated_keys(survey(spark, data_dir), "id", "row", "submitted_at", LABEL)


def write_deduplicated(df: DataFrame, path: str) -> DataFrame:
    """Write one copy of each distinct row to the new folder ``path`` and read it back."""
    cleaning.dedupe(df).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def survey_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows removed, written as a table below the checkpoint folder."""
    return write_deduplicated(survey(spark, data_dir), fresh_folder(spark, "survey_dedupe"))


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per respondent: the answer submitted last (the higher export row on a tie).

    A resubmission supersedes the earlier answer, so keeping only the latest
    stops one respondent from entering training twice with changed answers.
    """
    return cleaning.latest_per_key(survey(spark, data_dir), "id", ["submitted_at", "row"])


@dataclass
class SurveyProfile:
    """Everything the profiling step reports about a survey table."""

    summary: DataFrame
    class_balance: DataFrame
    inside_bounds: DataFrame


def profile_survey(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL, k: float = 3.0) -> SurveyProfile:
    """Profile the features and the label.

    ``summary`` has one row per column: ``n_rows``, ``n_duplicates`` (rows
    minus distinct feature-and-label rows), ``n_null``, ``stddev`` and the
    bounds ``mean ± k·stddev``.  ``class_balance`` counts rows per stored label,
    null included, and ``inside_bounds`` holds the rows inside every bound.
    """
    cols = features + [label]
    dup_rows, bounds = run_concurrently(
        lambda: profiling.duplicate_count(df, cols).collect(),
        lambda: cleaning.sigma_outlier_bounds(df, features, k, "mean"),
    )
    dup = dup_rows[0]
    stats = profiling.column_stats(df, cols, numeric=features)
    s, m = F.col("stddev"), F.col("mean")
    summary = stats.select(
        "column_name",
        F.lit(dup["n_rows"]).cast("bigint").alias("n_rows"),
        F.lit(dup["n_duplicates"]).cast("bigint").alias("n_duplicates"),
        "n_null",
        "stddev",
        F.when(s.isNotNull(), m - F.lit(k) * s).alias("lower"),
        F.when(s.isNotNull(), m + F.lit(k) * s).alias("upper"),
    )
    balance = profiling.class_balance(df, label)
    inside = cleaning.range_filter(df.select(*[c(x) for x in cols]), bounds, require_all=False)
    return SurveyProfile(summary, balance, inside)


def run_profile(df: DataFrame, preview_rows: int = 20, features: list[str] = FEATURES, label: str = LABEL) -> dict:
    """Profile ``df`` and run every step: the summary, the row count per stored
    label (null included) and a preview of the rows inside every bound.

    The three results are small and are computed as concurrent jobs, logged,
    and returned as lists of rows.
    """
    prof = profile_survey(df, features, label)
    summary, balance, preview = run_concurrently(
        prof.summary.collect, prof.class_balance.collect, prof.inside_bounds.limit(preview_rows).collect
    )
    log.info("survey profile: %s", summary)
    log.info("rows per stored label: %s", balance)
    log.info("rows inside every bound (first %d): %s", preview_rows, preview)
    return {"summary": summary, "class_balance": balance, "inside_bounds_preview": preview, "profile": prof}


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-column profile; the label counts and the inside-bounds preview run and are logged."""
    df = survey(spark, data_dir)
    result = run_profile(df)
    return spark.createDataFrame(result["summary"], result["profile"].summary.schema)


# Reference SQL (DuckDB dialect) for the profiling jobs.
_F = ", ".join(FEATURES)
_FL = _F + ", satisfaction"

SURVEY_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM passenger_survey"

SURVEY_DROP_COLUMNS_SQL = (
    "SELECT flight_no, flight_date, submitted_at, " + _F + ", satisfaction, comment FROM passenger_survey"
)

NUMERIC_FEATURE_SELECT_SQL = f"SELECT {_F} FROM passenger_survey"

LABEL_LAST_LAYOUT_SQL = f"SELECT {_FL} FROM passenger_survey"

SURVEY_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_FL} FROM passenger_survey"

SURVEY_DUPLICATE_COUNT_SQL = f"""
SELECT CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_duplicates
FROM (SELECT {_FL}, count(*) AS n FROM passenger_survey GROUP BY ALL)
"""

DUPLICATE_ROW_GROUPS_SQL = f"""
SELECT {_FL}, count(*) AS n FROM passenger_survey GROUP BY ALL HAVING count(*) >= 2
"""

SATISFACTION_CLASS_BALANCE_SQL = """
SELECT satisfaction, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM passenger_survey GROUP BY satisfaction
"""

SATISFACTION_LABEL_INDEX_SQL = """
SELECT satisfaction, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, satisfaction) - 1 AS DOUBLE) AS label
FROM passenger_survey WHERE satisfaction IS NOT NULL GROUP BY satisfaction
"""


def _per_feature(select_expr: str) -> str:
    return "\nUNION ALL\n".join(
        select_expr.format(name=f) for f in FEATURES
    )


FEATURE_STDDEV_SQL = _per_feature(
    "SELECT '{name}' AS column_name, stddev_samp({name}) AS stddev FROM passenger_survey"
)

FEATURE_SIGMA_BOUNDS_SQL = _per_feature(
    "SELECT '{name}' AS column_name, avg({name}) AS mean, stddev_samp({name}) AS stddev, "
    "avg({name}) - 3 * stddev_samp({name}) AS lower, avg({name}) + 3 * stddev_samp({name}) AS upper "
    "FROM passenger_survey"
)

FEATURE_SIGMA_BOUNDS_LEGACY_SQL = _per_feature(
    "SELECT '{name}' AS column_name, stddev_samp({name}) AS stddev, "
    "stddev_samp({name}) - 3 * stddev_samp({name}) AS lower, stddev_samp({name}) + 3 * stddev_samp({name}) AS upper "
    "FROM passenger_survey"
)

FEATURE_MIN_MAX_SQL = _per_feature(
    "SELECT '{name}' AS column_name, CAST(min({name}) AS DOUBLE) AS min, CAST(max({name}) AS DOUBLE) AS max "
    "FROM passenger_survey"
)

FEATURE_OUTLIER_COUNTS_SQL = _per_feature(
    "SELECT '{name}' AS column_name, b.lower, b.upper, "
    "CASE WHEN b.lower IS NULL THEN NULL ELSE count(*) FILTER (WHERE {name} < b.lower) END AS n_below, "
    "CASE WHEN b.upper IS NULL THEN NULL ELSE count(*) FILTER (WHERE {name} > b.upper) END AS n_above, "
    "count(*) FILTER (WHERE {name} IS NULL) AS n_null "
    "FROM passenger_survey, (SELECT avg({name}) - 3 * stddev_samp({name}) AS lower, "
    "avg({name}) + 3 * stddev_samp({name}) AS upper FROM passenger_survey) b GROUP BY b.lower, b.upper"
)


def _bounds_filter_sql(center: str, columns: str) -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES
    )
    mid = "m_{f}" if center == "mean" else "s_{f}"
    conds = " AND ".join(
        f"(s_{f} IS NULL OR {f} BETWEEN {mid.format(f=f)} - 3 * s_{f} AND {mid.format(f=f)} + 3 * s_{f})"
        for f in FEATURES
    )
    return f"SELECT {columns} FROM passenger_survey, (SELECT {stats} FROM passenger_survey) b WHERE {conds}"


_ALL = (
    "row, id, flight_no, flight_date, submitted_at, gender, customer_type, age, type_of_travel, travel_class, "
    "flight_distance, inflight_wifi_service, departure_arrival_time_convenient, ease_of_online_booking, "
    "gate_location, food_and_drink, online_boarding, seat_comfort, inflight_entertainment, on_board_service, "
    "leg_room_service, baggage_handling, checkin_service, inflight_service, cleanliness, "
    "departure_delay_minutes, arrival_delay_minutes, satisfaction, comment"
)

SIGMA_OUTLIER_FILTER_SQL = _bounds_filter_sql("mean", _ALL)
SIGMA_OUTLIER_FILTER_LEGACY_SQL = _bounds_filter_sql("stddev", _ALL)
OUTLIER_SQL_VIEW_QUERY_SQL = _bounds_filter_sql("stddev", _FL)

VALID_RANGE_FILTER_SQL = f"""
SELECT {_ALL} FROM passenger_survey
WHERE {" AND ".join(
    f"{f} IS NOT NULL AND {f} >= coalesce((SELECT min_valid FROM survey_fields WHERE field_name = '{f}'), {f})"
    f" AND {f} <= coalesce((SELECT max_valid FROM survey_fields WHERE field_name = '{f}'), {f})"
    for f in FEATURES
)}
"""

SURVEY_DEDUPE_SQL = f"SELECT DISTINCT {_ALL} FROM passenger_survey"

SURVEY_PREVIEW_SQL = f"SELECT {_ALL} FROM passenger_survey ORDER BY row LIMIT 20"

LATEST_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, row DESC NULLS LAST) AS rn
  FROM passenger_survey)
WHERE rn = 1
"""

REPEATED_RESPONDENTS_SQL = r"""
SELECT id, count(DISTINCT row) AS n_rows, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at,
       count(DISTINCT lower(regexp_replace(satisfaction, '^\s+|\s+$', '', 'g'))) >= 2 AS labels_differ
FROM passenger_survey GROUP BY id HAVING count(DISTINCT row) >= 2
"""

SURVEY_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) AS n_rows,
       (SELECT count(*) FROM passenger_survey) - (SELECT count(*) FROM (SELECT DISTINCT {_FL} FROM passenger_survey))
         AS n_duplicates,
       count(*) FILTER (WHERE {n} IS NULL) AS n_null,
       {'stddev_samp(' + n + ')' if n != 'satisfaction' else 'CAST(NULL AS DOUBLE)'} AS stddev,
       {'avg(' + n + ') - 3 * stddev_samp(' + n + ')' if n != 'satisfaction' else 'CAST(NULL AS DOUBLE)'} AS lower,
       {'avg(' + n + ') + 3 * stddev_samp(' + n + ')' if n != 'satisfaction' else 'CAST(NULL AS DOUBLE)'} AS upper
FROM passenger_survey"""
    for n in FEATURES + ["satisfaction"]
)

_NUMERIC = set(FEATURES) | {"row", "id", "arrival_delay_minutes"}

SURVEY_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS n_null FROM passenger_survey"
    for n in _ALL.split(", ")
)

COLUMN_PROFILE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {n} IS NULL) AS n_null,
       count(DISTINCT {n}) AS n_distinct,
       {f'CAST(min({n}) AS DOUBLE)' if n in _NUMERIC else 'CAST(NULL AS DOUBLE)'} AS min,
       {f'CAST(max({n}) AS DOUBLE)' if n in _NUMERIC else 'CAST(NULL AS DOUBLE)'} AS max,
       {f'avg({n})' if n in _NUMERIC else 'CAST(NULL AS DOUBLE)'} AS mean,
       {f'stddev_samp({n})' if n in _NUMERIC else 'CAST(NULL AS DOUBLE)'} AS stddev
FROM passenger_survey"""
    for n in _ALL.split(", ")
)
