"""The stored clean survey table, kept up to date as answers and exports are delivered."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.cleaning import latest_per_key
from tabml.plans.survey_cleaning import clean_categories, clean_survey, survey_clean_columns_sql, valid_or_null
from tabml.plans.survey_features import survey
from tabml.plans.survey_ingest import SURVEY_CSV_INGEST_SQL, ingest, quarantine, typed_survey
from tabml.plans.survey_schema import FIELDS
from tabml.session import fresh_folder
from tabml.sources.tables import read_table
from tabml.sources.versioned import latest_version, new_version, version_number

log = logging.getLogger(__name__)

VERSION = "table-"


def stored_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of the table kept in ``folder``; None before the first delivery."""
    path = latest_version(spark, folder, VERSION)
    return spark.read.parquet(path) if path else None


def merge_delivery(delivery: DataFrame, folder: str, key: str = "id") -> None:
    """Update the table in ``folder`` with a delivery of one row per ``key``.

    A delivered row replaces the stored one as a whole; other rows stay.  The
    result is a new version beside the earlier ones, so a run that is lost halfway
    leaves the table as it was, and delivering the same rows again changes nothing.

    The delivery is worked out once, as it is written into the new version.  Its
    keys are then read from there to find the stored rows that stay; the version
    is complete only when they have been added.
    """
    spark = delivery.sparkSession
    last = latest_version(spark, folder, VERSION)
    if not last:
        delivery.write.parquet(new_version(folder, VERSION, 0))
        return
    stored = spark.read.parquet(last)
    version = new_version(folder, VERSION, version_number(last, VERSION) + 1)
    delivered = stored.limit(0).unionByName(delivery)  # in the columns and types that both have in common
    delivered.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version)
    keys = spark.read.schema(delivered.schema).parquet(version).select(key)
    stored.join(keys, key, "left_anti").select(*stored.columns).unionByName(delivered.limit(0)).write.mode("append").parquet(version)


def clean_exports(exports: DataFrame, fields: DataFrame, columns: list[str]) -> DataFrame:
    """One clean row per respondent of typed export lines, laid out as ``columns``.

    The last line of the last file counts.  Exports know neither ``row`` nor
    ``submitted_at``; lines without an id are left out.
    """
    latest = latest_per_key(exports.where("id is not null"), "id", ["file_name", "line_no"])
    dated = latest.withColumns({"row": F.lit(None).cast("bigint"), "submitted_at": F.lit(None).cast("timestamp")})
    return valid_or_null(clean_categories(dated), fields).select(*columns)


def survey_exports_merge(spark: SparkSession, data_dir: str, cut_off: str = "2025-10-01T00:00:00Z") -> DataFrame:
    """The clean survey table after three deliveries: answers before ``cut_off``, later ones, and the CSV exports."""
    folder = fresh_folder(spark, "survey-table")
    answers, fields = survey(spark, data_dir), read_table(spark, data_dir, FIELDS)
    early = F.col("submitted_at") < F.lit(cut_off).cast("timestamp")
    for part in (answers.where(early), answers.where(~early)):
        merge_delivery(clean_survey(part, fields), folder)
    lines = ingest(spark, data_dir)
    log.info("lines set apart, by reason: %s", quarantine(spark, lines).groupBy("reason").count().collect())
    merge_delivery(clean_exports(typed_survey(spark, lines), fields, answers.columns), folder)
    return stored_table(spark, folder)


# Reference SQL (DuckDB dialect): the exports' last line per respondent, then the survey's last answer of all others.
SURVEY_EXPORTS_MERGE_SQL = (
    f"WITH e AS (SELECT NULL::BIGINT AS row, NULL::TIMESTAMP AS submitted_at, * FROM ({SURVEY_CSV_INGEST_SQL}) WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1), "
    "s AS (SELECT * FROM passenger_survey WHERE id NOT IN (SELECT id FROM e) QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, row DESC) = 1) "
    f"SELECT {survey_clean_columns_sql()} FROM e UNION ALL SELECT {survey_clean_columns_sql()} FROM s"
)
