"""Judging delivered CSV export files before they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.plans.survey_schema import EXPORT_SCHEMA
from tabml.session import fresh_folder
from tabml.sources.survey_csv import clean_line, parse_lines


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of delivered CSV files as ``file_name, line_no, line``.

    Each delivery stands in a folder ``file_name=<its name>``.  Large files are
    read in blocks by many tasks, so only the header is sure to be line 1; other
    numbers rise within a block.  The numbered lines are written once, as
    numbers could differ if the files were read again.
    """
    text = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
    path = fresh_folder(spark, "export-lines")
    text.select("file_name", F.col("value").alias("line"), (F.col("_metadata.file_block_start") == 0).alias("opening"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    lines = spark.read.parquet(path)
    headers = lines.where("opening").groupBy("file_name").agg(F.min("at").alias("header"))
    return lines.join(headers, "file_name").select("file_name", F.when(F.col("at") == F.col("header"), 1).otherwise(F.col("at") + 2).alias("line_no"), "line")


def audit_exports(lines: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row of counts per export file, and the malformed records: ``file_name, reason, line``.

    Each file is parsed by its own header; under an empty one no record is
    valid.  A respondent is known when ``answers`` or another file's valid lines hold the id, too.
    """
    spark = lines.sparkSession
    files = lines.where("line_no = 1").select("file_name", (clean_line(F.col("line")) == "").alias("no_header"))
    parsed = parse_lines(lines, EXPORT_SCHEMA).join(files, "file_name")
    reason = F.when(F.col("no_header"), "field_count").otherwise(F.col("reason"))
    path = fresh_folder(spark, "export-audit")
    parsed.select("file_name", "id", reason.alias("reason"), "line", F.sha2(clean_line(F.col("line")), 256).alias("digest")).write.parquet(path)
    records = spark.read.parquet(path)
    valid = records.where("reason is null")

    totals = records.groupBy("file_name").agg(
        F.count("*").alias("n_data_lines"),
        F.count_if(F.col("reason") == "field_count").alias("n_field_count"),
        F.count_if(F.col("reason") == "bad_value").alias("n_bad_value"),
    )
    repeated = valid.groupBy("file_name", "digest").agg((F.count("*") - 1).alias("more")).groupBy("file_name").agg(F.sum("more").alias("n_repeated"))
    respondents = valid.where("id is not null").select("file_name", "id").distinct()
    elsewhere = respondents.groupBy("id").agg((F.count("*") > 1).alias("shared"))
    stored = answers.select("id").distinct().withColumn("stored", F.lit(True))
    known = F.col("shared") | F.coalesce("stored", F.lit(False))
    people = respondents.join(elsewhere, "id").join(stored, "id", "left").groupBy("file_name").agg(F.count("*").alias("n_respondents"), F.count_if(known).alias("n_known"))
    counts = files.select("file_name")
    for part in (totals, repeated, people):
        counts = counts.join(part, "file_name", "left")
    return counts.fillna(0), records.where("reason is not null").select("file_name", "reason", "line")
