"""Writing the per-model metrics report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.plans.scored_metrics import build_metrics_report, scored_rows
from tabml.session import stable_folder
from tabml.sources.versioned import latest_version, new_version


RUN_PREFIX = "run-"


def report_sink(report: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``report`` as the new current content of ``folder``; return the run's path.

    Each call writes a new run below ``folder`` and deletes nothing; readers
    (:func:`read_report`) see only the newest committed run, so writing again
    replaces the report and never appends to it.  ``parquet``, ``json`` and
    ``csv`` keep one record per model with every matrix cell in its own named
    column; ``text`` writes one readable line per model.
    """
    path = new_version(folder, RUN_PREFIX)
    _write(report, path, fmt)
    return path


def _write(report: DataFrame, path: str, fmt: str) -> None:
    if fmt == "text":
        line = F.concat_ws(
            " ",
            *[F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("null"))) for name in report.columns],
        )
        report.select(line.alias("value")).coalesce(1).write.text(path)
        return
    writer = report.coalesce(1).write
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)


def read_report(spark: SparkSession, folder: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The newest committed report written below ``folder``."""
    path = latest_version(spark, folder, RUN_PREFIX)
    if path is None:
        raise FileNotFoundError(f"no report has been written below {folder}")
    if fmt == "text":
        return spark.read.text(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def classifier_report_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics report of the scored rows to its folder and read it back.

    The folder is the same on every run over the same input, and each run
    replaces its content.
    """
    report = build_metrics_report(scored_rows(spark, data_dir))
    folder = stable_folder(spark, "classifier_report", os.path.abspath(data_dir)) + "/report"
    report_sink(report, folder)
    return read_report(spark, folder, schema=report.schema)
