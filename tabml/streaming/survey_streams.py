"""Running profiles and confusion matrices kept current as files arrive.

Each job is a streaming aggregation in complete output mode: the state store
holds one small row per group (label value, model cell, or the single row of
null counts), and every micro-batch writes the current totals as a new
version of the result table, which readers take from its newest version.  Restarting with the same checkpoint resumes from the last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import c, ratio
from tabml.operators import metrics as M
from tabml.operators.profiling import unpivot_wide
from tabml.plans.survey_schema import LABEL, SCORED, SURVEY
from tabml.sources.tables import table_path
from tabml.streaming.runner import file_stream, read_result, run_available, table_files, versioned_result


# Files read per micro-batch, so a large backlog is worked off in bounded steps.
MAX_FILES_PER_BATCH = 1000


def running_class_balance(spark: SparkSession, source_dir: str, schema, checkpoint: str, result: str, pattern: str | None = None) -> DataFrame:
    """Keep ``(label, n)`` per stored label value current; return it with each value's share."""
    stream = file_stream(spark, source_dir, pattern, schema, MAX_FILES_PER_BATCH)
    counts = stream.groupBy(c(LABEL)).agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, checkpoint, versioned_result(result), output_mode="complete")
    table = read_result(spark, result)
    return table.withColumn("share", ratio(F.col("n"), F.sum("n").over(Window.partitionBy())))


def running_null_counts(spark: SparkSession, source_dir: str, schema, checkpoint: str, result: str, pattern: str | None = None) -> DataFrame:
    """Keep per-column null counts current; return ``(column_name, n_null)``."""
    names = schema.fieldNames()
    stream = file_stream(spark, source_dir, pattern, schema, MAX_FILES_PER_BATCH)
    wide = stream.agg(*[F.count_if(c(n).isNull()).alias(f"n_null__{n}") for n in names])
    run_available(wide, checkpoint, versioned_result(result), output_mode="complete")
    return unpivot_wide(read_result(spark, result), names, ["n_null"])


def running_confusion_matrix(spark: SparkSession, source_dir: str, schema, checkpoint: str, result: str, pattern: str | None = None) -> DataFrame:
    """Keep scored-row counts per (model, label, prediction) current; return the full grid."""
    stream = file_stream(spark, source_dir, pattern, schema, MAX_FILES_PER_BATCH)
    cells = stream.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    run_available(cells, checkpoint, versioned_result(result), output_mode="complete")
    return M.confusion_from_cells(read_result(spark, result))


def _over_table(spark: SparkSession, data_dir: str, table: str, job: str, running) -> DataFrame:
    """Bring ``running`` up to date with a stored table."""
    files = table_files(spark, data_dir, table)
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    base = files.state_folder(spark, job)
    return running(spark, files.folder, schema, f"{base}/checkpoint", f"{base}/result", files.pattern)


def streaming_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _over_table(spark, data_dir, SURVEY, "streaming_class_balance", running_class_balance)


def streaming_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _over_table(spark, data_dir, SURVEY, "streaming_null_counts", running_null_counts)


def streaming_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _over_table(spark, data_dir, SCORED, "streaming_confusion_matrix", running_confusion_matrix)
