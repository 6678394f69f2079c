"""Incremental ingest of raw CSV export lines as export files arrive.

Each micro-batch parses the lines it received and writes the outcomes to a
new folder named after its batch id.  Headers are kept there too, for lines of
the same export that arrive later; lines that arrive before their header wait
in the folder until a batch brings it.  Readers take the newest committed
folder of each batch id, so a batch replayed after a failure supersedes the
interrupted attempt instead of adding rows twice, nothing is ever deleted,
and the file source's checkpoint makes sure no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.plans.survey_ingest import QUARANTINE_COLUMNS, TYPED_COLUMNS, outcomes
from tabml.plans.survey_schema import CSV_LINES
from tabml.sources.versioned import latest_per_number, new_version, version_number
from tabml.sources.tables import table_path
from tabml.streaming.runner import file_stream, run_available, table_files


BATCH_PREFIX = "batch="
LINE_COLUMNS = ["file_name", "line_no", "line"]


def ingest_batch(output: str):
    """Batch handler that parses new lines and those that waited for a header that is now known."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [p for p in latest_per_number(spark, output, BATCH_PREFIX) if version_number(p, BATCH_PREFIX) < batch_id]
        lines = batch.select(*LINE_COLUMNS)
        new_headers = lines.where("line_no = 1")
        if earlier:
            # Every batch passes on all lines that still wait, so the last one has them.
            waited = spark.read.parquet(earlier[-1]).where("outcome = 'waiting'")
            headers = spark.read.option("basePath", output).parquet(*earlier).where("outcome = 'header'")
            lines = lines.union(waited.select(*LINE_COLUMNS)).union(headers.select(*LINE_COLUMNS))
        waiting = lines.where("line_no != 1").join(lines.where("line_no = 1").select("file_name"), "file_name", "left_anti")
        kept = new_headers.withColumn("outcome", F.lit("header")).union(waiting.withColumn("outcome", F.lit("waiting")))
        rows = outcomes(lines).unionByName(kept, allowMissingColumns=True)
        rows.write.partitionBy("outcome").parquet(new_version(output, BATCH_PREFIX, batch_id))

    return write


def _ingested(spark: SparkSession, output: str) -> DataFrame:
    """All outcomes, taking the newest committed attempt of every micro-batch."""
    paths = latest_per_number(spark, output, BATCH_PREFIX)
    if not paths:
        raise FileNotFoundError(f"nothing has been ingested below {output}")
    return spark.read.option("basePath", output).parquet(*paths).drop("batch")


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    pattern: str | None,
    schema,
    checkpoint: str,
    output: str,
) -> None:
    """Parse every line file not yet seen in ``source_dir`` and append its outcomes."""
    stream = file_stream(spark, source_dir, pattern, schema)
    run_available(stream, checkpoint, ingest_batch(output))


def ingested_survey(spark: SparkSession, output: str) -> DataFrame:
    """All typed rows ingested so far."""
    return _ingested(spark, output).where(F.col("outcome") == "survey").select(*TYPED_COLUMNS)


def ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """All quarantined lines so far."""
    return _ingested(spark, output).where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def survey_csv_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table_files(spark, data_dir, CSV_LINES)
    base = files.state_folder(spark, "survey_csv_incremental_ingest")
    schema = spark.read.parquet(table_path(data_dir, CSV_LINES)).schema
    ingest_available(spark, files.folder, files.pattern, schema, f"{base}/checkpoint", f"{base}/tables")
    return ingested_survey(spark, f"{base}/tables")
