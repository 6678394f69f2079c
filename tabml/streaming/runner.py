"""Running file-stream jobs to completion with restartable progress."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabml.session import stable_folder
from tabml.sources.tables import table_path
from tabml.sources.versioned import latest_version, new_version


@dataclass(frozen=True)
class TableFiles:
    """The files that make up a table, as a stream can watch them.

    ``pattern`` selects file names in ``folder`` (None: all), and ``version``
    changes when a table that is one file is replaced.
    """

    folder: str
    pattern: str | None = None
    version: str = ""

    def state_folder(self, spark: SparkSession, job: str) -> str:
        """Where ``job`` keeps its progress over these files."""
        return stable_folder(spark, job, self.folder, self.pattern or "", self.version)


def table_files(spark: SparkSession, data_dir: str, name: str) -> TableFiles:
    """The same files that a batch read of the table takes: its folder's, or the one file that it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = files.makeQualified(path)
    status = files.getFileStatus(path)
    if status.isDirectory():
        return TableFiles(path.toString())
    return TableFiles(path.getParent().toString(), path.getName(), f"{status.getLen()}-{status.getModificationTime()}")


def file_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str | None,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of rows from the Parquet files in ``source_dir``, or those whose names match ``pattern``.

    Files already processed are recorded in the checkpoint and never re-read.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop.

    ``on_batch`` must be idempotent per batch id: after a failure the last
    uncommitted batch is replayed with the same id.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


RESULT_PREFIX = "batch-"


def versioned_result(folder: str) -> Callable[[DataFrame, int], None]:
    """Batch handler that writes each batch as a new version below ``folder``.

    Used with complete output mode, where every batch is the whole result;
    :func:`read_result` returns the newest committed version.  Nothing is
    deleted, and a replayed batch writes a version that supersedes the
    interrupted one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_version(folder, RESULT_PREFIX, batch_id))

    return write


def read_result(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The newest committed result below ``folder`` (empty with ``schema`` if none yet)."""
    path = latest_version(spark, folder, RESULT_PREFIX)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no result has been written below {folder}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
