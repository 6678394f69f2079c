"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Column pruning and filters from later steps reach this scan through
    Catalyst, so callers select only what they need.
    """
    return spark.read.parquet(table_path(data_dir, name))
