"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabml.session import fresh_folder


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the checkpoint folder and read it back.

    Later steps then depend on the files and not on executors that may be
    lost, and Spark knows the table's size when it chooses how to join it.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
