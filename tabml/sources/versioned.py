"""Append-only folders of versioned outputs.

A job that must "replace" its output writes every run (or micro-batch) into a
new subfolder and never deletes anything.  Readers pick the newest version
whose write committed -- Spark writes ``_SUCCESS`` only when the write job
commits -- so a half-written attempt is never read, and a replayed attempt
simply supersedes the earlier one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_version(folder: str, prefix: str, number: int | None = None) -> str:
    """Path of a fresh version below ``folder``.

    Names sort in write order: ``<prefix><number>-<uuid>`` with a zero-padded
    number (default: the current time in milliseconds).
    """
    n = int(time.time() * 1000) if number is None else number
    return f"{folder.rstrip('/')}/{prefix}{n:015d}-{uuid.uuid4().hex[:12]}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job has written all of ``folder``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Committed version folders below ``folder``, oldest first (one listing call)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return [f"{folder.rstrip('/')}/{n}" for n in sorted(names)]


def version_number(path: str, prefix: str) -> int:
    return int(path.rsplit("/", 1)[-1][len(prefix):].split("-", 1)[0])


def latest_version(spark: SparkSession, folder: str, prefix: str) -> str | None:
    versions = committed_versions(spark, folder, prefix)
    return versions[-1] if versions else None


def latest_per_number(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """One committed version for each distinct number (e.g. micro-batch id).

    Attempts that share a number replayed the same input, so any committed
    one is complete; the last by name is taken.
    """
    chosen: dict[int, str] = {}
    for path in committed_versions(spark, folder, prefix):
        chosen[version_number(path, prefix)] = path
    return [chosen[k] for k in sorted(chosen)]
