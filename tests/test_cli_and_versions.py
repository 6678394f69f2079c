"""The command-line runner's catalogue and the versioned-folder helpers."""

import os
import tempfile

from tabml.__main__ import main
from tabml.plans.catalog import jobs
from tabml.sources import versioned


def test_catalogue_names_jobs():
    catalog = jobs()
    assert {"latest_submissions", "feature_drift_by_month", "threshold_sweep"} <= catalog.keys()
    assert all(callable(f) for f in catalog.values())


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "classifier_comparison" in out and "roc_auc_exact" in out


def test_cli_runs_and_writes_a_job(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    assert main(["run", "accuracy_by_model", small_dir, "--write", target]) == 0
    assert spark.read.parquet(target).count() == 4


def test_only_committed_versions_are_read(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    first = versioned.new_version(folder, "v", 1)
    spark.createDataFrame([(1,)], "x int").write.parquet(first)
    # A half-written attempt: a folder without the commit marker.
    os.makedirs(versioned.new_version(folder, "v", 2))
    assert versioned.committed_versions(spark, folder, "v") == [first]
    second = versioned.new_version(folder, "v", 1)
    spark.createDataFrame([(2,)], "x int").write.parquet(second)
    assert versioned.latest_per_number(spark, folder, "v") == [max(first, second)]
    assert versioned.latest_version(spark, folder, "v") in (first, second)
