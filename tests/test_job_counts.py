"""The number of Spark jobs a step runs does not grow with the number of columns."""

import uuid

from tabml.operators import profiling
from tabml.plans.survey_features import prepare_survey, survey
from tabml.plans.survey_schema import FEATURES


def jobs_run(spark, action) -> int:
    tracker = spark.sparkContext.statusTracker()
    group = f"count-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counting jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_profile_jobs_do_not_grow_with_columns(spark, small_dir):
    df = survey(spark, small_dir)
    few = jobs_run(spark, lambda: profiling.column_profile(df, FEATURES[:3]).collect())
    many = jobs_run(spark, lambda: profiling.column_profile(df).collect())
    # Adaptive execution may run a broadcast as a job of its own, so allow one.
    assert many <= few + 1


def test_preparation_jobs_do_not_grow_with_features(spark, small_dir):
    df = survey(spark, small_dir)
    few = jobs_run(spark, lambda: prepare_survey(df, features=FEATURES[:2]).frame.count())
    many = jobs_run(spark, lambda: prepare_survey(df).frame.count())
    assert many <= few + 1
