"""Small worked cases for profiling, cleaning and feature operators."""

import re

import pytest
from pyspark.sql import functions as F

from tabml.functions import columns
from tabml.operators import cleaning, features as FE, profiling


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    r = profiling.duplicate_count(df).collect()[0]
    assert (r["n_rows"], r["n_distinct"], r["n_duplicates"]) == (3, 2, 1)
    groups = profiling.duplicate_row_groups(df, ["k", "v"]).collect()
    assert [(g["k"], g["v"], g["n"]) for g in groups] == [(1, None, 2)]


def test_null_counts_ignore_nan_and_blank(spark):
    df = spark.createDataFrame([(float("nan"), " "), (None, None), (1.0, "")], "x double, s string")
    got = {r["column_name"]: r["n_null"] for r in profiling.null_counts(df).collect()}
    assert got == {"x": 1, "s": 1}


def test_outlier_centre_choice(spark):
    df = spark.createDataFrame([(99,), (100,), (101,)], "x int")
    assert cleaning.sigma_outlier_filter(df, ["x"], 3.0, "mean").count() == 3
    assert cleaning.sigma_outlier_filter(df, ["x"], 3.0, "stddev").count() == 0
    b = profiling.sigma_bounds(df, ["x"], 3.0, "stddev").collect()[0]
    assert (b["lower"], b["upper"]) == (pytest.approx(-2.0), pytest.approx(4.0))


def test_null_stddev_imposes_no_bound_but_null_value_fails(spark):
    df = spark.createDataFrame([(1, 5), (None, 6), (3, 7)], "x int, y int")
    one_value = df.withColumn("y", F.when(F.col("x") == 1, F.col("y")))
    kept = cleaning.sigma_outlier_filter(one_value, ["x", "y"], 3.0, "mean").collect()
    assert sorted(r["x"] for r in kept) == [1, 3]


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(3,), (3,), (None,)], "x int")
    got = [r["x_s"] for r in FE.minmax_scale(df, ["x"]).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [0.5, 0.5, None]


def test_unseen_range_with_and_without_clipping(spark):
    fit = spark.createDataFrame([(2,), (4,)], "x int")
    apply = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    plain = sorted((r["x_s"] for r in FE.minmax_scale(apply, ["x"], fit_df=fit).collect()), key=lambda v: (v is None, v))
    clipped = sorted(
        (r["x_s"] for r in FE.minmax_scale(apply, ["x"], fit_df=fit, clip=True).collect()), key=lambda v: (v is None, v)
    )
    assert plain == [-0.5, 1.5, None]
    assert clipped == [0.0, 1.0, None]


def test_scaling_matches_mllib_minmax(spark, medium_dir):
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    df = spark.read.parquet(f"{medium_dir}/passenger_survey.parquet").select("row", "age", "flight_distance").dropna()
    ours = {r["row"]: (r["age_s"], r["flight_distance_s"]) for r in FE.minmax_scale(df, ["age", "flight_distance"]).collect()}
    vec = VectorAssembler(inputCols=["age", "flight_distance"], outputCol="v").transform(df)
    theirs = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec).select("row", vector_to_array("s").alias("s"))
    for r in theirs.collect():
        assert ours[r["row"]][0] == pytest.approx(r["s"][0], abs=1e-12)
        assert ours[r["row"]][1] == pytest.approx(r["s"][1], abs=1e-12)


def test_label_index_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "y string")
    got = {r["y"]: r["idx"] for r in profiling.label_index(df, "y", out="idx").collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    assert FE.fit_label_index(df, "y") == ["c", "a", "b"]


def test_move_label_by_name_and_numeric_selection(spark):
    df = spark.createDataFrame([("x", 1, 2.0, "s")], "y string, a int, b double, t string")
    assert cleaning.move_column_last(df, "y").columns == ["a", "b", "t", "y"]
    assert cleaning.select_features(df, ["b"]).columns == ["a"]


def test_trimmed_label_handles_tabs(spark):
    from tabml.functions.columns import trimmed_lower

    df = spark.createDataFrame([("satisfied\t",), (" SATISFIED",), ("dissatisfied ",)], "s string")
    assert sorted(r[0] for r in df.select(trimmed_lower(F.col("s"))).collect()) == [
        "dissatisfied",
        "satisfied",
        "satisfied",
    ]


def explain(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_range_filter_bounds_reach_the_scan(spark, medium_dir):
    from tabml.plans.survey_profile import valid_range_filter

    plan = explain(valid_range_filter(spark, medium_dir))
    assert "GreaterThanOrEqual(age,0)" in plan and "LessThanOrEqual(age,120)" in plan


def test_profiling_scan_reads_only_needed_columns(spark, medium_dir):
    from tabml.plans.survey_profile import feature_stddev

    plan = explain(feature_stddev(spark, medium_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("comment" not in line and "satisfaction" not in line for line in read)


def test_jobs_have_no_python_udf(spark, medium_dir):
    from tabml.plans import scored_metrics, survey_features, survey_profile

    for job in [
        survey_profile.column_profile_summary,
        survey_features.feature_prep_fit_apply,
        survey_features.scaled_value_rounding,
        scored_metrics.metrics_report,
    ]:
        plan = explain(job(spark, medium_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_per_key_keeps_the_last_answer(spark):
    # Key 1 is hot (many answers) and has a timestamp tie broken by the row;
    # key 2 has an exact repeat of its only answer; key 3 answers once.
    rows = [(1, r, 10 + r % 7, f"a{r}") for r in range(200)]
    rows += [(1, 500, 16, "tie-low"), (1, 501, 16, "tie-high"), (2, 7, 3, "x"), (2, 7, 3, "x"), (3, 9, 1, "y")]
    df = spark.createDataFrame(rows, "id long, row long, t long, answer string")
    got = sorted(tuple(r) for r in cleaning.latest_per_key(df, "id", ["t", "row"]).collect())
    assert got == [(1, 501, 16, "tie-high"), (2, 7, 3, "x"), (3, 9, 1, "y")]


def _plan_nodes(plan: str) -> list[tuple[int, str, str]]:
    """``(id, operator, details)`` of each node in a formatted plan; ids grow from the scans upwards."""
    nodes = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        head = re.match(r"\((\d+)\) (\w+)", block)
        if head:
            nodes.append((int(head.group(1)), head.group(2), block))
    return nodes


def test_grouped_jobs_combine_before_the_first_shuffle(spark, medium_dir):
    # A hot flight, month or respondent may hold a large share of the rows;
    # each task must shrink its rows per key before anything is exchanged.
    from tabml.plans import survey_insights, survey_profile

    for job in [
        survey_insights.satisfaction_by_flight,
        survey_insights.feature_drift_by_month,
        survey_insights.late_submission_profile,
        survey_insights.rating_not_applicable_share,
        survey_insights.model_agreement,
        survey_profile.latest_submissions,
    ]:
        nodes = _plan_nodes(explain(job(spark, medium_dir)))
        exchanges = [i for i, op, _ in nodes if op == "Exchange"]
        partial = [
            i
            for i, op, text in nodes
            if (op.endswith("Aggregate") and "partial_" in text) or (op == "WindowGroupLimit" and ", Partial" in text)
        ]
        assert exchanges and partial, job.__name__
        assert min(partial) < min(exchanges), job.__name__


def test_repeated_keys_hold_a_bounded_number_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(columns, "ROWS_PER_TASK", 10)
    labels = ["yes", " YES ", None, "no"]
    rows = [(i % 50, i, i, labels[i // 50 if i % 2 else 2]) for i in range(200)]
    df = spark.createDataFrame([*rows, rows[7], (99, 999, 0, "no"), (99, 999, 1, "yes")], "id bigint, row bigint, at bigint, label string")
    repeated = profiling.repeated_keys(df, "id", "row", "at", "label")
    assert repeated.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, repeated.collect())) == [(i, 4, i, i + 150, i % 2 == 1) for i in range(50)]
