"""CSV scans, SQL over a DataFrame, the report sink and the feature pipeline."""

import os
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from tabml.functions.columns import vector_element
from tabml.operators import features as FE
from tabml.plans import report, scored_metrics
from tabml.plans.survey_features import prepare_survey, survey
from tabml.plans.survey_schema import FEATURES, LABEL
from tabml.sources.csv import csv_scan, csv_sink
from tabml.sources.sql import sql_query


def test_csv_inference_case(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write(",a b,c,d,e\n0,1,1.5,x,1\n1,2,,y,oops\n2,3\n")
    df = csv_scan(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("_c0", "int"), ("a b", "int"), ("c", "double"), ("d", "string"), ("e", "string")
    ]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(0, 1, 1.5, "x", "1"), (1, 2, None, "y", "oops"), (2, 3, None, None, None)]


def test_csv_round_trip_of_survey(spark, small_dir):
    src = survey(spark, small_dir).select("row", "id", *FEATURES, LABEL, "comment")
    folder = tempfile.mkdtemp(prefix="csv-") + "/survey"
    csv_sink(src, folder)
    back = csv_scan(spark, folder, schema=src.schema)

    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

    assert norm(back.collect()) == norm(src.collect())
    inferred = csv_scan(spark, folder)
    assert inferred.count() == src.count()


def test_sql_query_binds_view_and_parameters(spark):
    df = spark.createDataFrame([(1,), (5,), (9,)], "x int")
    got = sql_query(df, "SELECT x FROM {t} WHERE x BETWEEN :lo AND :hi", args={"lo": 2, "hi": 9})
    assert sorted(r["x"] for r in got.collect()) == [5, 9]


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_report_sink_round_trip_and_replace(spark, small_dir, fmt):
    rep = scored_metrics.metrics_report(spark, small_dir)
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    first = report.report_sink(rep.where("model <> 'naive_bayes'"), path, fmt)
    second = report.report_sink(rep, path, fmt)
    assert first != second
    back = report.read_report(spark, path, schema=rep.schema, fmt=fmt)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in rep.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert a == pytest.approx(b, rel=1e-12) if isinstance(b, float) else a == b


def test_text_report_has_one_line_per_model(spark, small_dir):
    rep = scored_metrics.metrics_report(spark, small_dir)
    path = tempfile.mkdtemp(prefix="report-") + "/t"
    report.report_sink(rep, path, "text")
    lines = [r["value"] for r in report.read_report(spark, path, fmt="text").collect()]
    assert len(lines) == rep.count()
    assert all(line.startswith("model=") and " tp=" in line and " tn=" in line for line in lines)


def test_vector_element_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Vectors.dense([0.1234567890123456789, 2.0]),)], ["v"])
    got = df.select(vector_element("v", 0, 15).alias("a"), vector_element("v", 1, None).alias("b")).collect()[0]
    assert got["a"] == pytest.approx(0.123456789012346, abs=1e-15) and got["b"] == 2.0


def test_feature_pipeline_agrees_with_column_operators(spark, small_dir):
    prepared = prepare_survey(survey(spark, small_dir), vector=False)
    ours = {r["row"]: (r["label"], r["features"]) for r in prepared.frame.collect()}
    valid = FE.valid_rows(FE.clean_label(survey(spark, small_dir), LABEL, "clean"), FEATURES, "clean", ["satisfied", "dissatisfied"])
    model = FE.feature_pipeline(FEATURES, "clean").fit(valid)
    theirs = model.transform(valid).select("row", "label", vector_to_array("features").alias("f")).collect()
    assert len(theirs) == prepared.frame.count()
    assert {r["row"] for r in theirs} == set(ours)
    for r in theirs:
        label, feats = ours[r["row"]]
        assert r["label"] == label
        assert r["f"] == pytest.approx(feats, abs=1e-12)
