"""The export-line parser against a plain-Python statement of the same rules."""

import random

import pytest

import csv_reference as R
from tabml.plans import survey_ingest as I
from tabml.plans.survey_schema import EXPORT_SCHEMA
from tabml.sources import survey_csv

from duck import connect


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_ingest_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = connect(data_dir).execute("SELECT file_name, line_no, line FROM survey_csv_lines").fetchall()
    valid, bad = R.parse(lines, EXPORT_SCHEMA)
    path = I.ingest(spark, data_dir)
    assert sorted(tuple(r) for r in I.typed_survey(spark, path).collect()) == sorted(valid)
    assert sorted(tuple(r) for r in I.quarantine(spark, path).collect()) == sorted(bad)


SCHEMA = [("id", "bigint"), ("age", "int"), ("score", "double"), ("day", "date"), ("note", "string")]

# Invented export lines for the test, covering the awkward cases.
LINES = [
    ("f1", 1, "\ufeffid,age,score,day,note\r"),
    ("f1", 2, '1,30,1.5,2025-01-02,"said ""hi"", then left"\r'),
    ("f1", 3, "2,NA,,2025-01-03,\r"),
    ("f1", 4, "\r"),
    ("f1", 5, "id,age,score,day,note\r"),
    ("f1", 6, "3,five,1.0,2025-01-04,x\r"),
    ("f1", 7, "4,40,2.0\r"),
    ("f1", 8, "5,99999999999,1,2025-02-30,y\r"),
    ("f2", 1, "note,day,score,age,id"),
    ("f2", 2, " Mixed Case ,2025-03-01,-.5,-7,6"),
    ("f2", 3, "a,b,c,d,e,f"),
    ("f2", 4, "z,2025-03-02,3.,8,9223372036854775807"),
]


def test_made_up_lines(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    parsed = {(r["file_name"], r["line_no"]): r for r in survey_csv.parse_lines(lines, SCHEMA).collect()}
    assert set(parsed) == {("f1", 2), ("f1", 3), ("f1", 6), ("f1", 7), ("f1", 8), ("f2", 2), ("f2", 3), ("f2", 4)}
    assert parsed[("f1", 2)]["note"] == 'said "hi", then left' and parsed[("f1", 2)]["reason"] is None
    assert parsed[("f1", 3)]["age"] is None and parsed[("f1", 3)]["score"] is None and parsed[("f1", 3)]["note"] is None
    assert parsed[("f1", 6)]["reason"] == "bad_value"
    assert parsed[("f1", 7)]["reason"] == "field_count"
    assert parsed[("f1", 8)]["reason"] == "bad_value"
    assert parsed[("f2", 2)]["note"] == " Mixed Case " and parsed[("f2", 2)]["age"] == -7
    assert parsed[("f2", 2)]["score"] == -0.5 and parsed[("f2", 2)]["reason"] is None
    assert parsed[("f2", 3)]["reason"] == "field_count"
    assert parsed[("f2", 4)]["id"] == 9223372036854775807 and parsed[("f2", 4)]["score"] == 3.0
    want_valid, want_bad = R.parse(LINES, SCHEMA)
    assert sorted((k[0], k[1]) for k, r in parsed.items() if r["reason"] is None) == sorted(v[:2] for v in want_valid)


def test_type_inference_on_made_up_lines(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {r["column_name"]: r["inferred_type"] for r in survey_csv.infer_types(lines).collect()}
    # The six-field line puts text into id and score by position.
    assert got == {"id": "string", "age": "string", "score": "string", "day": "string", "note": "string"}
    fewer = lines.where("NOT (file_name = 'f2' AND line_no = 3)")
    got = {r["column_name"]: r["inferred_type"] for r in survey_csv.infer_types(fewer).collect()}
    assert got == {"id": "bigint", "age": "string", "score": "double", "day": "string", "note": "string"}


def test_type_inference_rules(spark):
    rows = [("f", 1, "a,b,c,d,e"), ("f", 2, "1,2147483648,1.5,2025-01-01,"), ("f", 3, "-2,3,7,2025-12-31,NA")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["column_name"]: r["inferred_type"] for r in survey_csv.infer_types(lines).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "date", "e": "string"}


def test_fields_of_lines_with_odd_quotes(spark):
    """Invented lines: a stray quote, very many quotes, the splitter's own mark, and random mixtures."""
    rng = random.Random(3)
    texts = ['1,30,seat 17" wide', '1,"' + '""' * 20_000 + ',x",2', "a\x02c,b\x02e\x02,\x02", "", ","]
    texts += ["".join(rng.choices('ab,"\x02ce ', k=rng.randint(0, 25))) for _ in range(2000)]
    lines = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in lines.select("text", survey_csv.split_fields(lines.text).alias("fields")).collect():
        assert row.fields == R.split_line(row.text)


def test_columns_of_a_file_without_data_lines_are_strings(spark):
    lines = spark.createDataFrame([("a", 1, "id"), ("a", 2, "7"), ("b", 1, "id,extra")], "file_name string, line_no int, line string")
    got = {r["column_name"]: r["inferred_type"] for r in survey_csv.infer_types(lines).collect()}
    assert got == {"id": "int", "extra": "string"}
