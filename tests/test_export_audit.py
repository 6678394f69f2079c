"""Export files are judged by what they hold, whatever their order and size."""

from tabml.plans.export_audit import audit_exports, read_export_files
from tabml.plans.survey_schema import EXPORT_SCHEMA

NAMES = [name for name, _ in EXPORT_SCHEMA]


def line(respondent, age="30"):
    """A made-up export line; everything but id and age is missing."""
    return ",".join([respondent, *("" for _ in NAMES[1:5]), age, *("NA" for _ in NAMES[6:])])


def test_counts_and_malformed_records(spark, tmp_path):
    header = ",".join(NAMES)
    files = {
        # A byte-order mark, carriage returns, a repeated header, a blank line and a line that occurs twice.
        "007": ["﻿" + header + "\r", line("1") + "\r", line("1"), header, "  ", line("2", "five"), line("3"), "only,two"],
        "b.csv": [header, line("3"), line("4"), line("")],
        "headless.csv": ["", "one", line("1")],
        "empty.csv": [header],
    }
    for name, lines in files.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "export.csv").write_bytes("".join(text + "\n" for text in lines).encode())
    answers = spark.createDataFrame([(4,), (4,), (9,)], "id bigint")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # files are read in several blocks
    try:
        counts, malformed = audit_exports(read_export_files(spark, str(tmp_path)), answers)
        found = {r.file_name: tuple(r)[1:] for r in counts.collect()}
        bad = sorted(tuple(r) for r in malformed.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert found == {"007": (5, 1, 1, 1, 2, 1), "b.csv": (3, 0, 0, 0, 2, 2), "headless.csv": (2, 2, 0, 0, 0, 0), "empty.csv": (0, 0, 0, 0, 0, 0)}
    assert bad == sorted([("007", "bad_value", line("2", "five")), ("007", "field_count", "only,two"), ("headless.csv", "field_count", "one"), ("headless.csv", "field_count", line("1"))])
