"""Streaming jobs resume after a stop without losing or recounting rows."""

import os
import shutil
import tempfile

from tabml.plans import survey_ingest as I
from tabml.sources import survey_csv
from tabml.streaming import csv_ingest, survey_streams


def _split_table(spark, src, table, dest, parts):
    df = spark.read.parquet(f"{src}/{table}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    return df, pieces


def _drop_file(piece, path):
    """Write ``piece`` as one Parquet file at ``path``, the way an export arrives."""
    staging = tempfile.mkdtemp(prefix="piece-")
    piece.coalesce(1).write.mode("overwrite").parquet(staging + "/p")
    part = [f for f in os.listdir(staging + "/p") if f.endswith(".parquet")][0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copyfile(os.path.join(staging, "p", part), path)


def test_class_balance_resumes_across_new_files(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    source, cp, out = f"{base}/in", f"{base}/cp", f"{base}/out"
    df, pieces = _split_table(spark, small_dir, "passenger_survey", source, 3)
    totals = []
    for i, piece in enumerate(pieces):
        _drop_file(piece, f"{source}/passenger_survey-{i}.parquet")
        got = survey_streams.running_class_balance(spark, source, df.schema, cp, out)
        totals.append(sum(r["n"] for r in got.collect()))
    # A run with no new files changes nothing.
    again = survey_streams.running_class_balance(spark, source, df.schema, cp, out)
    want = {r["satisfaction"]: r["count"] for r in df.groupBy("satisfaction").count().collect()}
    assert {r["satisfaction"]: r["n"] for r in again.collect()} == want
    assert totals[-1] == df.count() and totals[0] < totals[-1]
    assert abs(sum(r["share"] for r in again.collect()) - 1.0) < 1e-12


def test_null_counts_and_confusion_resume(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    survey, pieces = _split_table(spark, small_dir, "passenger_survey", None, 2)
    for i, piece in enumerate(pieces):
        _drop_file(piece, f"{base}/in/passenger_survey-{i}.parquet")
        got = survey_streams.running_null_counts(spark, f"{base}/in", survey.schema, f"{base}/cp", f"{base}/out")
    nulls = {r["column_name"]: r["n_null"] for r in got.collect()}
    assert nulls["comment"] == survey.where("comment IS NULL").count()
    assert len(nulls) == 29

    scored, pieces = _split_table(spark, small_dir, "scored_responses", None, 2)
    for i, piece in enumerate(pieces):
        _drop_file(piece, f"{base}/in2/scored_responses-{i}.parquet")
        cm = survey_streams.running_confusion_matrix(spark, f"{base}/in2", scored.schema, f"{base}/cp2", f"{base}/out2")
    cells = {(r["model"], r["label"], r["prediction"]): r["n"] for r in cm.collect()}
    want = scored.groupBy("model", "label", "prediction").count().collect()
    for r in want:
        assert cells[(r["model"], r["label"], r["prediction"])] == r["count"]
    assert sum(cells.values()) == scored.count()


def test_incremental_ingest_equals_batch_ingest(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    lines = spark.read.parquet(f"{small_dir}/survey_csv_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(files):
        _drop_file(lines.where(lines.file_name == name), f"{base}/in/survey_csv_lines-{i}.parquet")
        csv_ingest.ingest_available(spark, f"{base}/in", "survey_csv_lines*.parquet", lines.schema, f"{base}/cp", f"{base}/out")
    # Rerunning finds nothing new.
    csv_ingest.ingest_available(spark, f"{base}/in", "survey_csv_lines*.parquet", lines.schema, f"{base}/cp", f"{base}/out")
    got = sorted(tuple(r) for r in csv_ingest.ingested_survey(spark, f"{base}/out").collect())
    batch_path = os.path.join(base, "batch")
    I.write_outcomes(lines, batch_path)
    want = sorted(tuple(r) for r in I.typed_survey(spark, batch_path).collect())
    assert got == want
    keys = [(r[0], r[1]) for r in got]
    assert len(keys) == len(set(keys))
    q = csv_ingest.ingested_quarantine(spark, f"{base}/out").count()
    assert q == I.quarantine(spark, batch_path).count()


def test_lines_wait_for_a_header_that_arrives_later(spark, small_dir):
    """One export in three files: some lines, then the header with others, then the rest."""
    base = tempfile.mkdtemp(prefix="stream-")
    lines = spark.read.parquet(f"{small_dir}/survey_csv_lines.parquet")
    parts = [lines.where("line_no % 3 = 0"), lines.where("line_no % 3 = 1"), lines.where("line_no % 3 = 2")]
    for i, part in enumerate(parts):
        _drop_file(part, f"{base}/in/part-{i}.parquet")
        csv_ingest.ingest_available(spark, f"{base}/in", None, lines.schema, f"{base}/cp", f"{base}/out")
    I.write_outcomes(lines, f"{base}/batch")
    for stream, batch in ((csv_ingest.ingested_survey, I.typed_survey), (csv_ingest.ingested_quarantine, I.quarantine)):
        assert sorted(map(str, stream(spark, f"{base}/out").collect())) == sorted(map(str, batch(spark, f"{base}/batch").collect()))


def test_streams_read_the_files_that_batch_jobs_read(spark, small_dir):
    """A table in one file, the same file rewritten beside a similar name, a folder, and a folder with a new part."""
    base = tempfile.mkdtemp(prefix="stream-")
    survey = spark.read.parquet(f"{small_dir}/passenger_survey.parquet")

    def counted(data_dir):
        return sum(r["n"] for r in survey_streams.streaming_class_balance(spark, data_dir).collect())

    _drop_file(survey, f"{base}/one/passenger_survey.parquet")
    assert counted(f"{base}/one") == survey.count()
    _drop_file(survey.union(survey), f"{base}/one/passenger_survey.parquet")
    _drop_file(survey, f"{base}/one/passenger_survey_old.parquet")
    assert counted(f"{base}/one") == 2 * survey.count()
    survey.repartition(3).write.parquet(f"{base}/many/passenger_survey.parquet")
    assert counted(f"{base}/many") == survey.count()
    survey.write.mode("append").parquet(f"{base}/many/passenger_survey.parquet")
    assert counted(f"{base}/many") == 2 * survey.count()


def test_headers_are_broadcast_to_the_lines(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/survey_csv_lines.parquet")
    plan = survey_csv.data_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
