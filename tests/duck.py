"""Running reference SQL in DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["passenger_survey", "scored_responses", "survey_csv_lines", "survey_fields"]


def connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(records, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def assert_same(df, sql: str, data_dir: str, digits: int = 9):
    got = rows(df.collect(), digits)
    want = rows(connect(data_dir).execute(sql).fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
