"""Ingest of raw CSV survey exports into the typed survey table.

One pass parses every line and writes a single table partitioned by
``outcome``: ``survey`` holds the typed rows of valid lines, ``quarantine``
the invalid lines with their reason.  Readers of either side only touch
their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.plans.survey_schema import CSV_LINES, EXPORT_SCHEMA
from tabml.session import fresh_folder
from tabml.sources import survey_csv
from tabml.sources.tables import read_table

TYPED_COLUMNS = ["file_name", "line_no"] + [name for name, _ in EXPORT_SCHEMA]
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]


def outcomes(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome`` = 'survey' or 'quarantine'; only the latter keep their ``line``."""
    parsed = survey_csv.parse_lines(lines, EXPORT_SCHEMA)
    valid = F.col("reason").isNull()
    return parsed.withColumns({"outcome": F.when(valid, F.lit("survey")).otherwise(F.lit("quarantine")), "line": F.when(~valid, F.col("line"))})


def write_outcomes(lines: DataFrame, path: str) -> None:
    """Parse ``lines`` and write both outcomes below the new folder ``path`` in one job."""
    outcomes(lines).write.partitionBy("outcome").parquet(path)


def typed_survey(spark: SparkSession, path: str) -> DataFrame:
    """The typed survey rows written below ``path``."""
    return spark.read.parquet(path).where(F.col("outcome") == "survey").select(*TYPED_COLUMNS)


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines written below ``path``."""
    return spark.read.parquet(path).where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)


def ingest(spark: SparkSession, data_dir: str) -> str:
    """Parse the export lines in ``data_dir`` and return the folder written."""
    path = fresh_folder(spark, "survey_csv_ingest")
    write_outcomes(read_table(spark, data_dir, CSV_LINES), path)
    return path


def survey_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey rows of the valid export lines, as written by the ingest."""
    return typed_survey(spark, ingest(spark, data_dir))


def survey_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that failed validation, with the reason, as written by the ingest."""
    return quarantine(spark, ingest(spark, data_dir))


def survey_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per column name across all export files."""
    return survey_csv.infer_types(read_table(spark, data_dir, CSV_LINES))


# Reference SQL (DuckDB dialect).  Fields are tokenised left to right: a quoted field
# (doubled quotes inside) or a run of non-commas, each after a comma or the
# line start.  For lines whose quotes enclose whole fields, as the exports
# write them, this is the same split.
def _ingest_sql_prefix() -> str:
    split = (
        "list_transform(regexp_extract_all({t}, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
        "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )
    return (
        "WITH l AS (SELECT file_name, line_no, line, "
        "regexp_replace(regexp_replace(line, '^\ufeff', ''), '\\r$', '') AS text FROM survey_csv_lines), "
        f"h AS (SELECT file_name, text AS header_text, {split.format(t='text')} AS header FROM l WHERE line_no = 1), "
        f"d AS (SELECT l.file_name, l.line_no, l.line, {split.format(t='l.text')} AS fields, h.header "
        "FROM l JOIN h USING (file_name) "
        "WHERE l.line_no <> 1 AND NOT regexp_full_match(l.text, '\\s*') AND l.text <> h.header_text) "
    )


def _raw_sql(name: str) -> str:
    pos = f"list_position(header, '{name}')"
    return (
        f"(CASE WHEN {pos} > 0 AND {pos} <= len(fields) AND fields[{pos}] NOT IN ('', 'NA') "
        f"THEN fields[{pos}] END)"
    )


def _check_sql(value: str, data_type: str) -> str:
    if data_type == "int":
        return f"({value} IS NULL OR (regexp_full_match({value}, '-?[0-9]+') AND TRY_CAST({value} AS INTEGER) IS NOT NULL))"
    if data_type == "bigint":
        return f"({value} IS NULL OR (regexp_full_match({value}, '-?[0-9]+') AND TRY_CAST({value} AS BIGINT) IS NOT NULL))"
    if data_type == "double":
        return (
            f"({value} IS NULL OR (regexp_full_match({value}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND TRY_CAST({value} AS DOUBLE) IS NOT NULL))"
        )
    if data_type == "date":
        return (
            f"({value} IS NULL OR (regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_CAST({value} AS DATE) IS NOT NULL))"
        )
    return "TRUE"


def _typed_sql(value: str, data_type: str) -> str:
    cast = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE", "string": "VARCHAR"}[data_type]
    return f"TRY_CAST({value} AS {cast})"


def _parsed_sql() -> str:
    checks = " AND ".join(_check_sql(_raw_sql(n), t) for n, t in EXPORT_SCHEMA if t != "string")
    typed = ", ".join(f"{_typed_sql(_raw_sql(n), t)} AS {n}" for n, t in EXPORT_SCHEMA)
    return (
        _ingest_sql_prefix()
        + ", p AS (SELECT file_name, line_no, line, CASE WHEN len(fields) <> len(header) THEN 'field_count' "
        + f"WHEN NOT ({checks}) THEN 'bad_value' END AS reason, {typed} FROM d) "
    )


SURVEY_CSV_INGEST_SQL = _parsed_sql() + "SELECT " + ", ".join(TYPED_COLUMNS) + " FROM p WHERE reason IS NULL"

SURVEY_CSV_QUARANTINE_SQL = _parsed_sql() + "SELECT file_name, line_no, reason, line FROM p WHERE reason IS NOT NULL"

SURVEY_CSV_SCHEMA_INFERENCE_SQL = _ingest_sql_prefix() + """
, pairs AS (
  SELECT unnest(header) AS name, unnest(fields) AS raw FROM d
), v AS (
  SELECT name, CASE WHEN raw IN ('', 'NA') THEN NULL ELSE raw END AS value FROM pairs WHERE name IS NOT NULL
)
SELECT name AS column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(value IS NULL OR (regexp_full_match(value, '-?[0-9]+')
                          AND TRY_CAST(value AS INTEGER) IS NOT NULL)) THEN 'int'
            WHEN bool_and(value IS NULL OR (regexp_full_match(value, '-?[0-9]+')
                          AND TRY_CAST(value AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(value IS NULL OR (regexp_full_match(value, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                          AND TRY_CAST(value AS DOUBLE) IS NOT NULL)) THEN 'double'
            WHEN bool_and(value IS NULL OR (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND TRY_CAST(value AS DATE) IS NOT NULL)) THEN 'date'
            ELSE 'string' END AS inferred_type
FROM v GROUP BY name
"""
