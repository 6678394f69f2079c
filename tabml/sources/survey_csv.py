"""Parsing raw CSV export lines, each file by its own header.

Input is a table of lines ``(file_name, line_no, line)``.  Line 1 of every
file is its header.  Parsing is done with column expressions only:

* a leading byte-order mark and a trailing carriage return are removed;
* fields split on commas outside double quotes; a quoted field loses its
  quotes and doubled quotes become one;
* blank lines and repeats of the header are skipped;
* each data line is matched to its file's header by a join on the file name;
  the headers are written to a small table first, so that Spark knows their
  size and broadcasts them instead of shuffling the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import spread
from tabml.session import fresh_folder

# Stands before "c" for a comma between fields and before "e" for itself.
_ESCAPE = "\x02"

INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Text that stands for a missing value besides the empty field.
NULL_TOKENS = ["", "NA"]


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of one CSV line as an array of strings, quotes resolved.

    Every second piece between double quotes lies outside quoted fields; only
    commas there separate fields.  The line is passed over a fixed number of
    times, however many quotes it holds.
    """
    pieces = F.split(F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "e")), '"', -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_ESCAPE + "c"))).otherwise(p))
    raw = F.transform(F.split(F.array_join(marked, '"'), _ESCAPE + "c", -1), lambda f: F.replace(f, F.lit(_ESCAPE + "e"), F.lit(_ESCAPE)))
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(NULL_TOKENS), value)


def is_int(value: Column, bits: int = 32) -> Column:
    target = "int" if bits == 32 else "bigint"
    return value.rlike(INT_PATTERN) & value.try_cast(target).isNotNull()


def is_decimal(value: Column) -> Column:
    return value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull()


def is_date(value: Column) -> Column:
    return value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def _check(value: Column, data_type: Column) -> Column:
    """True when ``value`` (null for missing) is valid text for the type named in ``data_type``."""
    return (
        F.when(value.isNull(), F.lit(True))
        .when(data_type == "int", is_int(value, 32))
        .when(data_type == "bigint", is_int(value, 64))
        .when(data_type == "double", is_decimal(value))
        .when(data_type == "date", is_date(value))
        .otherwise(F.lit(True))
    )


def typed_value(value: Column, data_type: str) -> Column:
    if data_type == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if data_type == "string":
        return value
    return value.try_cast(data_type)


def _headers(cleaned: DataFrame, schema: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per file: header text, header fields, the type of each header
    field and the 1-based position of every schema column (0 when absent)."""
    header = split_fields(F.col("text"))
    cols = ["file_name", F.col("text").alias("header_text"), header.alias("header")]
    if schema:
        types = F.create_map(*[x for name, t in schema for x in (F.lit(name), F.lit(t))])
        cols.append(F.transform(header, lambda h: F.coalesce(types[h], F.lit("string"))).alias("types"))
        cols += [F.array_position(header, name).cast("int").alias(f"_pos_{i}") for i, (name, _) in enumerate(schema)]
    return cleaned.where(F.col("line_no") == 1).select(*cols)


def _cleaned(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    return lines.select(
        F.col(file_col).alias("file_name"),
        F.col(no_col).alias("line_no"),
        F.col(line_col).alias("line"),
        clean_line(F.col(line_col)).alias("text"),
    )


def data_lines(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]] = (),
    file_col: str = "file_name",
    no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Data lines with their fields, joined to their file's header.

    Blank lines and lines equal to the header are dropped.
    """
    cleaned = _cleaned(spread(lines), file_col, no_col, line_col)
    spark = lines.sparkSession
    path = fresh_folder(spark, "export-headers")
    _headers(_cleaned(lines, file_col, no_col, line_col), schema).write.parquet(path)
    headers = spark.read.parquet(path)
    body = cleaned.where((F.col("line_no") != 1) & ~F.col("text").rlike(r"^\s*$"))
    joined = body.join(headers, on="file_name").where(F.col("text") != F.col("header_text"))
    return joined.drop("text", "header_text").withColumn("fields", split_fields(clean_line(F.col("line"))))


def parse_lines(lines: DataFrame, schema: Sequence[tuple[str, str]], **cols) -> DataFrame:
    """Parse data lines against ``schema`` (``[(column, type), ...]``).

    Returns ``file_name, line_no, line, reason`` and the typed columns.
    ``reason`` is null for a valid line, ``'field_count'`` when the number of
    fields differs from the header's and ``'bad_value'`` when a non-text field
    is neither missing (empty or ``NA``) nor valid for its type.  Each line is
    split once and each field checked once.
    """
    dl = data_lines(lines, schema, **cols)
    checks = F.zip_with(F.col("fields"), F.col("types"), lambda f, t: _check(null_if_missing(f), t))
    reason = (
        F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(~F.forall(checks, lambda ok: ok), F.lit("bad_value"))
    )
    typed = []
    for i, (name, t) in enumerate(schema):
        pos = F.col(f"_pos_{i}")
        raw = null_if_missing(F.when((pos > 0) & (pos <= F.size("fields")), F.element_at(F.col("fields"), pos)))
        typed.append(typed_value(raw, t).alias(name))
    return dl.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def infer_types(lines: DataFrame, **cols) -> DataFrame:
    """Infer ``(column_name, inferred_type)`` across all files' data lines.

    Fields match header names by position; extra fields are ignored and
    missing ones are null.  A column is ``int`` if every non-null value is a
    32-bit integer, ``bigint`` if 64-bit, ``double`` if every value is a
    decimal number, ``date`` if every value is ``yyyy-MM-dd``, else
    ``string``; a column with no value, such as one found only in a file
    without data lines, is ``string``.  Partial aggregation
    keeps one row per column per task before the shuffle.
    """
    dl = data_lines(lines, **cols)
    pairs = dl.select(F.inline(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))))
    pairs = pairs.where(F.col("name").isNotNull()).select("name", null_if_missing(F.col("value")).alias("value"))
    named = _headers(_cleaned(lines, **cols)).select(F.explode("header").alias("name"), F.lit(None).cast("string").alias("value"))
    pairs = pairs.unionByName(named)
    v = F.col("value")
    present = v.isNotNull()
    agg = pairs.groupBy("name").agg(
        F.count_if(present).alias("n"),
        F.count_if(present & ~is_int(v, 32)).alias("not_int"),
        F.count_if(present & ~is_int(v, 64)).alias("not_bigint"),
        F.count_if(present & ~is_decimal(v)).alias("not_double"),
        F.count_if(present & ~is_date(v)).alias("not_date"),
    )
    inferred = (
        F.when(F.col("n") == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .when(F.col("not_date") == 0, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    return agg.select(F.col("name").alias("column_name"), inferred.alias("inferred_type"))
