"""CSV files read with a header, as exported survey files usually are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header line.

    Without a schema Spark infers one, which costs an extra pass over the
    files; pass the schema when it is known.  Quotes are escaped by doubling,
    as spreadsheet exports write them.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header that :func:`csv_scan` reads back unchanged.

    Leading and trailing white space is kept, quotes are doubled.  CSV has no
    way to tell an empty string from a missing value; both read back as null.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
