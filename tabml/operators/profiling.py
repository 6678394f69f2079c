"""Profiling: counts, duplicates, nulls, class balance, spread and bounds.

Each operator is a single partial + final aggregate where possible, so a hot
key or a large group of copies is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType, TimestampType

from tabml.functions.columns import c, ratio, tasks_for, trimmed_lower

NUMERIC_PROFILE_TYPES = (IntegerType, LongType, DoubleType)


def unpivot_wide(wide: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of ``<field>__<name>`` columns into one row per name."""
    rows = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"`{f}__{n}`").alias(f) for f in fields])
        for n in names
    ]
    return wide.select(F.inline(F.array(*rows)))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); nulls equal each other."""
    return (df.select(*[c(x) for x in cols]) if cols else df).distinct()


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols`` with ``n``, its number of rows."""
    return df.groupBy(*[c(x) for x in cols]).agg(F.count(F.lit(1)).alias("n"))


def duplicate_row_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` that occur in two or more rows, with their count."""
    return duplicate_groups(df, cols).where(F.col("n") >= 2)


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` and ``n_duplicates = n_rows - n_distinct``.

    Counts groups rather than using ``count(DISTINCT ...)``, which would skip
    any combination holding a null.
    """
    groups = duplicate_groups(df, list(cols) if cols else df.columns)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_null)`` per column, in one pass; NaN and blank text are not null."""
    names = list(cols) if cols else df.columns
    wide = df.agg(*[F.count_if(c(n).isNull()).alias(f"n_null__{n}") for n in names])
    return unpivot_wide(wide, names, ["n_null"])


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, share)`` per stored label value, null as its own group."""
    counts = df.groupBy(c(label)).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over one row per label value, not over the table.
    return counts.withColumn("share", ratio(F.col("n"), F.sum("n").over(Window.partitionBy())))


def label_index(df: DataFrame, label: str, out: str = "label") -> DataFrame:
    """Index non-null label values by falling frequency, ties in ascending order.

    Returns ``(label value, n, out)`` with ``out`` = 0.0 for the most frequent
    value -- the mapping a frequency-ordered string indexer learns.
    """
    counts = df.where(c(label).isNotNull()).groupBy(c(label)).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), c(label).asc())
    return counts.withColumn(out, (F.row_number().over(order) - 1).cast("double"))


def column_stats(df: DataFrame, cols: Sequence[str], numeric: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_rows, n_null, n, min, max, mean, stddev)`` per column.

    Rows are unpivoted to narrow ``(column, is_null, value)`` records and
    aggregated by column, so the aggregate stays small and compiled however
    many columns are profiled, and each task sends one partial row per column
    to the shuffle.  Statistics are filled for ``numeric`` columns (default:
    all numeric columns among ``cols``), as doubles.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if numeric is None:
        numeric = [n for n in cols if isinstance(types[n], NumericType)]
    numeric = set(numeric)
    recs = F.array(
        *[
            F.struct(
                F.lit(i).alias("k"),
                c(n).isNull().alias("is_null"),
                (c(n).cast("double") if n in numeric else F.lit(None).cast("double")).alias("x"),
            )
            for i, n in enumerate(cols)
        ]
    )
    x = F.col("x")
    stats = df.select(F.inline(recs)).groupBy("k").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_null")).alias("n_null"),
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "k int, column_name string")
    # Both sides hold one row per column.
    return names.join(stats, on="k", how="left").select(
        "column_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "min",
        "max",
        "mean",
        "stddev",
    )


def column_stddev(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, stddev)``: sample standard deviation of non-null values."""
    return column_stats(df, cols, numeric=cols).select("column_name", "stddev")


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n, mean, stddev)`` for each column."""
    return column_stats(df, cols, numeric=cols).select("column_name", "n", "mean", "stddev")


def sigma_bounds(df: DataFrame, cols: Sequence[str], k: float = 3.0, center: str = "mean") -> DataFrame:
    """``(column_name, mean, stddev, lower, upper)`` outlier bounds per column.

    ``center="mean"`` gives ``mean ± k·stddev``.  ``center="stddev"`` gives the
    sigma-centred bounds ``stddev ± k·stddev`` that some legacy reports used.
    A null standard deviation gives null bounds.
    """
    if center not in ("mean", "stddev"):
        raise ValueError("center must be 'mean' or 'stddev'")
    m = column_moments(df, cols)
    mid = F.col("mean") if center == "mean" else F.col("stddev")
    s = F.col("stddev")
    has_s = s.isNotNull()
    return m.select(
        "column_name",
        "mean",
        "stddev",
        F.when(has_s, mid - F.lit(k) * s).alias("lower"),
        F.when(has_s, mid + F.lit(k) * s).alias("upper"),
    )


def column_min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, min, max)`` over non-null values as doubles."""
    return column_stats(df, cols, numeric=cols).select("column_name", "min", "max")


def outlier_counts(df: DataFrame, cols: Sequence[str], k: float = 3.0, center: str = "mean") -> DataFrame:
    """Per column: bounds and the number of values below and above them.

    The bounds (one pair per column) are brought to the driver and inlined as
    literals, so the counting pass is a single aggregate over the table.
    """
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in sigma_bounds(df, cols, k, center).collect()}
    aggs = []
    for n in cols:
        lo, hi = bounds[n]
        below = F.count_if(c(n) < F.lit(lo)) if lo is not None else F.lit(None).cast("bigint")
        above = F.count_if(c(n) > F.lit(hi)) if hi is not None else F.lit(None).cast("bigint")
        aggs += [
            F.lit(lo).cast("double").alias(f"lower__{n}"),
            F.lit(hi).cast("double").alias(f"upper__{n}"),
            below.alias(f"n_below__{n}"),
            above.alias(f"n_above__{n}"),
            F.count_if(c(n).isNull()).alias(f"n_null__{n}"),
        ]
    return unpivot_wide(df.agg(*aggs), cols, ["lower", "upper", "n_below", "n_above", "n_null"])


def _distinct_key(x: Column, data_type) -> Column:
    """Text that is equal for two non-null values exactly when they are equal.

    Doubles are normalised first so 0.0 and -0.0 count once, as Spark's own
    distinct counting does; other types print injectively.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        x = F.when(x == 0, F.lit(0.0)).otherwise(x.cast("double"))
    if isinstance(data_type, TimestampType):
        x = F.unix_micros(x)  # local time repeats an hour when clocks go back
    return x.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n_distinct)``: distinct non-null values per column.

    Every row is unpivoted to narrow ``(column index, value text)`` pairs, which
    are de-duplicated map-side and then shuffled by value, so no single task
    sees a whole column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(
        *[F.struct(F.lit(i).alias("k"), _distinct_key(c(n), types[n]).alias("v")) for i, n in enumerate(cols)]
    )
    values = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
    counts = values.groupBy("k").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "k int, column_name string")
    # One row per column on each side.
    return names.join(counts, on="k", how="left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values and numeric spread.

    ``min``, ``max``, ``mean`` and ``stddev`` are filled for int, bigint and
    double columns only.  Statistics come from :func:`column_stats`, distinct
    counts from :func:`distinct_counts`; both are narrow aggregates.
    """
    names = list(cols) if cols else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [n for n in names if isinstance(types[n], NUMERIC_PROFILE_TYPES)]
    stats = column_stats(df, names, numeric=numeric)
    return stats.join(distinct_counts(df, names), on="column_name").select(
        "column_name", "n_rows", "n_null", "n_distinct", "min", "max", "mean", "stddev"
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n, otherwise any ``n``."""
    if order_by:
        return df.orderBy(*[c(x) for x in order_by]).limit(n)
    return df.limit(n)


def repeated_keys(
    df: DataFrame, key: str, version: str, time: str, label: str | None = None
) -> DataFrame:
    """Keys seen under two or more distinct ``version`` values.

    Returns ``(key, n_rows, first_<time>, last_<time>, labels_differ)``; labels
    are compared after trimming white space and lower-casing, nulls ignored.

    Rows are first dealt by key over as many tasks as their number asks for.
    All versions of a key then lie in one task, which sorts its rows and counts
    as it reads them, so its memory does not grow with the table.
    """
    aggs = [
        F.count_distinct(c(version)).alias("n_rows"),
        F.min(c(time)).alias(f"first_{time}"),
        F.max(c(time)).alias(f"last_{time}"),
    ]
    if label:
        # Unlike a second distinct count, the extremes do not multiply the rows.
        cleaned = trimmed_lower(c(label))
        aggs.append(F.coalesce(F.min(cleaned) < F.max(cleaned), F.lit(False)).alias("labels_differ"))
    return df.repartition(tasks_for(df), c(key)).groupBy(c(key)).agg(*aggs).where(F.col("n_rows") >= 2)
