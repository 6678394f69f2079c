"""Cleaning: column removal and selection, range and outlier filters, dedupe, latest row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabml.functions.columns import all_of, c
from tabml.operators.profiling import sigma_bounds

Bounds = Mapping[str, tuple[float | None, float | None]]


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove ``cols``; names not in the table are ignored."""
    return df.drop(*cols)


def select_features(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Keep the numeric columns outside ``exclude``, in table order.

    Text, date and timestamp columns are never features.
    """
    skip = set(exclude)
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
    return df.select(*[c(n) for n in keep])


def move_column_last(df: DataFrame, col: str) -> DataFrame:
    """Move ``col``, found by name, to the end."""
    if col not in df.columns:
        raise ValueError(f"no column {col!r}")
    return df.select(*[c(n) for n in df.columns if n != col], c(col))


def range_condition(bounds: Bounds, require_all: bool = True) -> F.Column:
    """Every listed column inside its inclusive bounds; a null value fails.

    A ``None`` bound leaves that side open.  With ``require_all=False`` a column
    whose both bounds are ``None`` imposes nothing, not even non-null.
    """
    conds = []
    for name, (lo, hi) in bounds.items():
        x = c(name)
        if lo is None and hi is None:
            if require_all:
                conds.append(x.isNotNull())
            continue
        if lo is not None and hi is not None:
            conds.append(x.between(F.lit(lo), F.lit(hi)))
        elif lo is not None:
            conds.append(x >= F.lit(lo))
        else:
            conds.append(x <= F.lit(hi))
    return all_of(conds)


def range_filter(df: DataFrame, bounds: Bounds, require_all: bool = True) -> DataFrame:
    """Rows whose every listed column lies inside its inclusive range.

    Bounds are literals, so Catalyst pushes them down to the Parquet scan.
    """
    return df.where(range_condition(bounds, require_all))


def sigma_outlier_bounds(df: DataFrame, cols: Sequence[str], k: float = 3.0, center: str = "mean") -> dict:
    """Bounds per column as a dict, brought to the driver (one pair per column)."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in sigma_bounds(df, cols, k, center).collect()}


def sigma_outlier_filter(
    df: DataFrame, cols: Sequence[str], k: float = 3.0, center: str = "mean", stats_df: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose every column in ``cols`` lies within its sigma bounds.

    Bounds come from ``stats_df`` (default: ``df``).  A column whose standard
    deviation is null imposes no bound; otherwise a null value fails.
    """
    bounds = sigma_outlier_bounds(stats_df if stats_df is not None else df, cols, k, center)
    return range_filter(df, bounds, require_all=False)


def catalogue_bounds(fields: DataFrame, role: str = "feature") -> dict:
    """Valid ranges ``{field_name: (min_valid, max_valid)}`` from a field catalogue."""
    rows = (
        fields.where(F.col("role") == role)
        .select("field_name", "position", "min_valid", "max_valid")
        .orderBy("position")
        .collect()
    )
    return {r["field_name"]: (r["min_valid"], r["max_valid"]) for r in rows}


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row (or of each distinct ``cols`` value)."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (compared column by column).

    Written as a top-1 ``row_number`` filter, which Spark plans as a partial
    group limit before the shuffle, so each task sends at most one row per
    key however many rows one key holds.
    """
    w = Window.partitionBy(c(key)).orderBy(*[c(o).desc_nulls_last() for o in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
