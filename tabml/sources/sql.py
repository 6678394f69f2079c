"""Querying a DataFrame with SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_query(df: DataFrame, sql: str, view: str = "t", args: dict | None = None) -> DataFrame:
    """Run ``sql`` with ``df`` bound to ``{view}`` in the text.

    The DataFrame is passed as a named argument, so no session-wide temporary
    view is created or replaced, e.g. ``sql_query(df, "SELECT * FROM {t}")``.
    ``args`` binds named parameter markers such as ``:lo``, so values never
    have to be formatted into the text.
    """
    return df.sparkSession.sql(sql, args=args, **{view: df})
