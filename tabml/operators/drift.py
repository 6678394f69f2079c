"""Comparing the distributions of the same columns in two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import c, ratio
from tabml.operators.running import running_totals


def distribution_distances(one: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n_one, n_other, null_share_one, null_share_other, distance``, one row per numeric column.

    The distance is the largest difference, over all values, between the two
    tables' shares of non-null values up to it: 0 for equal distributions, 1 for
    ranges that do not overlap, null where a table has no value.  Rows are
    counted per distinct value first, so repeated values cost nothing further on.
    """
    def long(df: DataFrame, side: int) -> DataFrame:
        values = df.select(*[c(x).cast("double").alias(x) for x in cols]).unpivot([], list(cols), "column_name", "value")
        return values.select("column_name", "value", F.lit(1 - side).alias("one"), F.lit(side).alias("other"))

    # A row of its own keeps columns that no table has a row for.
    every = one.sparkSession.createDataFrame([(x, None, 0, 0) for x in cols], "column_name string, value double, one int, other int")
    present = F.col("value").isNotNull()
    counts = long(one, 0).unionByName(long(other, 1)).unionByName(every).groupBy("column_name", "value").agg(
        *[F.sum(F.when(present, F.col(side)).otherwise(0)).alias(side) for side in ("one", "other")],
        *[F.sum(F.when(~present, F.col(side)).otherwise(0)).alias(f"null_{side}") for side in ("one", "other")],
    )
    running = running_totals(counts, ["column_name"], "value", ["one", "other"])
    gap = F.abs(ratio(F.col("one_to"), F.col("one_all")) - ratio(F.col("other_to"), F.col("other_all")))
    merged = running.groupBy("column_name").agg(
        F.first("one_all").alias("n_one"), F.first("other_all").alias("n_other"),
        F.sum("null_one").alias("null_one"), F.sum("null_other").alias("null_other"), F.max(gap).alias("distance"),
    )
    shares = [ratio(F.col(f"null_{side}"), F.col(f"null_{side}") + F.col(f"n_{side}")).alias(f"null_share_{side}") for side in ("one", "other")]
    return merged.select("column_name", "n_one", "n_other", *shares, "distance")
