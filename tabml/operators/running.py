"""Running totals over large groups, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import c
from tabml.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str], descending: bool = False) -> DataFrame:
    """For each of ``cols`` add ``<col>_to``, its sum over the group's rows up to this one, and ``<col>_all``, over the whole group.

    ``order`` is distinct within a group; null comes first, or last where
    ``descending``.  Rows are dealt into ranges of the order, which are summed up
    side by side; each then adds the totals of the ranges before it, a table of
    one row per group and range.  The input is checkpointed, as it is read twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = c(order).desc_nulls_last() if descending else c(order).asc_nulls_first()
    ranged = df.repartitionByRange(*[c(b) for b in by], ordered).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    inside = Window.partitionBy(*[c(b) for b in by], "_range").orderBy(ordered).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*[c(b) for b in by]).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*[c(b) for b in by])
    ranges = ranged.groupBy(*[c(b) for b in by], "_range").agg(*[F.sum(c(x)).alias(f"_sum_{x}") for x in cols])
    offsets = ranges.select(
        *[c(b) for b in by], "_range",
        *[F.coalesce(F.sum(c(f"_sum_{x}")).over(before), F.lit(0)).alias(f"_before_{x}") for x in cols],
        *[F.sum(c(f"_sum_{x}")).over(group).alias(f"{x}_all") for x in cols],
    )
    running = ranged.withColumns({f"{x}_to": F.sum(c(x)).over(inside) for x in cols}).join(offsets, [*by, "_range"])
    return running.withColumns({f"{x}_to": c(f"{x}_to") + c(f"_before_{x}") for x in cols}).drop("_range", *[f"_before_{x}" for x in cols])
