"""Labelled documents to learn from, kept apart from held-out ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml.llm.storage import saved

LEAST_PER_LABEL = 500


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """True where the CRC-32 of the key's decimal text falls into the fold; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def with_places(sample: DataFrame) -> DataFrame:
    """Add ``place``, a row's number within its label by ``order``: every fourth place holds a quarter of each label.

    For samples of bounded size, as each label is numbered in one task.
    """
    return sample.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("order")) - 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, size: int) -> DataFrame:
    """Texts and labels (``label`` as 0.0 or 1.0) of at most ``size`` documents that are not held out.

    The bound makes it safe to broadcast the chosen ids and to fit a model on
    one machine.  Documents are chosen by a hash of their id, so runs agree,
    and only among those that ``docs`` still has.  Each label gets its share of
    the sample, a rare one up to LEAST_PER_LABEL rows; ``weight`` tells how many
    documents a row stands for.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out)
    known = known.select("doc_id", F.col(label).cast("double").alias("label"), F.xxhash64("doc_id", F.lit(label)).alias("order"))
    known = saved(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled-ids")
    counts = {0.0: 0, 1.0: 0} | {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    rare, common = sorted(counts, key=counts.get)
    share = size * counts[rare] // max(1, sum(counts.values()))
    rows = {rare: min(counts[rare], max(share, min(LEAST_PER_LABEL, size // 2)))}
    rows[common] = min(counts[common], size - rows[rare])
    parts = [
        known.where(F.col("label") == value).orderBy("order", "doc_id").limit(n).withColumn("weight", F.lit(counts[value] / max(1, n)))
        for value, n in rows.items()
    ]
    chosen = with_places(parts[0].unionByName(parts[1]))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return saved(found.select("order", "place", "label", "weight", "text"), "labelled-texts")
