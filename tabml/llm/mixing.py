"""Mix document sources to target shares, repeating small sources and thinning large ones.

The hash of a document's id and text decides where it stands in its source.  The words of each
source are summed by hash bucket; the bucket in which the budget runs out is
split again, twice, until it holds about one document.  What lies below the
resulting threshold is taken: no sort, and a smaller budget always takes a
subset of what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml.llm.storage import saved
from tabml.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
LEVEL_BITS = 12
LEVELS = 3


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def place(*keys: str, seed: int = 7) -> Column:
    """A document's place in its source: a hash of 36 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - LEVELS * LEVEL_BITS)


def source_targets(sized: DataFrame) -> DataFrame:
    """Words that the mix should take of each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again, and
    share the words of all sources by weight.  A target stops at MOST_COPIES
    times its source's size; the others share the excess by weight.  With
    sources by rising cap per weight, the common words per weight are the
    largest of what is left at any source for it and those after it.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1)
    cap = MOST_COPIES * F.col("source_size").cast("double")
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    shared = weighed.withColumn("per_weight", left / F.sum("weight").over(onward))
    target = F.least(cap, F.max("per_weight").over(everything) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def mix_thresholds(sized: DataFrame) -> DataFrame:
    """For each source its size, target, whole copies of all documents, and the place below which one more is taken.

    ``sized`` has ``source``, ``size`` and ``place``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sized).withColumn("copies", whole.cast("int"))
    targets = saved(targets, "mix-targets")
    edge = targets.select("source", F.lit(0).cast("bigint").alias("bucket"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("wanted"))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        here = edge.select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge_bucket"), "wanted")
        inside = F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("edge_bucket"))
        buckets = sized.join(here, inside).groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (
            buckets.withColumn("before", upto - F.col("size"))
            .where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("size") >= F.col("wanted")))
            .select("source", "bucket", (F.col("wanted") - F.col("before")).alias("wanted"), "size")
        )
        edge = saved(edge, "mix-edge")
    nearest = F.col("bucket") + F.when(2 * F.col("wanted") > F.col("size"), 1).otherwise(0)
    last = edge.select(F.col("source").alias("edge_source"), nearest.alias("threshold"))
    joined = targets.join(last, F.col("source").eqNullSafe(F.col("edge_source")), "left").drop("edge_source")
    return saved(joined.fillna(0, ["threshold"]), "mix-thresholds")


def copies_taken(sized: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add to each document its source's size and target, and ``taken_copies``, how often the mix takes it."""
    rules = thresholds.withColumnRenamed("source", "rule_source")
    joined = sized.join(rules, F.col("source").eqNullSafe(F.col("rule_source")))
    extra = F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)
    return joined.withColumn("taken_copies", F.col("copies") + extra).drop("rule_source", "copies", "threshold")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    Null texts have no words; a source without words is not taken.  Repeated
    rows share their place, so they are taken or left together.
    """
    measured = docs.select(F.struct("*").alias("row"), "source", n_words(F.col("text")).alias("size"), place("doc_id", "text").alias("place"))
    thresholds = mix_thresholds(saved(measured.select("source", "size", "place"), "mix-sizes"))
    taken = copies_taken(measured, thresholds).where("taken_copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("taken_copies")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = saved(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), place("doc_id", "text").alias("place")), "mix-sizes")
    taken = copies_taken(sized, mix_thresholds(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"), "source")
