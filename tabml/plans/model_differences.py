"""Whether the gap between two classifiers is more than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import ratio
from tabml.operators.running import running_totals
from tabml.plans.survey_schema import SCORED
from tabml.sources.tables import read_table

PAIR = ["model_a", "model_b"]
Z_95 = 1.96


def scored_pairs(known: DataFrame) -> DataFrame:
    """One row per id and two models that both scored it with the same label; ``a`` and ``b`` have their rows of ``known``.

    Copies of a row count once.  An id's rows are as many as there are models, so they are paired within one array.
    """
    own = known.groupBy("id").agg(F.collect_set(F.struct(*[name for name in known.columns if name != "id"])).alias("rows"))
    return own.select(F.explode("rows").alias("a"), "rows").select("a", F.explode("rows").alias("b")).where("a.model < b.model and a.label = b.label")


def places(pairs: DataFrame, models: list[str]) -> DataFrame:
    """Per model and score, how many ids of the other class it is ordered correctly against, ties half.

    ``place_1`` is for an id of class 1 and counts class-0 ids below the score,
    ``place_0`` class-1 ids above it.  Both are arrays with one number for each of
    ``models``, as only ids count that this model has scored, too.  A place that no id takes is null.
    """
    sides = F.inline(F.array(*[F.struct(F.col(f"{x}.model").alias("model"), F.col(f"{x}.score").alias("score"), F.col(f"{y}.model").alias("other")) for x, y in ("ab", "ba")]))
    ones, zeros = ([f"{name}_{at}" for at in range(len(models))] for name in ("ones", "zeros"))
    shared = [F.count_if((F.col("label") == label) & (F.col("other") == model)).alias(name) for label, names in ((1, ones), (0, zeros)) for name, model in zip(names, models)]
    counts = pairs.select(F.col("a.label").alias("label"), sides).groupBy("model", "score").agg(*shared)
    totals = running_totals(counts, ["model"], "score", [*ones, *zeros])
    taken = lambda names: F.exists(F.array(*names), lambda n: n > 0)
    return totals.select(
        "model", "score",
        F.when(taken(ones), F.array(*[F.col(f"{n}_to") - F.col(n) / 2 for n in zeros])).alias("place_1"),
        F.when(taken(zeros), F.array(*[F.col(f"{n}_all") - F.col(f"{n}_to") + F.col(n) / 2 for n in ones])).alias("place_0"),
    )


def _interval(name: str, difference: Column, error: Column) -> list[Column]:
    return [difference.alias(f"{name}_difference"), (difference - Z_95 * error).alias(f"{name}_low"), (difference + Z_95 * error).alias(f"{name}_high")]


def difference_intervals(scored: DataFrame) -> DataFrame:
    """95% intervals of the differences in accuracy and ROC area, for every two models with common ids.

    The area is the mean place of an id: the share of ids of the other class that
    it is ordered correctly against.  What is undefined, such as the area where one class is missing, is null.

    Each model's scores are ranked once, with a count for every other model, so
    ids are paired only after they have their places.  The models' names are read by the driver.
    """
    right = (F.col("prediction") == F.col("label")).cast("int").alias("right")
    known = scored.where(F.col("score").isNotNull() & ~F.isnan("score")).select("id", "model", "label", "score", right)
    models = [row.model for row in scored.select("model").where("model is not null").distinct().collect()] or [""]
    by_score = places(scored_pairs(known), models)
    place = F.when(F.col("label") == 1, F.col("place_1")).when(F.col("label") == 0, F.col("place_0"))
    placed = scored_pairs(known.join(by_score, ["model", "score"]).select(*known.columns, place.alias("place")))
    against = lambda x, y: F.get(f"{x}.place", F.array_position(F.lit(models), F.col(f"{y}.model")).cast("int") - 1)
    compared = placed.select(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), F.col("a.label").alias("label"),
        (F.col("a.right") - F.col("b.right")).alias("right_difference"), (against("a", "b") - against("b", "a")).alias("place_difference"),
    )
    one, zero = (F.when(F.col("label") == label, F.col("place_difference")) for label in (1, 0))
    sums = compared.groupBy(*PAIR).agg(
        F.count("*").alias("n"), F.avg("right_difference").alias("accuracy"), F.var_samp("right_difference").alias("accuracy_variance"),
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"),
        F.avg(one).alias("one"), F.var_samp(one).alias("one_variance"), F.var_samp(zero).alias("zero_variance"),
    )
    auc = ratio(F.col("one"), F.col("zeros"))
    accuracy_error = F.sqrt(F.col("accuracy_variance") / F.col("n"))
    auc_error = F.sqrt(ratio(F.col("one_variance"), F.col("ones") * F.col("zeros") ** 2) + ratio(F.col("zero_variance"), F.col("zeros") * F.col("ones") ** 2))
    return sums.select(*PAIR, "n", *_interval("accuracy", F.col("accuracy"), accuracy_error), *_interval("auc", auc, auc_error))


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does one classifier really beat another on the scored responses?"""
    return difference_intervals(read_table(spark, data_dir, SCORED))


# Reference SQL (DuckDB dialect): places by ranks within each pair, side and class.
MODEL_DIFFERENCE_INTERVALS_SQL = """
WITH s AS (SELECT DISTINCT id, model, label, score, (prediction = label)::INT AS hit FROM scored_responses WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT a.id, a.model AS model_a, b.model AS model_b, a.label, a.score AS score_a, b.score AS score_b, a.hit - b.hit AS hits
      FROM s a JOIN s b ON a.id = b.id AND a.label = b.label AND a.model < b.model),
r AS (SELECT *,
        (sum(1 - label) OVER (PARTITION BY model_a, model_b ORDER BY score_a RANGE UNBOUNDED PRECEDING)
          - sum(1 - label) OVER (PARTITION BY model_a, model_b, score_a) / 2) AS below_a,
        (sum(1 - label) OVER (PARTITION BY model_a, model_b ORDER BY score_b RANGE UNBOUNDED PRECEDING)
          - sum(1 - label) OVER (PARTITION BY model_a, model_b, score_b) / 2) AS below_b,
        (sum(label) OVER (PARTITION BY model_a, model_b ORDER BY score_a DESC RANGE UNBOUNDED PRECEDING)
          - sum(label) OVER (PARTITION BY model_a, model_b, score_a) / 2) AS above_a,
        (sum(label) OVER (PARTITION BY model_a, model_b ORDER BY score_b DESC RANGE UNBOUNDED PRECEDING)
          - sum(label) OVER (PARTITION BY model_a, model_b, score_b) / 2) AS above_b,
        sum(label) OVER (PARTITION BY model_a, model_b) AS n1, sum(1 - label) OVER (PARTITION BY model_a, model_b) AS n0 FROM p),
d AS (SELECT *, CASE WHEN label = 1 THEN (below_a - below_b) / nullif(n0, 0) END AS one, CASE WHEN label = 0 THEN (above_a - above_b) / nullif(n1, 0) END AS zero FROM r),
g AS (SELECT model_a, model_b, count(*) AS n, avg(hits) AS acc, sqrt(var_samp(hits) / count(*)) AS acc_error, avg(one) AS auc,
        sqrt(var_samp(one) / nullif(max(n1), 0) + var_samp(zero) / nullif(max(n0), 0)) AS auc_error FROM d GROUP BY model_a, model_b)
SELECT model_a, model_b, n, acc, acc - 1.96 * acc_error, acc + 1.96 * acc_error, auc, auc - 1.96 * auc_error, auc + 1.96 * auc_error FROM g
"""
