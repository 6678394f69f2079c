"""Gradient-boosted trees with calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.storage import saved

FEW_ROWS = 32


@dataclass
class BoostedScorer:
    """Trees and the isotonic curve that turns their output into a probability.

    Without both labels in training there are no trees and every row gets ``share``.
    """

    share: float
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None

    def score(self, frame: DataFrame, features: str) -> DataFrame:
        """Replace the array column ``features`` by ``score``; other columns are kept."""
        if self.trees is None:
            return frame.withColumn("score", F.lit(self.share)).drop(features)
        row = frame.select(F.struct(*[c for c in frame.columns if c not in (features, "score")]).alias("row"), array_to_vector(features).alias("features"))
        raw = self.trees.transform(row).withColumn("raw", vector_to_array("probability")[1])
        return self.curve.transform(raw).select("row.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_boosted(rows: DataFrame, trees: int = 20, depth: int = 4, seed: int = 3) -> BoostedScorer:
    """Fit on ``features`` (array of doubles), ``label`` (0.0 or 1.0), ``place`` (number within the label) and ``weight``.

    Every fourth row of each label is kept from the trees and fits the
    calibration, which counts rows by weight.  Of a label with fewer than
    FEW_ROWS a quarter says too little, so the calibration then uses all rows.
    """
    rows = saved(rows.select("features", "label", "place", "weight"), "training-features")
    counts = {row.label: (row.n, row.weight) for row in rows.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    if len(counts) < 2:
        return BoostedScorer(max(counts, default=0.0))
    fewest = min(n for n, _ in counts.values())
    calibrates = F.col("place") % 4 == 3
    ready = rows.withColumn("features", array_to_vector("features"))
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=max(1, min(5, fewest // 4)), seed=seed, maxMemoryInMB=64)
    model = booster.fit(ready.where(~calibrates).select("features", "label"))
    judged = ready if fewest < FEW_ROWS else ready.where(calibrates)
    raw = model.transform(judged).select(vector_to_array("probability")[1].alias("raw"), "label", "weight")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(raw)
    return BoostedScorer(counts[1.0][1] / sum(weight for _, weight in counts.values()), model, curve)
