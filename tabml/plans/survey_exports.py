"""Jobs on newly arrived CSV exports: scoring them, comparing them with the survey, and reporting on them."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import all_of, c
from tabml.operators.drift import distribution_distances
from tabml.operators.features import Preparation
from tabml.plans.classifiers import compare_classifiers, fit_on_train
from tabml.plans.report import read_report, report_sink
from tabml.plans.survey_features import prepare_survey, survey
from tabml.plans.survey_ingest import ingest, quarantine, typed_survey, write_outcomes
from tabml.plans.survey_schema import CSV_LINES, FEATURES
from tabml.session import fresh_folder
from tabml.sources.tables import read_table
from tabml.sources.versioned import is_committed

log = logging.getLogger(__name__)


def save_satisfaction_model(answers: DataFrame, path: str) -> None:
    """Fit logistic regression on the survey's training rows and save it in the new folder ``path``.

    Scaling bounds, class names and coefficients are one ``PipelineModel``, so
    whoever loads it needs nothing else to score raw features.
    """
    prepared = prepare_survey(answers)
    model = fit_on_train(prepared, ["logistic_regression"])["logistic_regression"]
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=prepared.labels)
    scaling = Preparation("class", prepared.labels, prepared.bounds).scaling_stages()
    PipelineModel([*scaling, model, names]).write().save(path)


def score_satisfaction(answers: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """``keep`` with ``satisfied_probability`` and ``prediction`` by the model saved in ``path``.

    Both are null where a feature is missing.  A stored label plays no part.
    """
    model = PipelineModel.load(path)
    satisfied = model.stages[-1].getLabels().index("satisfied")
    features = answers.select(*[c(name) for name in dict.fromkeys([*keep, *FEATURES])])
    complete = all_of([c(name).isNotNull() for name in FEATURES])
    probability = F.when(complete, vector_to_array("probability")[satisfied])
    scored = model.transform(features).select(*[c(name) for name in keep], probability.alias("satisfied_probability"))
    return scored.withColumn("prediction", F.when(F.col("satisfied_probability") > 0.5, "satisfied").when(F.col("satisfied_probability").isNotNull(), "dissatisfied"))


def export_satisfaction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each respondent of the new exports is satisfied, by a model trained on the survey, saved and loaded again."""
    path = fresh_folder(spark, "satisfaction-model")
    save_satisfaction_model(survey(spark, data_dir), path)
    return score_satisfaction(typed_survey(spark, ingest(spark, data_dir)), path, ["file_name", "line_no", "id"])


def export_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the new exports' values are from the survey's."""
    exports = typed_survey(spark, ingest(spark, data_dir))
    distances = distribution_distances(survey(spark, data_dir), exports, FEATURES)
    return distances.toDF("feature", "n_survey", "n_exports", "null_share_survey", "null_share_exports", "distance")


def exports_to_report(lines: DataFrame, folder: str) -> DataFrame:
    """Raw export lines to the classifier report, in steps that each leave a table below ``folder``.

    The lines are parsed into the typed survey table, invalid ones are set apart
    with a reason, the table is profiled and previewed, four classifiers are
    trained and tested on it, and the report is written.  Called again with the same folder, the job goes
    on after the last step that was finished.  Respondents without an id are left out.
    """
    spark = lines.sparkSession
    table, report = f"{folder}/survey", f"{folder}/report"
    if not is_committed(spark, table):
        write_outcomes(lines, table)
    log.info("lines set apart, by reason: %s", quarantine(spark, table).groupBy("reason").count().collect())
    try:
        return read_report(spark, report)
    except FileNotFoundError:
        answers = typed_survey(spark, table).where("id is not null")
        report_sink(compare_classifiers(answers).report, report)
    return read_report(spark, report)


def survey_exports_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier report on the raw exports alone, from parsing to the written report."""
    return exports_to_report(read_table(spark, data_dir, CSV_LINES), fresh_folder(spark, "survey_exports_to_report"))


# Reference SQL (DuckDB dialect), over the exports' parsed lines.
def _drift_sql() -> str:
    from tabml.plans.survey_ingest import SURVEY_CSV_INGEST_SQL

    def one(name: str) -> str:
        side = lambda table: f"(SELECT count({name}) AS n, count(*) AS rows FROM {table})"
        return (
            f"SELECT '{name}' AS feature, s.n AS n_survey, e.n AS n_exports, (s.rows - s.n) / nullif(s.rows, 0)::DOUBLE AS null_share_survey, "
            f"(e.rows - e.n) / nullif(e.rows, 0)::DOUBLE AS null_share_exports, "
            f"(SELECT max(abs(a - b)) FROM (SELECT sum(p) OVER w / nullif(s.n, 0)::DOUBLE AS a, sum(q) OVER w / nullif(e.n, 0)::DOUBLE AS b FROM "
            f"(SELECT v, sum(p) AS p, sum(q) AS q FROM (SELECT {name} AS v, 1 AS p, 0 AS q FROM passenger_survey UNION ALL SELECT {name}, 0, 1 FROM exports) "
            f"WHERE v IS NOT NULL GROUP BY v) WINDOW w AS (ORDER BY v))) AS distance FROM {side('passenger_survey')} s, {side('exports')} e"
        )

    return f"WITH exports AS ({SURVEY_CSV_INGEST_SQL}) " + " UNION ALL ".join(map(one, FEATURES))


EXPORT_DRIFT_CHECK_SQL = _drift_sql()
