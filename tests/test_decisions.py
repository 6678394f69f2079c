"""Jobs that support decisions: stored table, gains from data and columns, model differences, drivers by segment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.functions import columns
from tabml.plans import model_differences, survey_store
from tabml.plans.survey_features import survey
from tabml.plans.survey_ingest import ingest, typed_survey
from tabml.session import fresh_folder
from tabml.sources.tables import read_table

from duck import assert_same, rows


@pytest.mark.parametrize("cut_off", ["2025-10-01T00:00:00Z", "2025-04-01T00:00:00Z"])
def test_stored_table_does_not_depend_on_the_cut_off(spark, odd_dir, cut_off):
    assert_same(survey_store.survey_exports_merge(spark, odd_dir, cut_off), survey_store.SURVEY_EXPORTS_MERGE_SQL, odd_dir)


def test_exports_may_come_one_by_one_and_again(spark, small_dir):
    fields, columns = read_table(spark, small_dir, "survey_fields"), survey(spark, small_dir).columns
    exports = typed_survey(spark, ingest(spark, small_dir))
    # Made-up clash: the ids of each file are few, so respondents answer in several files.
    exports = exports.withColumn("id", F.col("id") % 50).withColumn("file_name", F.concat("file_name", (F.col("line_no") % 3).cast("string"))).cache()
    names = sorted(r.file_name for r in exports.select("file_name").distinct().collect())
    folders = [fresh_folder(spark, "test-store") for _ in range(2)]
    for name in names:
        survey_store.merge_delivery(survey_store.clean_exports(exports.where(F.col("file_name") == name), fields, columns), folders[0])
    for _ in range(2):
        survey_store.merge_delivery(survey_store.clean_exports(exports, fields, columns), folders[1])
    one, other = (rows(survey_store.stored_table(spark, folder).collect()) for folder in folders)
    assert len(names) > 2 and one == other and len(one) == exports.where("id is not null").select("id").distinct().count()


def test_a_delivery_is_worked_out_once(spark):
    folder, seen = fresh_folder(spark, "test-store"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    for first in (0, 50):
        survey_store.merge_delivery(spark.range(first, first + 100).mapInArrow(counted, "id bigint"), folder)
    assert sorted(r.id for r in survey_store.stored_table(spark, folder).collect()) == list(range(150))
    assert seen.value == 200


def test_merge_keeps_rows_without_id_and_repeated_ones(spark):
    folder = fresh_folder(spark, "test-store")
    survey_store.merge_delivery(spark.createDataFrame([(None, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"), (3, "b")], "id int, v string"), folder)
    survey_store.merge_delivery(spark.createDataFrame([("c", None), ("c", 2), (None, 4), ("c", 4)], "v string, id bigint"), folder)
    survey_store.merge_delivery(spark.createDataFrame([], "id bigint, v string"), folder)
    table = survey_store.stored_table(spark, folder)
    assert table.dtypes == [("id", "bigint"), ("v", "string")]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, [(None, "a"), (None, "c"), (1, "a"), (2, "c"), (3, "a"), (3, "b"), (4, None), (4, "c")]))


def test_a_merge_lost_halfway_leaves_the_table(spark, monkeypatch):
    folder = fresh_folder(spark, "test-store")
    survey_store.merge_delivery(spark.range(3), folder)
    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.readwriter.DataFrameWriter.mode", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            survey_store.merge_delivery(spark.range(5, 7), folder)
    assert survey_store.stored_table(spark, folder).count() == 3
    survey_store.merge_delivery(spark.range(5, 7), folder)
    assert survey_store.stored_table(spark, folder).count() == 5


def test_intervals_match_reference_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(model_differences.model_difference_intervals(spark, folder), model_differences.MODEL_DIFFERENCE_INTERVALS_SQL, folder)


def test_undefined_intervals_are_null(spark):
    schema = "id bigint, model string, label double, prediction double, score double"
    scored = spark.createDataFrame([(1, "a", 1.0, 1.0, 0.9), (1, "b", 1.0, 0.0, 0.2), (2, "a", 1.0, 1.0, None), (2, "b", 1.0, 1.0, 0.7)], schema)
    assert [tuple(r) for r in model_differences.difference_intervals(scored).collect()] == [("a", "b", 1, 1.0, None, None, None, None, None)]
    assert model_differences.difference_intervals(scored.limit(0)).isEmpty()


def test_scores_are_ranked_once_per_model(spark, monkeypatch):
    ranked, running_totals = [], model_differences.running_totals
    monkeypatch.setattr(model_differences, "running_totals", lambda counts, *rest: ranked.append(counts.count()) or running_totals(counts, *rest))
    rows = [(i, model, float(i % 2), 1.0, i * step % 101 / 101) for i in range(100) for step, model in enumerate("abcde", 3)]
    found = model_differences.difference_intervals(spark.createDataFrame(rows, "id bigint, model string, label double, prediction double, score double"))
    assert found.count() == 10 and ranked == [500]


def test_intervals_of_odd_rows(spark):
    """Copies count once; a second score of the same model, other labels and rows without an id take part."""
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "a", 1.0, 1.0, 0.9), (1, "b", 1.0, 0.0, 0.2), (1, "c", 0.0, 0.0, 0.1), (2, "a", 0.0, 0.0, 0.2), (2, "b", 0.0, 1.0, 0.7), (2, "b", 0.0, 1.0, 0.7),
        (2, "c", 0.0, 0.0, nan), (3, "a", 1.0, 0.0, 0.2), (3, "a", 1.0, 1.0, 0.6), (3, "b", 1.0, 1.0, 0.7), (3, "c", 1.0, None, 0.3), (None, "a", 0.0, 0.0, -0.0),
        (None, "b", 0.0, 0.0, 0.0), (None, "b", 0.0, 0.0, 0.1), (None, "a", 1.0, 1.0, inf), (None, "b", 1.0, 1.0, 0.2), (4, "a", 2.0, 1.0, 0.5), (4, "b", 2.0, 2.0, 0.5),
        (5, "a", None, 1.0, 0.5), (5, "b", None, 1.0, 0.5), (6, None, 1.0, 1.0, 0.5), (6, "b", 1.0, 1.0, 0.4), (7, "d", 1.0, 1.0, None),
        (8, "a", 0.0, 1.0, 0.2), (8, "b", 0.0, 0.0, 0.2), (8, "c", 0.0, 0.0, 0.2),
    ]
    found = model_differences.difference_intervals(spark.createDataFrame(rows, "id bigint, model string, label double, prediction double, score double"))
    close = lambda *numbers: pytest.approx(numbers, abs=1e-9)
    ab, ac, bc = sorted(map(tuple, found.collect()))
    assert ab[:3] == ("a", "b", 9) and ab[3:] == close(-1 / 9, -0.6218452716, 0.3996230494, 0.1875, -0.1867436818, 0.5617436818)
    assert (ac, bc) == (("a", "c", 3, -1.0, None, None, -0.25, None, None), ("b", "c", 2, 0.0, None, None, 0.0, None, None))


def bayes_accuracy(x, y, train, test):
    """Accuracy of multinomial naive Bayes with smoothing 1, by its formulas; ``x`` is scaled already."""
    own = [x[train & (y == k)] for k in (0, 1)]
    score = [np.log((len(o) + 1) / (train.sum() + 2)) + x[test] @ np.log((o.sum(0) + 1) / (o.sum() + x.shape[1])) for o in own]
    return ((score[1] > score[0]) == (y[test] == 1)).mean()


def scaled(x, train):
    low, high = x[train].min(0), x[train].max(0)
    return np.clip((x - low) / (high - low), 0, 1)
