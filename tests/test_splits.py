"""Properties of the keyed and random splits."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabml.functions.columns import keyed_split
from tabml.operators import features as FE


@settings(max_examples=15, deadline=None)
@given(ids=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=40), parts=st.integers(1, 7))
def test_keyed_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    a = {r["id"]: r["s"] for r in df.select("id", keyed_split(F.col("id"), 13156123).alias("s")).collect()}
    b = {
        r["id"]: r["s"]
        for r in df.repartition(parts).select("id", keyed_split(F.col("id"), 13156123).alias("s")).collect()
    }
    assert a == b


def test_keyed_split_known_values(spark):
    import hashlib

    df = spark.range(0, 500).withColumnRenamed("id", "id")
    got = {r["id"]: r["s"] for r in df.select("id", keyed_split(F.col("id"), 13156123).alias("s")).collect()}
    for i, s in got.items():
        h = int(hashlib.md5(f"13156123:{i}".encode()).hexdigest()[:8], 16)
        assert s == ("train" if h % 10000 < 8000 else "test")


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "row")
    tagged = FE.label_random_split(df, (0.8, 0.2), 13156123).collect()
    rows = [r["row"] for r in tagged]
    assert sorted(rows) == list(range(2000))
    n_train = sum(1 for r in tagged if r["split"] == "train")
    assert abs(n_train - 1600) <= 4 * (0.16 * 2000) ** 0.5


def test_keyed_split_keeps_a_respondent_on_one_side(spark, medium_dir):
    from tabml.plans.survey_features import keyed_train_test_split

    df = keyed_train_test_split(spark, medium_dir)
    assert df.groupBy("id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0


def test_train_test_split_by_key_and_at_random(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "key").withColumn("v", F.col("key") % 7)
    train, test = FE.train_test_split(df, (0.8, 0.2), 13156123, key="key")
    a = {r["key"] for r in train.collect()}
    b = {r["key"] for r in test.collect()}
    assert not a & b and len(a | b) == 3000
    again, _ = FE.train_test_split(df.repartition(5), (0.8, 0.2), 13156123, key="key")
    assert {r["key"] for r in again.collect()} == a
    rtrain, rtest = FE.train_test_split(df, (0.8, 0.2), 13156123)
    ra = {r["key"] for r in rtrain.collect()}
    rb = {r["key"] for r in rtest.collect()}
    assert not ra & rb and len(ra | rb) == 3000
