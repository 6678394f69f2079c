"""Hypothesis properties of scaling and the confusion-matrix metrics."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tabml.operators import features as FE
from tabml.operators import metrics as M

values = st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None)
@given(xs=values)
def test_scaling_keeps_order_and_range(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x int")
    got = {r["i"]: r["x_s"] for r in FE.minmax_scale(df, ["x"]).collect()}
    present = [(x, got[i]) for i, x in enumerate(xs) if x is not None]
    assert all(got[i] is None for i, x in enumerate(xs) if x is None)
    for (a, sa) in present:
        assert 0.0 <= sa <= 1.0
        for (b, sb) in present:
            if a < b:
                assert sa < sb
            if a == b:
                assert sa == sb


pairs = st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.sampled_from([0.0, 1.0]), st.sampled_from([0.0, 1.0])), min_size=1, max_size=60)


@settings(max_examples=20, deadline=None)
@given(rows=pairs)
def test_cells_sum_to_rows_and_weighted_recall_is_accuracy(spark, rows):
    df = spark.createDataFrame(rows, "model string, label double, prediction double")
    cells = M.confusion_matrix(df).collect()
    for model in {r[0] for r in rows}:
        assert sum(c["n"] for c in cells if c["model"] == model) == sum(1 for r in rows if r[0] == model)
        assert len([c for c in cells if c["model"] == model]) == 4
    counts = M.binary_counts(df)
    acc = {r["model"]: r["accuracy"] for r in M.accuracy(counts).collect()}
    rec = {r["model"]: r["weighted_recall"] for r in M.weighted_recall(counts).collect()}
    for model, a in acc.items():
        assert abs(a - rec[model]) < 1e-12
        want = sum(1 for r in rows if r[0] == model and r[1] == r[2]) / sum(1 for r in rows if r[0] == model)
        assert abs(a - want) < 1e-12
