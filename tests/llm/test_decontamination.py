"""Benchmark passages in documents against a comparison of all spans."""

import random
import re

from tabml.llm import decontamination as D

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(D.UPPER, D.LOWER)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(docs, items, span=D.SPAN):
    """The same result by looking for every span of every item in every document."""
    out = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            n = min(span, len(theirs))
            spans = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in spans:
                    hit |= set(range(i, i + n))
                    if item_id is not None:
                        ids.add(str(item_id))
        out.append((doc_id, len(own), len(hit), tuple(sorted(ids))))
    return sorted(out, key=repr)


def found(spark, docs, items):
    result = D.benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    rows = result.select("doc_id", "n_words", D.words_covered(result.passages).alias("n_hit"), "item_ids").collect()
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows), key=repr)


def made_up_tables():
    """Invented texts of few different words, so that spans often agree by chance or repeat."""
    rng = random.Random(3)
    text = lambda n, kinds=40: " ".join(rng.choice(["w", "É", "é", "7x"]) + str(rng.randrange(kinds)) for _ in range(n))
    items = [(i, text(rng.randint(1, 60))) for i in range(40)] + [(100 + n, "a " * n) for n in (1, 3, 9, 10, 25)]
    items += [(None, "an item without id that has more than ten words in it"), (7, None), (8, ""), (9, "?!"), items[2], (60, items[2][1])]
    docs = []
    for i in range(60):
        parts = [text(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            theirs = (items[rng.randrange(40)][1]).split()
            at = rng.randrange(len(theirs))
            parts += [" ".join(theirs[at : at + rng.choice([5, 9, 10, 11, 30])]).upper().replace("É", "é" if i % 9 == 0 else "É"), text(rng.randint(0, 20))]
        docs.append((i, ", ".join(parts)))
    docs += [(70, None), (71, ""), (72, "..."), (None, items[5][1]), (None, "other"), (73, "a " * 500), (74, "An item, without id -- that has MORE than ten words"), docs[1], docs[1]]
    return docs, items


def test_passages_equal_those_of_all_spans(spark):
    docs, items = made_up_tables()
    got, want = found(spark, docs, items), plain(docs, items)
    assert got == want
    assert 10 < sum(hit > 0 for _, _, hit, _ in got) < len(docs)


def test_empty_tables(spark):
    docs, items = made_up_tables()
    assert found(spark, [], items) == []
    assert found(spark, docs[:5], []) == plain(docs[:5], [])


def test_extra_columns_with_names_of_the_result(spark):
    docs = spark.createDataFrame([(1, "one two", "x", 5)], "doc_id bigint, text string, passages string, key int")
    items = spark.createDataFrame([("q", "Two", 3)], "item_id string, text string, span int")
    row = D.benchmark_passages(docs, items).collect()[0]
    assert (row.n_words, [tuple(p) for p in row.passages], row.item_ids) == (2, [(1, 1)], ["q"])


def test_no_python_workers_take_part(spark, small_dir):
    plan = D.contaminated_documents(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
