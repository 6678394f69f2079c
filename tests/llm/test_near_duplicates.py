"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from tabml.llm import near_duplicates as N
from tabml.llm.frequencies import document_frequencies

WORDS = [f"w{i}" for i in range(3000)]


def made_up_documents():
    """Invented texts: unrelated ones, copies, copies with one changed word, and odd rows."""
    rng = random.Random(4)
    rows = []
    for at in range(60):
        words = rng.choices(WORDS, k=rng.randint(80, 300))
        rows.append((10 * at, " ".join(words)))
        if at % 3 == 0:
            for copy in range(1, 4):
                changed = list(words)
                changed[rng.randrange(len(words))] = "other"
                rows.append((10 * at + copy, " ".join(changed)))
        if at % 5 == 0:
            rows.append((10 * at + 7, " ".join(words)))
    odd = [(901, None), (902, None), (903, ""), (904, ""), (905, "two words"), (906, "two words"), (None, "two words"), (907, "x " * 30_000)]
    return rows + odd + rows[:3]


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id bigint, text string, group_id string")
    got = {r.doc_id: r.group_id for r in N.near_duplicate_groups(docs).collect()}
    rarity = N.rarity_weights(document_frequencies(docs.where("doc_id is not null"), lambda t: np.unique(N.shingles(t))).shares())
    texts = dict((i, t) for i, t in rows if i is not None)
    root = {i: i for i in texts}
    weighted = {i: N.weighted_shingles(t, rarity) for i, t in texts.items()}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            same = texts[a] is not None and texts[a] == texts[b]
            if same or N.weighted_jaccard(weighted[a], weighted[b]) >= N.SIMILARITY:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert got == {i: find(i) for i in ids}


def test_one_of_each_group_stays(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = {r.group_id for r in N.near_duplicate_groups(docs).collect()}
    kept = [r.doc_id for r in N.keep_one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(groups)
    assert kept.count(None) == 1


def test_other_texts_with_the_id_of_a_copy_stay(spark):
    """Invented texts: ids 5 and 7 stand on a copy and on an unrelated text each."""
    rng = random.Random(6)
    copied, near, one, two = (rng.choices(WORDS, k=150) for _ in range(4))
    rows = [(3, copied), (5, copied), (5, one), (6, near), (7, [*near[:-1], "changed"]), (7, two)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id bigint, text string")
    kept = sorted((r.doc_id, r.text) for r in N.keep_one_of_each(docs).collect())
    assert kept == sorted((i, " ".join(words)) for i, words in [(3, copied), (5, one), (6, near), (7, two)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert N.near_duplicate_groups(docs).count() == 0


def test_draws_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(2)
    shared, own, other = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (600, 100, 100))
    weigh = lambda found: np.where(found % np.uint64(3) == 0, 0.8, 1).astype(np.float32)
    one, two = (np.sort(np.concatenate([shared, x])) for x in (own, other))
    agreed = np.mean(N.draws(one, weigh(one)) == N.draws(two, weigh(two)))
    assert abs(agreed - N.weighted_jaccard((one, weigh(one)), (two, weigh(two)))) < 0.2


def made_up_shingles(groups, size, changed=5):
    """Invented shingles: in each group all rows share most of theirs."""
    rng = np.random.default_rng(9)
    found = [np.delete(base, rng.choice(100, changed, replace=False)) for base in rng.integers(1, 2**63, (groups, 100), dtype=np.uint64) for _ in range(size)]
    return found, [np.ones(len(own), np.float32) for own in found]


def test_each_group_is_joined_by_the_fewest_links():
    links = N.links_within(*made_up_shingles(groups=3, size=100), np.arange(300))
    assert all(a // 100 == b // 100 for a, b in links)
    assert len(links) == 3 * 99
    reached = {0, 100, 200}
    for _ in range(300):
        reached |= {x for link in links if reached & set(link) for x in link}
    assert reached == set(range(300))


def test_rows_of_one_group_need_no_link():
    shingles, weights = made_up_shingles(groups=1, size=50)
    assert len(N.links_within(shingles, weights, np.array([1] * 40 + [2] * 10))) == 1
    assert N.links_within(shingles, weights, np.ones(50, int)) == []


def test_bands_larger_than_a_block_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_TEXTS", 4)
    rng = random.Random(8)
    words = rng.choices(WORDS, k=200)
    rows = [(i, " ".join([*words[:i], f"changed{i}", *words[i + 1 :]])) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.group_id for r in N.near_duplicate_groups(docs).collect()} == {0}


def test_one_link_among_many_likely_pairs_is_found(spark, monkeypatch):
    """Invented texts: the last one looks like all 300 variants of a text, but is alike enough to one only."""
    monkeypatch.setattr(N, "BLOCK_TEXTS", 40)
    words = random.Random(5).choices(WORDS, k=800)

    def changed(places):
        return " ".join(f"new{at}" if at in places else word for at, word in enumerate(words))

    odd = set(range(0, 800, 42))
    rows = [(at, changed({2 * at + 101})) for at in range(300)]
    rows += [(300, changed(set(sorted(odd)[:4]))), (301, changed(odd))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.group_id for r in N.near_duplicate_groups(docs).collect()} == {0}


def test_all_texts_of_different_groups_meet(spark):
    members = spark.range(40).selectExpr("1L key", "id node", "if(id < 25, 0, id % 4) root", "xxhash64(id) order", "40L n", "10L blocks")
    blocks = {}
    for row in N.in_meeting_blocks(members).collect():
        blocks.setdefault(row.block, []).append((row.node, row.root))
    met = {(a, b) for rows in blocks.values() for a, x in rows for b, y in rows if x != y}
    root = lambda node: 0 if node < 25 else node % 4
    assert met == {(a, b) for a in range(40) for b in range(40) if root(a) != root(b)}
