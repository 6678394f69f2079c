"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from tabml.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, top):
    """The same result from counts of every phrase, one language at a time."""
    out = []
    for lang in {d[0] or "und" for d in docs}:
        counts, n = Counter(), 0
        for own, text in docs:
            if (own or "und") != lang:
                continue
            for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        found = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = any(b >= a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, b in counts.items() if b >= a)
            if not inside:
                score, _, l, r = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_texts():
    """Invented texts with a few fixed phrases in them."""
    rng = random.Random(5)
    phrases = ["Straße nach Norden", "as soon as possible", "a a a a", "new york\tcity", "x  é ß", "one.two"]
    docs = []
    for i in range(150):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice("abcdef") + rng.choice(["", "!", ",", "\n", "\x1f", "É"]) for _ in range(rng.randrange(40))]
        docs.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "  ", "\t"]).join(parts)))
    return docs + [("en", None), (None, ""), ("fr", None), ("de", " . , "), ("en", "a " * 3000), docs[0], docs[0]]


def test_collocations_equal_those_of_all_counts(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, a int, phrase string").repartition(5)
    got = sorted(tuple(row) for row in C.collocations(frame, least=8, top=50).collect())
    assert got == plain(docs, 8, 50)
    assert len(got) > 40


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 2**32, 900_000), np.repeat(np.arange(300), 100)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = C.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*C.summed(part, np.ones(len(part), np.int64)))
    kept = summary.frequent(100)
    assert 0 < summary.taken < 100
    assert set(range(300)) <= set(kept.tolist())
    assert len(kept) <= summary.capacity
