"""Token tables, counts and packing against the tokenizers library."""

import functools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabml.llm import packing, token_table
from tabml.llm.token_counts import document_token_counts
from tabml.llm.tokens import PieceTable, count_tokens, tokenizer_file

# Invented texts with odd white space, scripts and the models' own special strings.
TEXTS = [
    None, "", " ", "plain words", "  two  spaces \n\n and\ttabs ", "Ünïcödé 中文 emoji 🙂 x", "a<|endoftext|>b <|startoftext|> c",
    "don't I'll  we've", "x" * 5000, "word " * 9000, "1234 5,678.90 %$#", " lead", "trail  ", "\u00a0hard\u2003space",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 5, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None)], "doc_id bigint, text string, ids string").repartition(3)


@functools.cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


def encoded(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def table(request):
    with open(tokenizer_file(request.param), encoding="utf-8") as file:
        table = PieceTable(file.read(), list)
    assert table.word_form  # words are looked up without the library's whole pipeline
    return request.param, table


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aBtsSé ßÉñªº'’,.\n\t1²_-$İσΣ\u0301\u00a0中", max_size=40), max_size=4))
def test_pieces_add_up_to_the_whole_text(table, texts):
    name, pieces = table
    for text, ids in zip(texts, pieces.values(texts)):
        assert sum(ids, []) == encoded(name, text)


def test_frequent_words_outlast_rare_ones():
    looked_up = []
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        table = PieceTable(file.read(), lambda ids: looked_up.append(ids) or ids, characters=400)
    rare = ["".join(chr(97 + int(digit)) for digit in str(1000 + i)) for i in range(500)]
    for word, ids in zip(rare, table.values(f"A frequent {word}" for word in rare)):
        assert sum(ids, []) == encoded("byte_bpe_50k.json", f"A frequent {word}")
    assert looked_up.count(encoded("byte_bpe_50k.json", " frequent")) == 1
    assert len(table.inner) + len(table.inner.older) < 200


def test_counts(docs):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        for row in count_tokens(docs, tokenizer_file(name)).collect():
            assert row.n_tokens == len(encoded(name, row.text)), row.text


def test_counts_of_supplied_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in document_token_counts(spark, small_dir).collect():
        n = len(encoded("byte_bpe_50k.json", texts[row.doc_id]))
        assert (row.n_tokens, row.over_limit, row.n_bytes) == (n, n > 512, len((texts[row.doc_id] or "").encode()))


def test_token_table_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "table")
    token_table.write_token_table(token_table.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2), path)
    got = sorted(token_table.read_token_table(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*encoded("byte_bpe_50k.json", text), 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_stored_ids_are_checked_without_unpacking_them(spark, docs, tmp_path, capsys):
    path = str(tmp_path / "table")
    token_table.write_token_table(token_table.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), 70_000), path)
    rows = token_table.read_token_table(spark, path).collect()
    assert all(row.ids[-1] == 70_000 and row.ids_crc32 == checksum(row.ids) for row in rows)
    token_table.read_token_table(spark, path).drop("ids").explain()
    plan = capsys.readouterr().out
    assert "crc32" in plan and "Python" not in plan


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packed_pieces_make_up_all_documents(docs, capacity):
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2, capacity)
    digests = {(r.sequence_id, r.offset): r.ids_crc32 for r in packing.piece_digests(pieces).collect()}
    rows = pieces.collect()
    assert all(digests[r.sequence_id, r.offset] == checksum(r.ids) and len(r.ids) == r.length for r in rows)
    want = sorted(i for r in docs.collect() for i in [*encoded("word_bpe_49k.json", r.text), 2])
    assert sorted(i for r in rows for i in r.ids) == want
    by_document, sequences = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in {r.doc_id: r.text for r in docs.collect()}.items():
        ids = [*encoded("word_bpe_49k.json", text), 2]
        assert all(r.ids == ids[r.start : r.start + r.length] and r.doc_tokens == len(ids) for r in by_document[doc_id])
    padding = 0
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in held)])
        assert [r.offset for r in held] == ends[:-1].tolist() and ends[-1] <= capacity
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else capacity - ends[-1]
    assert padding == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0
