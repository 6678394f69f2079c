"""Token ids and token counts of whole texts, by a model of the ``tokenizers`` library.

Natural text repeats its words, so the library is asked only once per worker
for each distinct *piece*: the text from one space that precedes a visible
character up to the next.  Such a space always opens a new pre-token, so the
pieces' ids, joined, are the ids of the whole text.  A text that holds one of
the model's added tokens (``<|endoftext|>`` and the like) is encoded whole, as
these tokens are cut out before pre-tokens are formed.
"""

from __future__ import annotations

import ctypes
import functools
import json
import os
import re
import sys
import threading
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_CHARACTERS = 4_000_000
IDLE_SECONDS = 3
BATCH_CHARACTERS = 1_000_000

_NEXT_PIECE = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")
_PROBE = "It's  two words,\n\n and 3 more; \t café 中文 x"

# A word of Latin letters that ends for certain: no combining accent, other script or contraction follows.
_LETTERS = [chr(i) for i in range(256) if chr(i).isalpha() and chr(i) not in "ªµº"]
_WORD = re.compile(rf"[{''.join(_LETTERS)}]+(?![A-Za-z'\x80-\U0010ffff])")
_PROBE_WORDS = ["The", "quick", "BROWN", "fox", "jumps", "Over", "lazy", "dogs", "xqzvkw", "Éàßüñ", "ÀÖØöøÿ"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file once and send it to all workers (about 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _Remembered(dict):
    """Values by text, each found when it is first asked for.

    ``renew`` drops what has not been asked for since the last call, so frequent texts stay.
    """

    def __init__(self, find: Callable[[str], object]):
        super().__init__()
        self.find, self.older, self.held = find, {}, 0

    def __missing__(self, text: str) -> object:
        value = self.older.get(text)
        if value is None:
            value = self.find(text)
        self[text] = value
        self.held += len(text)
        return value

    def renew(self) -> None:
        self.older, self.held = dict(self), 0
        self.clear()


class PieceTable:
    """What ``value`` makes of the ids of texts, remembered piece by piece.

    ``frequent`` holds values known beforehand for pieces that follow a space;
    they stay.  The worker's own finds are kept up to about ``characters``
    characters; those not met lately go first.
    """

    def __init__(self, spec: str, value: Callable[[list[int]], object], frequent: dict | None = None, characters: int = CACHE_CHARACTERS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spell = self.tokenizer.model.tokenize
        self.value = value
        self.characters = characters
        self.frequent = frequent or {}
        self.added = [token["content"] for token in json.loads(spec).get("added_tokens", [])]
        self.opening = _Remembered(lambda text: self.value(self._ids(text)))
        self.inner = _Remembered(self._inner_value)
        first, *rest = _NEXT_PIECE.split(_PROBE)
        by_piece = [i for piece in (first, *(" " + p for p in rest)) for i in self._ids(piece)]
        self.divisible = by_piece == self._ids(_PROBE)
        self.word_form = self._word_form()

    def _word_form(self) -> Callable[[str], str] | None:
        """How the model itself spells a word that follows a space; None where words are not pre-tokens of their own."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not self.divisible or splitter is None:
            return None
        spelled = lambda text: splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]
        mark = spelled(" x")[:-1]
        letters = str.maketrans({letter: spelled(" x" + letter)[len(mark) + 1 :] for letter in _LETTERS})
        form = lambda word: mark + word.translate(letters)
        tail = self._ids(",\n3")
        right = all(self._ids(f" {word},\n3") == [token.id for token in self.spell(form(word))] + tail for word in _PROBE_WORDS)
        return form if right else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _inner_value(self, piece: str) -> object:
        """The value of a piece that follows a space.

        Most new ones are a word, or a known word with a punctuation mark.  The
        model takes words directly, which costs a fraction of a whole encoding.
        """
        if piece in self.frequent:
            return self.frequent[piece]
        if not (self.word_form and piece.isascii() and piece.isalpha()):  # plain words need no search for their end
            word = self.word_form and _WORD.match(piece)
            if not word:
                return self.value(self._ids(" " + piece))
            end = word.end()
            if end < len(piece):
                return self.inner[piece[:end]] + self.opening[piece[end:]]
        return self.value([token.id for token in self.spell(self.word_form(piece))])

    def pieces(self, text: str) -> list[str]:
        """The text up to its second piece, then the other pieces without their leading space."""
        if not self.divisible or any(token in text for token in self.added):
            return [text]
        return _NEXT_PIECE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")

    def values(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text (null counts as empty) the values of its pieces, in order."""
        for text in texts:
            for table in (self.opening, self.inner):
                if table.held > self.characters // 2:
                    table.renew()
            opening, *pieces = self.pieces(text or "")
            yield [self.opening[opening], *map(self.inner.__getitem__, pieces)]


def small_batches(batches: Iterable[pa.RecordBatch], size: int = BATCH_CHARACTERS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, to bound what a task makes of them at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@functools.lru_cache(maxsize=1)
def _id_table(spec: str, characters: int) -> PieceTable:
    return PieceTable(spec, _packed, characters=characters)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark reuses its Python workers, and what one step has freed stays with the
    process otherwise, on top of what the next step needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def _forget_ids() -> None:
    _id_table.cache_clear()
    give_back_memory()


_forgetting = threading.Timer(0, _forget_ids)


def encoded_texts(spec: str, texts: Iterable[str | None], characters: int = CACHE_CHARACTERS) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers.

    The worker's table of pieces, of about ``characters`` characters, serves later tasks, too.  Spark keeps workers for
    other stages, so the table goes once none has used it for IDLE_SECONDS.
    """
    global _forgetting
    _forgetting.cancel()
    give_back_memory()
    try:
        yield from map(b"".join, _id_table(spec, characters).values(texts))
    finally:
        _forgetting = threading.Timer(IDLE_SECONDS, _forget_ids)
        _forgetting.daemon = True
        _forgetting.start()


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Encoded id sequences as one Arrow column of integer lists."""
    ends = [0]
    for ids in encoded:
        ends.append(ends[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def frequent_pieces(docs: DataFrame, text: str = "text", size: int = 50_000, per_task: int = 2_000) -> list[str]:
    """The pieces that most often follow a space, from counts over all texts.

    Every task counts its own pieces and passes on its ``per_task`` most
    frequent, so what is shuffled grows with the number of tasks and not with
    the number of pieces.  ``size`` bounds the result.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update((value or "").split(" ")[1:])
                if len(counts) > 400_000:
                    counts = Counter(dict(counts.most_common(100_000)))
        top = [(piece, n) for piece, n in counts.most_common(per_task) if piece and not re.search(r"\s", piece)]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    found = docs.select(text).mapInArrow(summary, "piece string, n bigint")
    best = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in best.collect()]


@functools.lru_cache(maxsize=1)
def _length_table(spec: str, lengths: Broadcast) -> PieceTable:
    return PieceTable(spec, len, lengths.value)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text.

    Two tiers answer a piece without the library: a compact table of the
    corpus's most frequent pieces, broadcast to all workers, and each worker's
    cache of what it has met besides.  No piece is shuffled for its count.
    Null texts count as empty and have 0 tokens; a column named ``output`` is replaced.
    """
    spark = docs.sparkSession
    spec = load_tokenizer(spark, tokenizer_path)
    frequent = frequent_pieces(docs, text)
    known = PieceTable(spec.value, len)
    lengths = spark.sparkContext.broadcast({piece: known.inner[piece] for piece in frequent})

    @F.arrow_udf("bigint")
    def length(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _length_table(spec.value, lengths)
        for column in columns:
            yield pa.array(map(sum, table.values(column.to_pylist())), pa.int64())

    return docs.withColumn(output, length(F.col(text)))
