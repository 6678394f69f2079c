"""Find passages of benchmark items in training documents by winnowing.

Every span of ``span`` words has a fingerprint: the smallest hash among the
runs of half that many words inside it.  Neighbouring spans mostly share
theirs, so a text keeps few of them, yet a passage of ``span`` words that
stands in a document and in an item gives both the same one.  Documents and
items are joined on fingerprints; a match is then extended to the spans that
it may stand for, and these are compared word by word.

Items shorter than ``span`` words must occur whole.  Each length that occurs
among them gets fingerprints of its own, so the guarantee holds for them too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.storage import saved
from tabml.sources.tables import read_table

SPAN = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for null."""
    found = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    return F.transform(found, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, UPPER, LOWER)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is not computed again each time that ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def span_fingerprints(hashes: Column, span: int) -> Column:
    """For each run of ``span`` words its fingerprint, from the words' hashes.

    The upper 32 bits are the hash, the lower ones say at which word it stands.
    Of equal hashes in a span the first counts, in any text.
    """
    length = (span + 1) // 2
    within = span - length + 1

    def hashed(at: Column) -> Column:
        run = F.hash(F.lit(span), *[F.get(hashes, at + i) for i in range(length)])
        return F.shiftleft(run.cast("bigint"), 32) + at

    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - length), hashed)
    least = computed_once(runs, lambda r: F.transform(F.sequence(F.lit(1), F.size(r) - within + 1), lambda at: F.array_min(F.slice(r, at, within))))
    return F.when(F.size(hashes) >= span, least).otherwise(F.array().cast("array<bigint>"))


def _hash_of(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, 32).cast("int")


def item_windows(items: DataFrame, span: int = SPAN) -> DataFrame:
    """``item_id``, ``span``, ``window`` (its words, joined) and ``fingerprint`` of every span of every item.

    An item of fewer words is one span, an item without words has none.
    """
    split = items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("words"))
    split = split.withColumn("span", F.least(F.size("words"), F.lit(span))).where("span > 0")
    hashes = F.transform("words", lambda w: F.xxhash64(w))

    def by_length(h: Column) -> Column:
        return F.coalesce(*[F.when(F.col("span") == n, span_fingerprints(h, n)) for n in range(1, span + 1)])

    of_length = computed_once(hashes, by_length)
    each = saved(split.withColumn("fingerprints", of_length), "item-words").select("item_id", "span", "words", F.posexplode("fingerprints").alias("at", "fingerprint"))
    return each.select("item_id", "span", F.array_join(F.slice("words", F.col("at") + 1, F.col("span")), " ").alias("window"), _hash_of(F.col("fingerprint")).alias("fingerprint"))


def benchmark_passages(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """For every document the benchmark passages in it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Returns ``doc_id``, ``n_words``, ``passages`` (an array
    of ``at``, the first word from 0, and ``span``, the number of words) and ``item_ids``
    (distinct, sorted as text), one row per row of ``docs``.  Both arrays are empty
    where nothing is found, as in null and empty texts.  Repeated items count
    once; an item without an id marks passages but is not listed.
    """
    windows = saved(item_windows(items, span), "item-windows")
    spans = [row.span for row in windows.select("span").distinct().collect()]  # at most ``span`` numbers
    # Rows that share id and text are the same to every step below.
    key = F.xxhash64("doc_id", "text").alias("key")

    def distinct_fingerprints(hashes: Column) -> Column:
        return F.flatten(F.array(*[F.array_distinct(span_fingerprints(hashes, n)) for n in spans])) if spans else F.array().cast("array<bigint>")

    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    marks = computed_once(hashes, lambda h: F.struct(F.size(h).alias("n_words"), distinct_fingerprints(h).alias("fingerprints")))
    marked = saved(docs.select("doc_id", key, marks.alias("marks")).select("doc_id", "key", "marks.*"), "document-fingerprints")

    own = marked.select("key", F.explode("fingerprints").alias("mark")).select("key", _hash_of(F.col("mark")).alias("fingerprint"), F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("at"))
    shared = own.join(windows.select("fingerprint", "span").distinct(), "fingerprint")
    matches = saved(shared.groupBy("key").agg(F.collect_set(F.struct("span", "at")).alias("matches")), "fingerprint-matches")

    # A run of words that is the smallest in a span starts in the first half of that span.
    def extended(match: Column) -> Column:
        starts = F.sequence(F.greatest(match["at"] - F.floor(match["span"] / 2).cast("int"), F.lit(0)), match["at"])
        return F.transform(starts, lambda at: F.struct(at.alias("at"), match["span"].alias("span")))

    texts = docs.select(key, "text").join(matches, "key").select("key", "matches", words(F.col("text")).alias("words"))
    places = F.array_distinct(F.flatten(F.transform("matches", extended)))
    candidates = computed_once(F.col("words"), lambda w: F.transform(places, lambda p: F.struct(p["at"].alias("at"), p["span"].alias("span"), F.array_join(F.slice(w, p["at"] + 1, p["span"]), " ").alias("window"))))
    spelled = texts.select("key", F.inline(candidates))
    holders = windows.groupBy("span", "window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = spelled.join(holders, ["span", "window"]).groupBy("key").agg(F.sort_array(F.collect_set(F.struct("at", "span"))).alias("passages"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    empty = {"passages": F.array().cast("array<struct<at:int,span:int>>"), "item_ids": F.array().cast("array<string>")}
    joined = marked.select("doc_id", "key", "n_words").join(found, "key", "left")
    return joined.select("doc_id", "n_words", *[F.coalesce(F.col(name), value).alias(name) for name, value in empty.items()])


def words_covered(passages: Column) -> Column:
    """How many words lie in at least one of the passages, which are sorted by where they start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(so_far: Column, passage: Column) -> Column:
        end = F.greatest(so_far["end"], passage["at"] + passage["span"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], F.least(passage["at"], end))).alias("n"))

    return F.aggregate(passages, start, add, lambda so_far: so_far["n"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which items."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = words_covered(F.col("passages")).cast("bigint")
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
