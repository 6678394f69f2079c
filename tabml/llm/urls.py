"""Allow or block web pages by their address.

Host rules decide where they apply.  The other addresses are judged by boosted
trees on lexical features, trained on the addresses that the rules label.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.boosting import fit_boosted
from tabml.llm.labelled import with_places
from tabml.llm.storage import saved
from tabml.sources.tables import read_table

TRAINING_URLS = 20_000
SUFFIX_BUCKETS = 4096
ADDED = ("host", "path", "rule", "verdict", "score")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts as the rule's does."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.pattern.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def with_address(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII capitals lowered) and ``path``; both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), _CAPITALS, _CAPITALS.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, _ADDRESS, 2)})


def matching_rule(rules: Sequence[Rule], value: str) -> Column:
    """``pattern`` or ``verdict`` of the longest rule that fits ``host`` and ``path``; null where none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        found = F.when(rule.fits(F.col("host"), F.col("path")), F.lit(getattr(rule, value))).otherwise(found)
    return found


def suffix_bucket(host: str, labels: int) -> int:
    """The bucket of a host's last labels."""
    return zlib.crc32(".".join(host.split(".")[-labels:]).encode()) % SUFFIX_BUCKETS


def url_features(url: str, host: str, path: str, common: np.ndarray) -> list[float]:
    """Lexical features; ``common`` tells by suffix bucket how common a suffix is."""
    size = max(1, len(url))
    query = url.partition("?")[2].partition("#")[0]
    counts = Counter(url)
    return [
        float(len(url)),
        float(len(host)),
        float(host.count(".")),
        float(len([part for part in path.split("/") if part])),
        sum(map(str.isdigit, url)) / size,
        sum(not c.isalnum() for c in url) / size,
        -sum(n / size * log2(n / size) for n in counts.values()),
        float(len([p for p in query.split("&") if p])),
        float("#" in url),
        float(url.startswith("https")),
        float(len(host.rpartition(".")[2])),
        float(common[suffix_bucket(host, 1)]),
        float(common[suffix_bucket(host, 2)]),
    ]


def suffix_levels(hosts: DataFrame) -> np.ndarray:
    """How common the last one and last two host labels are among all addresses, by bucket, in powers of two.

    The labels play no part in it: a suffix that one rule covers would else
    hand that rule's verdict to every other page below it.  The table's size is
    fixed, however many hosts there are.
    """
    buckets = [F.crc32(F.substring_index("host", ".", -n)) % SUFFIX_BUCKETS for n in (1, 2)]
    counts = np.zeros(SUFFIX_BUCKETS)
    for row in hosts.select(F.explode(F.array(*buckets)).alias("bucket")).groupBy("bucket").count().collect():
        counts[row.bucket] = row["count"]
    return np.round(np.log2((counts + 1) / (counts.sum() / 2 + 1)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, size: int = TRAINING_URLS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (how likely the trees hold blocking) to each page.

    The trees learn from at most ``size`` addresses, chosen by hash, to which a
    rule applies.  Null and malformed urls have empty host and path and are
    judged by the trees.  Columns of these names are replaced, all others kept.
    """
    kept = F.struct(*[name for name in pages.columns if name not in ADDED])
    judged = with_address(pages.select(kept.alias("page"), "url")).withColumns({"rule": matching_rule(rules, "pattern"), "ruled": matching_rule(rules, "verdict")})
    labelled = judged.where("ruled is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))
    common = suffix_levels(judged)

    @F.arrow_udf("array<double>")
    def features(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())
        return pa.array([url_features(url or "", host, path, common) for url, host, path in rows], pa.list_(pa.float64()))

    order = F.xxhash64("url")
    sample = saved(labelled.withColumn("order", order).orderBy("order", "url").limit(size), "labelled-urls")
    model = fit_boosted(with_places(sample).select("place", "label", F.lit(1.0).alias("weight"), features("url", "host", "path").alias("features")))
    scored = model.score(judged.withColumn("url_features", features("url", "host", "path")), "url_features")
    by_trees = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page.*", "host", "path", "rule", F.coalesce("ruled", by_trees).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
