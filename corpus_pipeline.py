"""From raw documents to packed training sequences, in five stages.

Each stage gets what the stage before it kept, as a table that was written and
read back, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.llm.mixing import mix_documents
from tabml.llm.near_duplicates import keep_one_of_each
from tabml.llm.packing import pack_documents, piece_digests
from tabml.llm.quality import keep_good_texts
from tabml.llm.storage import saved
from tabml.llm.tokens import tokenizer_file
from tabml.llm.toxicity import drop_toxic_texts
from tabml.sources.tables import read_table

END_ID = 2


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic_texts(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target share asks for."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences: one row for each piece of a document."""
    return piece_digests(pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID))


STAGES = [
    ("keep_quality", keep_quality),
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
