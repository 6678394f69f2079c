"""A Parquet table of token ids that can be read in part.

Rows stand in ascending ``doc_id`` order over the part files.  A document's ids
are one binary value of little-endian unsigned 32-bit integers: compressed it is
about as small as an integer list, and no step has to handle single ids.  The
numbers that describe a document are delta-encoded columns of their own.  Small
row groups and pages with a page index let a reader fetch one range of
documents, or the metadata alone, without touching the other ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml.llm.tokens import encoded_texts, id_lists, load_tokenizer, small_batches, tokenizer_file
from tabml.session import fresh_folder
from tabml.sources.tables import read_table

SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens int, ids binary"
ROW_GROUP_BYTES = 32 * 2**20
PAGE_BYTES = 256 * 2**10
REMEMBERED_CHARACTERS = 8_000_000  # of words whose ids a worker keeps; a task holds little else


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode whole texts in ascending ``doc_id`` order; ``end_id`` closes each document.

    ``shard_start`` counts the ids before a document in its own task.  A null
    text is an empty document.  Rows with the same or a null ``doc_id`` (nulls
    first) are documents of their own, ordered by their text.
    """
    spec = load_tokenizer(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in small_batches(batches):
            encoded = [ids + end for ids in encoded_texts(spec.value, batch.column("text").to_pylist(), REMEMBERED_CHARACTERS)]
            lengths = [len(ids) // 4 for ids in encoded]
            starts = []
            for n in lengths:
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("shard"), pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(encoded, pa.binary())],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"],
            )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SCHEMA)


def write_token_table(encoded: DataFrame, path: str) -> None:
    """Write encoded documents to a new folder, one file for each task."""
    writer = encoded.write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
    writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
    writer.option("parquet.enable.dictionary", "false").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table: doc_id, start (ids of all documents before it), n_tokens, ids as a list and the stored ids' unsigned CRC-32.

    Only one row per part file is summed up for the starts; columns that are not used are not read.
    """

    @F.arrow_udf("array<int>")
    def as_list(ids: pa.Array) -> pa.Array:
        return id_lists(ids.to_pylist())

    table = spark.read.schema(SCHEMA).parquet(path)
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return table.join(F.broadcast(bases), "shard").select(
        "doc_id",
        (F.col("base") + F.col("shard_start")).alias("start"),
        F.col("n_tokens").cast("bigint").alias("n_tokens"),
        as_list("ids").alias("ids"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_token_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as a token table and list, from its files, where each document lies and its ids' checksum."""
    path = fresh_folder(spark, "token-table")
    docs = read_table(spark, data_dir, "documents")
    write_token_table(encode_documents(docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"), end_id), path)
    return read_token_table(spark, path).drop("ids")
