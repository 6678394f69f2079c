"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids
        assert name == "pack" or docs.columns == columns
        ids = kept
