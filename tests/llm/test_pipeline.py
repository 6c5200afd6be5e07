"""The whole pipeline over small stored tables."""

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_drops_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = docs.count()
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(apply(spark, docs, root).toArrow(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() <= left
        docs, left = kept, kept.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == left
