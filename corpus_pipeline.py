"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept.  ``run`` applies the stages to the stored documents and writes
each result to the shared work folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import decontamination, line_dedup, near_duplicates, packing, queries, site_quality
from voltaic.llm.sized import sized
from voltaic.operators.materialize import stage
from voltaic.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in ``ids``, which is stored first so that the join can be chosen by its size."""
    return docs.join(sized(stage(ids.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    verdicts = site_quality.classify(docs, queries.quality_models(spark, sf_dir), host_col="source", path_col="lang")
    return without(docs, verdicts.where("rejected"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return line_dedup.delete_repeated(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_duplicates.near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return without(docs, decontamination.find_items(docs, items))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality", drop_poor),
    ("line_dedup", delete_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
