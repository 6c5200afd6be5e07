"""Jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import (
    best_fit,
    collocations,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    secret_scan,
    site_quality,
    vector_search,
    warc,
    whitening,
)
from voltaic.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best inner products for every 50th embedding against all others."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, with the error of their covariance."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    error = whitening.identity_error(vectors, model)
    return whitening.whiten(vectors, model).withColumnRenamed("id", "vec_id").withColumn("identity_error", F.lit(error))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    pages = warc.with_revisits(read_table(spark, root, "pages"))
    return warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose id has remainder 2 under crc32 and 4 are held out of training.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 4096 ids."""
    return packing.pack(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_path())


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed whole into as few sequences of 2048 ids as possible."""
    return best_fit.pack(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_path())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = secret_scan.scan(read_table(spark, root, "documents", ["doc_id", "text"]))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id",
        *[F.size(of(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES],
        F.sha2(secret_scan.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("found")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share three quarters of their shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    items = decontamination.split_items(read_table(spark, root, "benchmark"))
    return decontamination.find_items(read_table(spark, root, "documents", ["doc_id", "text"]), items)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return line_dedup.delete_repeated(read_table(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases whose words keep together most."""
    return collocations.collocations(read_table(spark, root, "documents", ["text", "lang"]))


def quality_models(spark: SparkSession, root: str) -> list[site_quality.TextModel]:
    """Text models fitted on the labelled documents."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return site_quality.train(docs.join(read_table(spark, root, "labels"), "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with its source as host and the source's part in its language as path."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source", "lang"])
    return site_quality.classify(docs, quality_models(spark, root), host_col="source", path_col="lang")
