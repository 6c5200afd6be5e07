"""Exact search for the vectors with the largest inner products.

A vector-approximation file holds a coarse cell for every component, one byte
each.  A query first reads the cells alone: with a cell's middle and half its
width, they bound every score from above and below.  Exact vectors are then
read in the order of their upper bounds until the kth best exact score is no
smaller than the next bound, so that no unread vector can enter the result.

Equal vectors are indexed once with their smallest ids, as many as a result
can need.  A third of all rows being one vector thus adds one entry.

Queries and index are cut into blocks, and every pair of blocks meets in a
group of bounded size.  Each group returns its best rows for each query, and a
last step merges them.  Nothing passes through the driver.

Vectors that are null or hold a null, infinite or undefined component take no
part, nor do empty ones.  Vectors of different lengths are not compared.
Scores beyond 64 bits are held at that limit.  Repeated query ids give one
result.  Columns besides the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
CELL_BITS = 6
INDEX_BLOCK = 32_768
QUERY_BLOCK = 8_192
HITS = "query_id long, vec_id long, score long"


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """Components as ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def searchable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


class Cells:
    """The approximation of a block of vectors: a byte for each component."""

    def __init__(self, exact: np.ndarray, bits: int = CELL_BITS) -> None:
        self.exact = exact
        self.low = exact.min(0).astype(float)
        self.width = np.maximum(1, np.ceil((exact.max(0) - self.low + 1) / (1 << bits)))
        self.cells = np.minimum((exact - self.low) // self.width, (1 << bits) - 1).astype(np.uint8)

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows that can be among the ``k`` best, ties included, and their scores."""
        half = self.width / 2
        middles = self.low + half + self.cells * self.width
        # Single precision errs by less than this share of the summed sizes.
        slack = np.abs(queries.astype(float)) @ np.abs(middles).max(0) * (queries.shape[1] * 2.0**-22) + 1
        middles = middles.astype(np.float32)
        for at in range(0, len(queries), 256):
            block = queries[at : at + 256]
            upper = block.astype(np.float32) @ middles.T
            upper += (np.abs(block.astype(float)) @ half + slack[at : at + 256])[:, None].astype(np.float32)
            for query, bound in zip(block, upper):
                yield self._refine(query, bound, k)

    def _refine(self, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), min(len(bound), 8 * k)
        while True:
            order = np.argpartition(-bound, read - 1)[:read] if read < len(bound) else np.arange(len(bound))
            fresh = np.setdiff1d(order, rows, assume_unique=True)
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, inner(self.exact[fresh], query)])
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else None
            if read == len(bound) or (kth is not None and bound[order].min() < kth):
                best = scores >= kth if kth is not None else slice(None)
                return rows[best], scores[best]
            read = min(len(bound), 4 * read)


def inner(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within 64 bits."""
    if len(vectors) and float(np.abs(vectors.astype(float)).max()) * float(np.abs(query.astype(float)).max()) * len(query) >= 2.0**62:
        sums = [sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors]
        return np.array([max(-(2**63), min(2**63 - 1, s)) for s in sums], np.int64)
    return vectors @ query


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    index_block: int = INDEX_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``queries`` has the same columns as ``vectors``; ties go to the smaller id.
    """
    columns = [F.col(id_col).cast("long").alias("id"), whole_numbers(vector_col).alias("v")]
    exact = lambda df: df.where(searchable(vector_col)).select(columns)
    # The k + 1 smallest ids of each vector: one of them may be the query's own.
    copies = Window.partitionBy("v").orderBy("id")
    index = (
        exact(vectors)
        .withColumn("copy", F.dense_rank().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )
    asked = exact(queries).dropDuplicates(["id"])
    spark = vectors.sparkSession
    rows, questions = vectors.count(), queries.count()
    shards = max(-(-rows // index_block), 2 * spark.sparkContext.defaultParallelism)
    rounds = max(1, -(-questions // query_block))
    block = lambda of, n: F.pmod(F.xxhash64(of), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(block("id", rounds).alias("round"), every(shards).alias("shard"), "id", "v")
    right = index.select(every(rounds).alias("round"), block("v", shards).alias("shard"), "ids", "v")

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        sizes = [np.array([len(v) for v in t["v"]]) for t in (asked, index)]
        for size in np.intersect1d(*sizes):
            mine, theirs = (t.filter(pa.array(s == size)) for t, s in zip((asked, index), sizes))
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            ids = theirs["ids"].to_pylist()
            for query, (hits, scores) in zip(mine["id"].to_pylist(), Cells(matrix(theirs)).search(matrix(mine), k + 1)):
                best = sorted((-s, i) for h, s in zip(hits.tolist(), scores.tolist()) for i in ids[h] if i != query)[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += [i for _, i in best]
                found["score"] += [-s for s, _ in best]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in found.items()})

    hits = left.groupBy("round", "shard").cogroup(right.groupBy("round", "shard")).applyInArrow(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
