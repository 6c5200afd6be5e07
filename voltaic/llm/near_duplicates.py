"""Near duplicates by one-permutation hashing, confirmed on full shingle sets.

A document is the set of its five-word shingles.  One hash function deals the
shingles into bins, and the smallest value of each bin is kept; an empty bin
borrows from bins that its own random sequence visits, the same for every
document (optimal densification).  Runs of bins form bands, and documents that
agree in a band share a bucket.

Documents with equal sets are first reduced to the one with the smallest id.
In each bucket every other document is paired with the smallest id and with
one drawn by a hash that differs between bands, so pairs grow with the members
of a bucket and not with their square.  Each distinct pair is then checked on
the full sets, and confirmed links are joined to components.

A centre need not resemble a member's true match.  So where buckets still hold
several components, a second pass compares their members exactly.  Shingles are
ordered from rare to common, and similar sets must share one near the start of
both: a shared shingle's places bound how many can follow it.  Only pairs within
that bound are checked, so members that share no more than a common template
are told apart without comparing them all.

Null and empty texts have no shingles and are linked with nothing.  Rows that
share an id count as one document with several texts.  A row without an id is
its own component (null) and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.components import components
from voltaic.llm.sized import sized
from voltaic.llm.word_hashes import chained, mix, shingle_sets, slices
from voltaic.operators.materialize import stage

BINS = 128
BAND_BINS = 4
LEAST_PERCENT = 75
#: Neighbouring places of a shingle that are joined as one.
PLACES = 8


def densified(minima: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Fill empty bins, row by row, from the first filled bin on the bin's own random walk."""
    out, bins = minima.copy(), minima.shape[1]
    row, at = np.nonzero(empty & ~empty.all(1, keepdims=True))
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(at.astype(np.uint64) * np.uint64(0x1000003) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = ~empty[row, donor]
        out[row[found], at[found]] = minima[row[found], donor[found]]
        row, at = row[~found], at[~found]
    return out


def band_keys(sets: list[np.ndarray], bins: int = BINS, band_bins: int = BAND_BINS) -> np.ndarray:
    """A key for each set and band; sets are sorted and not empty."""
    width = np.uint64((1 << 64) // bins)
    edges = np.arange(bins, dtype=np.uint64) * width
    minima = np.zeros((len(sets), bins), np.uint64)
    empty = np.ones((len(sets), bins), bool)
    for k, own in enumerate(sets):
        first = np.searchsorted(own, edges)
        minima[k] = own[np.minimum(first, len(own) - 1)]
        empty[k] = np.diff(np.append(first, len(own))) == 0
    filled = densified(minima, empty)
    keys = np.zeros((len(sets), bins // band_bins), np.uint64) + np.arange(bins // band_bins, dtype=np.uint64)
    for k in range(band_bins):
        keys = mix(keys + filled[:, k::band_bins][:, : keys.shape[1]])
    return keys


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the size and two checksums of each shingle set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 1):
                sets = list(shingle_sets(data, ends))
                full = [s for s in sets if len(s)]
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = band_keys(full) if full else np.zeros((0, BINS // BAND_BINS), np.uint64)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s, mix)]
                starts = np.append(0, np.cumsum((sizes > 0) * keys.shape[1])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(starts, pa.array(keys.reshape(-1).view(np.int64)))],
                    names=["id", "n_shingles", "sum_a", "sum_b", "bands"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``shingles`` for the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 1):
                found = list(shingle_sets(data, ends))
                starts = np.append(0, np.cumsum([len(s) for s in found])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(starts, pa.array(np.concatenate(found).view(np.int64)))], names=["id", "shingles"]
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.join(ids, "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each bucket's members with its two centres, from ``id`` and ``bands``."""
    rows = members.select("id", F.posexplode("bands").alias("band", "key"))
    # The band's number is part of its key, and so of the draw.
    draw = F.xxhash64("id", "key")
    centres = (
        rows.groupBy("key")
        .agg(F.min("id").alias("least"), F.min(F.struct(draw.alias("draw"), "id")).alias("drawn"), F.max("id").alias("most"))
        .where("least < most")
        .select("key", F.explode(F.array_distinct(F.array("least", "drawn.id"))).alias("centre"))
    )
    return (
        rows.join(centres, "key")
        .where("id <> centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        .distinct()
    )


def unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the members of buckets with several components, given the components found so far."""
    rows = members.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("key"))
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return rows.join(mixed, "key", "left_semi").select("id", "component").distinct()


def cross_pairs(sets: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """All pairs (``a`` < ``b``) of different components that can be similar enough, from ``id``, ``component`` and ``shingles``."""
    rows = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = (
        rows.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("component").alias("main"), F.max("component").alias("high"))
        .where("main < high")
        .drop("high")
    )
    # Shingles of one component alone come first in the order; they need no rows.
    own = Window.partitionBy("id")
    # With several texts under an id this counts too many, which only lets more pairs through.
    after = F.least("n", F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "shingle")) + 1)
    rows = rows.join(sized(stage(shared, "shared-shingles")), "shingle").withColumn("after", after)
    # The last place at which a similar set can hold the shingle.
    rows = rows.withColumn("reach", F.floor(100 * F.col("after") / least_percent) - F.col("n")).where("reach >= 0")
    rows = stage(rows.withColumn("place", F.col("n") - F.col("after")), "rare-shingles")
    left = rows.where("component <> main").withColumn("slot", F.explode(F.sequence(F.lit(0), F.floor(F.col("reach") / PLACES).cast("int")))).alias("l")
    right = rows.withColumn("slot", F.floor(F.col("place") / PLACES).cast("int")).alias("r")
    most = F.least("l.after", "r.after")
    near = (100 + least_percent) * most >= least_percent * (F.col("l.n") + F.col("r.n"))
    same = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.slot") == F.col("r.slot"))
    return (
        left.join(right, same & (F.col("l.component") != F.col("r.component")) & near)
        .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
        .distinct()
    )


def confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The stored pairs whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * shared >= least_percent * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id it is linked with) and ``kept``."""
    sketch = stage(sketches(docs, id_col, text_col), "sketches")
    filled = sketch.where("n_shingles > 0 and id is not null")
    equal = ["sum_a", "sum_b", "n_shingles"]
    copies = filled.groupBy(equal).agg(F.min("id").alias("same_as"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = stage(sketch.drop("bands").join(copies, equal, "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("same_as", "id")).alias("node")), "nodes")
    single = filled.join(rows.where("id = node").select("id"), "id", "left_semi")
    pairs = stage(candidate_pairs(single), "pairs")
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    sets = stage(full_sets(docs, sized(ids), id_col, text_col), "shingle-sets")
    found = components(confirmed(pairs, sets, least_percent))
    # Members of a shared bucket are in pairs, so their sets are stored.
    sets = sets.join(sized(stage(unsettled(single, found), "unsettled")), "id")
    more = stage(cross_pairs(sets, least_percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = confirmed(more, sets, least_percent)
    found = components(found.toDF("a", "b").unionByName(links)).withColumnRenamed("id", "node")
    component = F.coalesce("component", "node")
    return rows.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
