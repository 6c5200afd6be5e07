"""Ranking operators that scale past one partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from voltaic.operators.materialize import stage


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals the largest ``order`` of their key; ties all kept.

    The largest ``order`` per key is an aggregate, combined map-side to one
    row per key and task, and joined back on the key.  A key holding a large
    share of the rows therefore never lands whole in one window partition;
    the join's skewed partition is split by adaptive execution.  Rows with a
    NULL key or NULL ``order`` are dropped.
    """
    keys = list(keys)
    live = df.filter(F.col(order).isNotNull())
    for k in keys:
        live = live.filter(F.col(k).isNotNull())
    latest = live.groupBy(*keys).agg(F.max(order).alias(order))
    return live.join(latest, on=[*keys, order], how="left_semi")


def global_rank(df: DataFrame, score: str, rank_col: str, descending: bool = True) -> DataFrame:
    """SQL ``rank()`` over the whole frame, without moving the frame to one partition.

    Rows are first counted per distinct score; a running sum over that small
    table gives, for each score, the number of rows ranked strictly ahead,
    and the rank is that count plus one (ties share a rank and leave gaps).
    Only the distinct-score table passes through the single-partition
    window: for 2-place scores in 0 to 100 that is at most 10,001 rows,
    however many entities are ranked.  The join back is an ordinary
    equi-join that adaptive execution turns into a broadcast when the
    measured table is small.
    """
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    ahead = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col(score).alias("_score"),
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    joined = df.join(ranks, df[score].eqNullSafe(ranks["_score"]), "left")
    return joined.drop("_score")


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str, kind: str = "int") -> DataFrame:
    """``row_number() over (partition by group order by order)``, with groups of any size split over tasks.

    The rows are range partitioned on (group, order) and stored with the
    number of their partition, their slice.  Each row's number is its place
    in its group's part of the slice plus the rows of the group in earlier
    slices.  The slices are stored because two branches read them: planned
    twice, a range partitioning can draw other bounds each time.  Ties in
    ``order`` are numbered in an unspecified order, as with a plain window.
    Without ``group``, all rows are numbered; ``kind`` is the number's type.
    """
    group, order = list(group), list(order)
    keys = ["_slice", *group]
    ranged = stage(df.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    numbered = ranged.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    return numbered.join(before, same).select(*df.columns, (F.col("_before") + F.col("_place")).cast(kind).alias(out))


@contextmanager
def numbered_in_order(
    df: DataFrame, order: Sequence[str], out: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> Iterator[DataFrame]:
    """All rows sorted by ``order`` and numbered from 1 in the bigint column ``out``, for one write within the block.

    The rows move once, into sorted slices that are kept on the executors' disks
    until the block ends.  A row's number is its place in its slice plus the rows
    of earlier slices.  Ties in ``order`` are numbered in an unspecified order.

    ``keep`` chooses among rows that are equal in ``order``, such as the first of
    each key.  It runs once they lie in one slice, so it moves no row again.
    """
    # The id holds the slice in its upper bits and the place in the slice in the lower 33.
    ranged = keep(df.repartitionByRange(*order)).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranged = ranged.persist(StorageLevel.DISK_ONLY)
    try:
        part = F.shiftright("_id", 33)
        earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        sizes = ranged.groupBy(part.alias("_slice")).agg(F.count(F.lit(1)).alias("_n"))
        before = sizes.select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
        place = F.col("_id").bitwiseAND((1 << 33) - 1) + 1
        yield ranged.join(F.broadcast(before), part == F.col("_slice")).select(*df.columns, (F.col("_before") + place).alias(out))
    finally:
        ranged.unpersist()
