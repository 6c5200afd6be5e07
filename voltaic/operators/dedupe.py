"""First write wins: one row per natural key.

Raw tables are loaded by reruns, so a key can hold several rows.  The kept
row is the one with the smallest ordering tuple (by default the earliest
``ingested_at``, then the lowest ``id``).

This is written as an aggregation, not a ``row_number`` window: the
aggregate combines rows map-side before the shuffle, so a key that holds a
large share of the table is reduced to one row per input task instead of
landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("ingested_at", "id"),
) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` columns are smallest.

    ``order`` columns must not be NULL.  Rows with a NULL key part form
    their own group, like any other key value; filter them first when they
    are to be dropped.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    kept = df.groupBy(*keys).agg(winner)
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def first_per_key_keep_nulls(
    df: DataFrame,
    keys: Sequence[str],
    nullable_key: str,
    order: Sequence[str] = ("ingested_at", "id"),
) -> DataFrame:
    """Like :func:`first_per_key`, but rows whose ``nullable_key`` is NULL all stay."""
    keyed = first_per_key(df.filter(F.col(nullable_key).isNotNull()), keys, order)
    return keyed.unionByName(df.filter(F.col(nullable_key).isNull()))
