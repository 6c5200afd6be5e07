"""What a landed batch changes: targets before and after accepting it, and scores redone only where it touches them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage
from voltaic.plans import energy
from voltaic.sources.sinks import run_timestamp

COMPARED = {
    "year": "year",
    "score": "resilience_priority_score",
    "rank": "deployment_priority_rank",
    "tier": "priority_tier",
}


def with_landed(raw: DataFrame, new: DataFrame) -> DataFrame:
    """A raw table plus new rows whose keys it lacks; nothing is written.

    No two of these rows compete for a key, so all may share one id and load time.
    """
    landed = new.withColumn("id", F.lit(0).cast("long")).withColumn("ingested_at", run_timestamp())
    return raw.unionByName(landed.select(*[c for c in landed.columns if c in raw.columns]), allowMissingColumns=True)


def compare_targets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Year, score, rank and tier of each (code, name) on both sides; NULL on the side that lacks it.

    Each side has one row per pair, so one aggregate over both places them side by side.
    """
    both = before.withColumn("_landed", F.lit(False)).unionByName(after.withColumn("_landed", F.lit(True)))
    side = lambda source, landed: F.max(F.when(F.col("_landed") == landed, F.col(source)))
    return both.groupBy("country_code", "country_name").agg(
        *[side(source, landed).alias(f"{name}_{when}") for name, source in COMPARED.items() for when, landed in (("before", False), ("after", True))]
    )


def rescored(before: DataFrame, raw: Sequence[DataFrame], new: Sequence[DataFrame]) -> DataFrame:
    """Scores after new rows came in, with ``rescored`` true in the areas they belong to.

    ``raw`` are the indicator, weather and displacement tables with the new rows
    in them, ``new`` the new rows alone.  A score depends on its own area's rows
    only, so the scores of all other areas are taken over from ``before``.
    """
    codes = reduce(DataFrame.union, [rows.select("country_code") for rows in new])
    touched = stage(codes.distinct(), "touched-areas")
    redone = energy.score_chain(*(table.join(touched, "country_code", "left_semi") for table in raw))
    kept = before.select(energy.SCORE_COLUMNS).join(touched, "country_code", "left_anti")
    return kept.withColumn("rescored", F.lit(False)).unionByName(redone.withColumn("rescored", F.lit(True)))
