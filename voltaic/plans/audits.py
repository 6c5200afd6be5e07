"""Audits of the raw energy tables: keys loaded more than once, and area codes
that carry more than one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Natural key of each raw energy table.
NATURAL_KEYS = {
    "raw_indicators": ["country_code", "indicator_code", "year"],
    "raw_climate": ["country_code", "city", "date"],
    "raw_displacement": ["country_code", "year"],
}
LOAD_COLUMNS = ("id", "ingested_at")


def _key_text(parts: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(p).cast("string") for p in parts])


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with row copies and distinct versions.

    A version is a distinct combination of the columns outside the key and
    the load columns; NULLs compare equal.  Counted in two aggregation
    levels (key + version, then key), each combined map-side, so one key
    with many copies never lands whole in one task.
    """
    other = [c for c in df.columns if c not in keys and c not in LOAD_COLUMNS]
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    per_version = keyed.groupBy(*keys, F.struct(*other).alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.filter(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), _key_text(keys).alias("key_text"), "copies", "versions"
    )


def rerun_duplicates(indicators: DataFrame, climate: DataFrame, displacement: DataFrame) -> DataFrame:
    frames = {"raw_indicators": indicators, "raw_climate": climate, "raw_displacement": displacement}
    out = None
    for name, df in frames.items():
        part = duplicate_keys(df, name, NATURAL_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def area_name_conflicts(*frames: DataFrame) -> DataFrame:
    """Codes with more than one distinct name across the given tables.

    Names are reduced to distinct (code, name) pairs before grouping by code,
    so the list per code is bounded by that code's distinct names.
    """
    pairs = None
    for df in frames:
        p = df.select("country_code", "country_name")
        pairs = p if pairs is None else pairs.unionByName(p)
    distinct = pairs.filter(F.col("country_name").isNotNull()).distinct()
    grouped = distinct.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("names"),
        F.array_join(F.array_sort(F.collect_list("country_name")), " | ").alias("name_list"),
    )
    return grouped.filter(F.col("names") > 1)
