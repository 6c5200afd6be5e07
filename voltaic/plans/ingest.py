"""Ingest landed responses: decode, choose one record per key, keep only keys
the target table lacks, and report per area and series.

A key decoded from several responses takes the record of the earliest
landing (then lowest payload id, then position in the body).  The result of
each ``ingest_*`` function is exactly what an append must add; running it
again after the append returns nothing, so reruns and restarts never add a
key twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.operators.dedupe import first_per_key
from voltaic.plans.energy import PANEL_INDICATORS
from voltaic.sources import payloads as pl
from voltaic.sources.sinks import same_keys, without_keys

PAYLOAD_ORDER = ("landed_at", "payload_id", "pos")

INDICATOR_COLUMNS = ["country_code", "country_name", "indicator_code", "indicator_name", "year", "value"]
WEATHER_COLUMNS = [
    "country_code",
    "country_name",
    "city",
    "date",
    "solar_irradiance_wm2",
    "max_temp_c",
    "precipitation_mm",
    "wind_speed_ms",
]
DISPLACEMENT_COLUMNS = [
    "country_code",
    "country_name",
    "year",
    "refugees",
    "asylum_seekers",
    "idps",
    "stateless",
    "total_displaced",
]
KEYS = {
    pl.INDICATORS: ["country_code", "indicator_code", "year"],
    pl.WEATHER: ["country_code", "city", "date"],
    pl.DISPLACEMENT: ["country_code", "year"],
}


def payload_status(payloads: DataFrame) -> DataFrame:
    """Status and decoded row count of every landed response."""
    return pl.classify_payloads(payloads)


def quarantined(payloads: DataFrame) -> DataFrame:
    """Unusable responses with their status as the reason, for the quarantine table."""
    bad = pl.with_status(payloads).filter(F.col("status").isin(pl.HTTP_ERROR, pl.MALFORMED))
    return bad.drop("_v", "_rows").withColumnRenamed("status", "reason")


def _decoded(payloads: DataFrame, source: str) -> DataFrame:
    if source == pl.INDICATORS:
        return pl.decode_indicators(payloads)
    if source == pl.WEATHER:
        return pl.decode_daily_weather(payloads)
    return pl.decode_displacement(payloads)


_COLUMNS = {pl.INDICATORS: INDICATOR_COLUMNS, pl.WEATHER: WEATHER_COLUMNS, pl.DISPLACEMENT: DISPLACEMENT_COLUMNS}
_TYPES = {"year": "int", "value": "double", "date": "date"}


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in columns:
        if c in _TYPES:
            out.append(F.col(c).cast(_TYPES[c]).alias(c))
        elif c in ("refugees", "asylum_seekers", "idps", "stateless", "total_displaced"):
            out.append(F.col(c).cast("bigint").alias(c))
        elif c in ("solar_irradiance_wm2", "max_temp_c", "precipitation_mm", "wind_speed_ms"):
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def decoded_keys(payloads: DataFrame, source: str) -> DataFrame:
    """One decoded record per key, chosen by earliest landing, then payload id."""
    rows = _decoded(payloads, source).select(*PAYLOAD_ORDER, *_COLUMNS[source])
    return first_per_key(rows, KEYS[source], PAYLOAD_ORDER)


def new_rows(payloads: DataFrame, target: DataFrame, source: str) -> DataFrame:
    """Decoded records whose key no row of ``target`` has (exact comparison, NULL equals NULL).

    Landed weather covers few of the days stored, and only rows of those days are compared.
    """
    keys = KEYS[source]
    chosen = decoded_keys(payloads, source)
    if source == pl.WEATHER:
        landed = _decoded(payloads, source).select("date").distinct()
        target = target.select(*keys).join(F.broadcast(landed), "date", "left_semi")
    return _typed(without_keys(chosen, target, keys), _COLUMNS[source])


def ingest_indicator_payloads(payloads: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    return new_rows(payloads, raw_indicators, pl.INDICATORS)


def ingest_weather_payloads(payloads: DataFrame, raw_climate: DataFrame) -> DataFrame:
    return new_rows(payloads, raw_climate, pl.WEATHER)


def ingest_displacement_payloads(payloads: DataFrame, raw_displacement: DataFrame) -> DataFrame:
    return new_rows(payloads, raw_displacement, pl.DISPLACEMENT)


# ---------------------------------------------------------------------------
# Summary per area and expected series


def _series(source: str) -> Column:
    return F.col("indicator_code") if source == pl.INDICATORS else F.lit(None).cast("string")


def ingest_summary(payloads: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Payloads, failures, decoded and new keys per (source, area, series).

    Expected pairs are each area landed for a source, crossed with that
    source's series (the panel indicators plus any other landed code for
    indicators; one NULL series for weather and displacement).  Every count
    is 0 when nothing applies.

    Each response is classified in one pass and decoded once: the payload
    counts and the expected pairs come from one aggregate of the statuses,
    and a decoded key is marked new by a left join against the target's
    distinct keys, so decoded and new rows are counted from the same rows.
    """
    key = ["source", "country_code", "_series_key"]

    status = pl.with_status(payloads).filter(F.col("source").isin(pl.INDICATORS, pl.WEATHER, pl.DISPLACEMENT))
    # Each indicator response also stands for the panel series of its area
    # (with no payloads of its own), so every expected pair comes out of the
    # same aggregate; the extra items combine map-side.
    failed = F.col("status").isin(pl.HTTP_ERROR, pl.MALFORMED).cast("bigint")
    is_indicator = F.col("source") == pl.INDICATORS
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    own = F.struct(F.when(is_indicator, F.col("indicator_code")).alias("series"), one.alias("p"), failed.alias("f"))
    panel = [F.struct(F.lit(c).alias("series"), zero.alias("p"), zero.alias("f")) for c in PANEL_INDICATORS]
    items = F.when(is_indicator, F.array(own, *panel)).otherwise(F.array(own))
    pairs = (
        status.select("source", "country_code", F.explode(items).alias("_i"))
        .groupBy("source", "country_code", F.coalesce(F.col("_i.series"), F.lit("")).alias("_series_key"))
        .agg(F.max("_i.series").alias("series"), F.sum("_i.p").alias("payloads"), F.sum("_i.f").alias("failed"))
    )

    counted = None
    for source in (pl.INDICATORS, pl.WEATHER, pl.DISPLACEMENT):
        keys = KEYS[source]
        chosen = decoded_keys(payloads, source).select(*keys)
        present = targets[source].select(*[F.col(k).alias(f"_of_{k}") for k in keys]).distinct().withColumn("_present", F.lit(True))
        marked = chosen.join(present, same_keys(keys), "left")
        part = marked.groupBy(
            F.lit(source).alias("source"), "country_code", F.coalesce(_series(source), F.lit("")).alias("_series_key")
        ).agg(
            F.count(F.lit(1)).alias("rows_decoded"),
            F.count_if(F.col("_present").isNull()).alias("rows_new"),
        )
        counted = part if counted is None else counted.unionByName(part)

    out = pairs.join(counted, on=key, how="left")
    return out.select(
        "source",
        "country_code",
        "series",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("payloads", "failed", "rows_decoded", "rows_new")],
    )
