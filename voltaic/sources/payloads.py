"""Decoding landed HTTP responses into rows, and classifying each response.

Responses are stored one per row in a ``payloads`` table (source, the area
and series asked for, HTTP status, raw body, landing time).  Bodies are
parsed once with ``try_parse_json`` into Spark's VARIANT type; shape checks
and field extraction are native expressions and higher-order functions
(``forall``, ``filter``, ``posexplode``), so one bad response never stops a
load and no Python runs per row.

Every decoder returns the rows of *usable* responses only: HTTP 200 and a
body of the expected shape.  :func:`classify_payloads` gives every response
a status: ``ok``, ``empty`` (usable but no rows), ``http_error`` or
``malformed``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage

INDICATORS = "indicators"
WEATHER = "weather"
DISPLACEMENT = "displacement"

# Daily weather arrays in a response, and the column each fills.
WEATHER_FIELDS = {
    "shortwave_radiation_sum": "solar_irradiance_wm2",
    "temperature_2m_max": "max_temp_c",
    "precipitation_sum": "precipitation_mm",
    "wind_speed_10m_max": "wind_speed_ms",
}
# Lists that may hold displacement records, in order of preference.
DISPLACEMENT_LISTS = ["items", "data", "results", "population"]
DISPLACEMENT_COUNTS = ["refugees", "asylum_seekers", "idps", "stateless"]

OK, EMPTY, HTTP_ERROR, MALFORMED = "ok", "empty", "http_error", "malformed"

_INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"


def _vget(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _http_ok() -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False))


def _whole_json(body: str) -> Column:
    """The parsed body, NULL unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows.  Within
    an object and within an array, text after the value breaks at least one.
    """
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col(body), F.lit(after)))
    single = F.size(_vget(inside("[", "]"), "$", "array<variant>")) == 1
    return F.when(single, _vget(inside('{"v":', "}"), "$.v", "variant"))


def _json_kind(opening: str) -> Column:
    """True when the body is valid JSON whose top level opens with ``opening``."""
    return F.col("_v").isNotNull() & F.col("body").rlike(r"^\s*" + re.escape(opening))


# ---------------------------------------------------------------------------
# Indicators: [meta, [record, ...]]


def _indicator_records() -> Column:
    return _vget(F.col("_v"), "$[1]", "array<variant>")


def _is_year(r: Column) -> Column:
    """A whole number of digits; whether the response quotes it makes no difference."""
    d = _vget(r, "$.date", "string")
    return F.coalesce(d.rlike("^[0-9]+$") & _vget(r, "$.date", "int").isNotNull(), F.lit(False))


def _indicator_shape_ok() -> Column:
    second = _vget(F.col("_v"), "$[1]", "variant")
    absent = second.isNull() | F.is_variant_null(second)
    recs = _indicator_records()
    valid_recs = recs.isNotNull() & F.forall(recs, _is_year)
    return _json_kind("[") & (absent | valid_recs)


def _indicator_value(r: Column) -> Column:
    return _vget(r, "$.value", "double")


def _indicator_rows_count() -> Column:
    recs = F.coalesce(_indicator_records(), F.array().cast("array<variant>"))
    return F.size(F.filter(recs, lambda r: _indicator_value(r).isNotNull()))


# ---------------------------------------------------------------------------
# Weather: {"daily": {"time": [...], measure: [...]}}


def _weather_time() -> Column:
    return _vget(F.col("_v"), "$.daily.time", "array<variant>")


def _weather_shape_ok() -> Column:
    return _json_kind("{")


def _time_text(x: Column) -> Column:
    return _vget(x, "$", "string")


def _weather_rows_count() -> Column:
    t = F.coalesce(_weather_time(), F.array().cast("array<variant>"))
    return F.size(F.filter(t, lambda x: x.isNotNull() & ~F.is_variant_null(x)))


# ---------------------------------------------------------------------------
# Displacement: {"items" | "data" | "results" | "population": [record, ...]}


def _displacement_records() -> Column:
    lists = [_vget(F.col("_v"), f"$.{name}", "array<variant>") for name in DISPLACEMENT_LISTS]
    return F.coalesce(*[F.when(F.size(a) > 0, a) for a in lists])


def _count_valid(x: Column) -> Column:
    """A count is NULL, absent, empty text, a JSON integer, or digit text."""
    kind = F.schema_of_variant(x)
    text = _vget(x, "$", "string")
    is_int = kind.rlike(_INTEGER_TYPES) & _vget(x, "$", "bigint").isNotNull()
    digits = text.rlike("^[0-9]+$") & _vget(x, "$", "bigint").isNotNull()
    is_digits = (kind == "STRING") & ((text == "") | digits)
    return x.isNull() | F.is_variant_null(x) | F.coalesce(is_int | is_digits, F.lit(False))


def _count_value(x: Column) -> Column:
    blank = x.isNull() | F.is_variant_null(x) | (_vget(x, "$", "string") == "")
    return F.when(blank, F.lit(0).cast("bigint")).otherwise(_vget(x, "$", "bigint"))


def _record_counts_valid(r: Column) -> Column:
    out = None
    for c in DISPLACEMENT_COUNTS:
        ok = _count_valid(_vget(r, f"$.{c}", "variant"))
        out = ok if out is None else out & ok
    return out


def _displacement_year(r: Column) -> Column:
    return _vget(r, "$.year", "int")


def _displacement_shape_ok() -> Column:
    recs = _displacement_records()
    return _json_kind("{") & (recs.isNull() | F.forall(recs, _record_counts_valid))


def _displacement_rows_count() -> Column:
    recs = F.coalesce(_displacement_records(), F.array().cast("array<variant>"))
    return F.size(F.filter(recs, lambda r: _displacement_year(r).isNotNull()))


_SOURCES = (INDICATORS, WEATHER, DISPLACEMENT)
_SHAPE = {INDICATORS: _indicator_shape_ok, WEATHER: _weather_shape_ok, DISPLACEMENT: _displacement_shape_ok}
_ROWS = {INDICATORS: _indicator_rows_count, WEATHER: _weather_rows_count, DISPLACEMENT: _displacement_rows_count}


def _by_source(parts: dict, default: Column) -> Column:
    out = None
    for source, make in parts.items():
        cond = F.col("source") == source
        out = F.when(cond, make()) if out is None else out.when(cond, make())
    return out.otherwise(default)


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """A body that repeats a key is valid; expressions made in here take it, and the caller's setting stays."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_status(payloads: DataFrame) -> DataFrame:
    """Every response with its parsed body ``_v``, ``status`` and ``_rows``.

    One projection over the whole table: each body is parsed once and
    checked against the shape of its own source (a CASE on ``source``), so
    classifying all sources is a single scan.  The HTTP status is tested
    first; a response from an unknown source is then malformed.  Responses
    that have their status already are returned as they are.
    """
    if "_v" in payloads.columns:
        return payloads
    with _repeated_keys_allowed(payloads.sparkSession):
        df = payloads.withColumn("_v", _whole_json("body"))
    known = F.coalesce(F.col("source").isin(*_SOURCES), F.lit(False))
    usable = known & _http_ok() & F.col("body").isNotNull() & F.coalesce(_by_source(_SHAPE, F.lit(False)), F.lit(False))
    rows = F.when(usable, _by_source(_ROWS, F.lit(0))).otherwise(F.lit(0))
    status = (
        F.when(~_http_ok(), HTTP_ERROR)
        .when(~usable, MALFORMED)
        .when(rows == 0, EMPTY)
        .otherwise(OK)
    )
    return df.withColumn("_rows", rows.cast("bigint")).withColumn("status", status)


def parsed_once(payloads: DataFrame) -> DataFrame:
    """The responses with their status, stored, so that no later step parses a body again.

    A usable response keeps its parsed body only, an unusable one its text only.
    """
    usable = F.col("status").isin(OK, EMPTY)
    checked = with_status(payloads).withColumn("_v", F.when(usable, F.col("_v")))
    return stage(checked.withColumn("body", F.when(~usable, F.col("body"))), "responses")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status and decoded row count of every landed response (copies each on their own).

    In daily weather every element of ``time`` that is not null counts, though
    one that is no date gives no row.
    """
    rows = F.when(F.col("status") == OK, F.col("_rows")).otherwise(0).cast("bigint")
    return with_status(payloads).select("payload_id", "source", "status", rows.alias("rows_decoded"))


def _usable(payloads: DataFrame, source: str) -> DataFrame:
    return with_status(payloads.filter(F.col("source") == source)).filter(F.col("status").isin(OK, EMPTY))


# ---------------------------------------------------------------------------
# Decoders: rows of usable responses, before any key check


def decode_indicators(payloads: DataFrame) -> DataFrame:
    """(area, indicator, year, value) rows with a non-NULL value, zeros kept.

    The area and indicator come from the request, not the body.
    """
    df = _usable(payloads, INDICATORS).select(
        "payload_id",
        "landed_at",
        "country_code",
        "country_name",
        "indicator_code",
        "indicator_name",
        F.posexplode(_indicator_records()).alias("pos", "_r"),
    )
    return df.select(
        "payload_id",
        "landed_at",
        "pos",
        "country_code",
        "country_name",
        "indicator_code",
        "indicator_name",
        _vget(F.col("_r"), "$.date", "int").alias("year"),
        _indicator_value(F.col("_r")).alias("value"),
    ).filter(F.col("value").isNotNull())


def decode_daily_weather(payloads: DataFrame) -> DataFrame:
    """Station-day rows from parallel daily arrays; ``time`` sets the rows.

    A measure is NULL where its array is absent, too short or NULL; surplus
    measure values are ignored.  The arrays are zipped once per response
    (a missing one as an empty array, so zipping pads it with NULLs) and the
    zipped elements exploded; positions past the end of ``time`` carry no
    date and are dropped.  Exploding the zip, rather than indexing the
    arrays from each exploded row, keeps the work linear in the response
    length.
    """
    empty = F.array().cast("array<variant>")
    measures = [F.coalesce(_vget(F.col("_v"), f"$.daily.{name}", "array<variant>"), empty) for name in WEATHER_FIELDS]
    zipped = F.arrays_zip(_weather_time().alias("t"), *[m.alias(f"m{i}") for i, m in enumerate(measures)])
    df = _usable(payloads, WEATHER).select(
        "payload_id",
        "landed_at",
        "country_code",
        "country_name",
        "city",
        F.posexplode(zipped).alias("pos", "_e"),
    )
    values = [
        _vget(F.col(f"_e.m{i}"), "$", "double").alias(column) for i, column in enumerate(WEATHER_FIELDS.values())
    ]
    return df.select(
        "payload_id",
        "landed_at",
        "pos",
        "country_code",
        "country_name",
        "city",
        F.try_to_date(_time_text(F.col("_e.t"))).alias("date"),
        *values,
    ).filter(F.col("date").isNotNull())


def decode_displacement(payloads: DataFrame) -> DataFrame:
    """Yearly counts from the first non-empty record list; records without a year skipped.

    A response with any invalid count is malformed as a whole and gives no
    rows.  Blank counts are 0; the total is the sum of the four.
    """
    df = _usable(payloads, DISPLACEMENT).select(
        "payload_id",
        "landed_at",
        "country_code",
        "country_name",
        F.posexplode(_displacement_records()).alias("pos", "_r"),
    )
    counts = [_count_value(_vget(F.col("_r"), f"$.{c}", "variant")).alias(c) for c in DISPLACEMENT_COUNTS]
    out = df.select(
        "payload_id",
        "landed_at",
        "pos",
        "country_code",
        "country_name",
        _displacement_year(F.col("_r")).alias("year"),
        *counts,
    ).filter(F.col("year").isNotNull())
    return out.withColumn("total_displaced", sum((F.col(c) for c in DISPLACEMENT_COUNTS[1:]), F.col(DISPLACEMENT_COUNTS[0])))
