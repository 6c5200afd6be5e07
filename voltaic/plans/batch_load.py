"""Plain append of a landed weather batch to a daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voltaic.plans.ingest import WEATHER_COLUMNS, _typed
from voltaic.sources import payloads as pl
from voltaic.sources.sinks import append_rows, run_timestamp


def append_weather_batch(spark: SparkSession, payloads: DataFrame, daily_table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append every decoded weather row to ``daily_table`` stamped ``run_ts``; return the table.

    Creates the table when absent and never rewrites existing files.  There
    is no key check: reloading a response duplicates its rows, which is what
    the first-write views downstream are for.
    """
    rows = _typed(pl.decode_daily_weather(payloads), WEATHER_COLUMNS)
    append_rows(rows, daily_table, run_timestamp(run_ts))
    return spark.read.parquet(daily_table)
