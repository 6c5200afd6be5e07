"""Taking landed responses into the raw tables.

The given raw tables are never written.  Rows taken in later lie beside them in
a store, under the same columns and with ids that go on from the last one, and
every reader of a raw table sees both parts.  All jobs that take responses in go
through :func:`take_in`, so they can run on one store in any order, and none adds
a key twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage
from voltaic.plans import ingest
from voltaic.sources import payloads as pl
from voltaic.sources.sinks import append_new_keys, path_exists
from voltaic.sources.tables import RAW_CLIMATE, RAW_DISPLACEMENT, RAW_INDICATORS, Tables

RAW_FOR_SOURCE = {pl.INDICATORS: RAW_INDICATORS, pl.WEATHER: RAW_CLIMATE, pl.DISPLACEMENT: RAW_DISPLACEMENT}


def _appended(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/tables/appended_{name}"


def raw_table(tables: Tables, store: str, name: str) -> DataFrame:
    """A raw table with the rows that this store has taken in."""
    given, added = tables(name), _appended(store, name)
    if not path_exists(tables.spark, added):
        return given
    return given.unionByName(tables.spark.read.parquet(added))


def take_in(tables: Tables, store: str, responses: DataFrame, source: str, loaded_at: Column) -> DataFrame:
    """Append the decoded rows of a source whose keys its raw table lacks, and return them.

    A second call with the same responses returns nothing.
    """
    name = RAW_FOR_SOURCE[source]
    target = raw_table(tables, store, name)
    new = stage(ingest.new_rows(responses, target, source), "new-rows")
    last_id = target.agg(F.max("id")).first()[0] or 0
    numbered = new.withColumn("id", F.lit(last_id + 1) + F.monotonically_increasing_id())
    columns = [c for c in tables(name).columns if c != "ingested_at"]
    append_new_keys(numbered.select(*columns), _appended(store, name), ingest.KEYS[source], loaded_at)
    return new
