"""Sinks: publish, append, append-new-keys and full replace.

Writes go to Parquet folders given by the caller, on storage every executor
can reach.  Appends never rewrite existing files.  A full replace writes a
new version folder and then records it as current, so readers of the
current version never see a half-written table and a failed write leaves the
previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under ``name`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def run_timestamp(run_ts: dt.datetime | None = None) -> Column:
    """A load or generation time as a ``timestamp_ntz`` literal, fixed for the run."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def append_rows(df: DataFrame, target: str, loaded_at: Column, column: str = "ingested_at") -> None:
    """Append rows stamped with the load time; creates the table if absent.

    No key check: appending the same rows twice stores them twice.
    """
    df.withColumn(column, loaded_at).write.mode("append").parquet(target)


def same_keys(keys: Sequence[str]) -> Column:
    """Equality of key columns with those of a side that names them ``_of_<key>``; NULL equals NULL."""
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))


def without_keys(rows: DataFrame, present: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key ``present`` lacks; NULL equals NULL."""
    taken = present.select(*[F.col(k).alias(f"_of_{k}") for k in keys])
    return rows.join(taken, same_keys(keys), "left_anti")


def append_new_keys(
    df: DataFrame, target: str, keys: Sequence[str], loaded_at: Column, column: str = "ingested_at"
) -> DataFrame:
    """Append the rows whose key the target lacks (first write wins); return the whole table.

    ``df`` must hold one row per key.  Rerunning after a stop appends no key
    twice, because keys written by the earlier attempt are now in the target.
    Rows whose columns or types differ from the table's are refused.
    """
    spark = df.sparkSession
    rows = df.withColumn(column, loaded_at)
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
        if dict(stored.dtypes) != dict(rows.dtypes):
            raise ValueError(f"rows with columns {rows.dtypes} do not fit the table at {target} with {stored.dtypes}")
        rows = without_keys(rows.select(*stored.columns), stored, keys)
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Replace a result table in full; return the new current version.

    The new rows go to a fresh version folder under ``target``; only after
    that write succeeds does ``target/_current`` point at it.
    """
    spark = df.sparkSession
    version = f"{target.rstrip('/')}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    write_text(spark, f"{target.rstrip('/')}/_current", version)
    return spark.read.parquet(version)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    version = read_text(spark, f"{target.rstrip('/')}/_current")
    if version is None:
        raise FileNotFoundError(f"no current version under {target}")
    return spark.read.parquet(version.strip())
