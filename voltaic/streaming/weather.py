"""Streaming landing of daily weather rows and live monthly climate.

Daily rows arrive as Parquet files in a landing folder, in load order.  One
Structured Streaming query reads them and, per micro-batch
(``foreachBatch``):

1. drops undated rows and keeps, per (area, station, date), the row with the
   earliest ``ingested_at`` then lowest ``id`` inside the batch;
2. removes keys already landed by earlier batches (left anti-join), so the
   first write wins and later copies, revised values included, never
   replace it; there is no lateness cut-off;
3. writes the kept rows to the landed daily table, and the batch's additive
   monthly pieces (exact sums and counts) to the monthly pieces table.

Both tables are partitioned by batch id and each batch overwrites only its
own partitions, so a batch replayed after a failure (before its commit was
recorded in the checkpoint) produces the same files instead of duplicates.
The checkpoint records which input files were consumed, so a restart
continues where it stopped.  Monthly climate is the sum of the pieces per
month; a late row adds a piece to an old month and so updates it.

Every ``MERGE_EVERY`` batches the pieces of all finished batches are added up
into one table, so that reading the monthly climate costs the same however long
the stream has run.  Finished batches never change, so a stop during a merge
loses nothing: the last complete merge stays in force.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltaic.operators.dedupe import first_per_key
from voltaic.plans import energy
from voltaic.sources.sinks import path_exists, read_current, replace_table, without_keys

BATCH = "_batch"
MONTH = "_month"
MERGE_EVERY = 50

CLIMATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("solar_irradiance_wm2", T.DoubleType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_ms", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
CLIMATE_COLUMNS = [f.name for f in CLIMATE_SCHEMA.fields]
LANDED_SCHEMA = T.StructType([*CLIMATE_SCHEMA.fields, T.StructField(MONTH, T.IntegerType()), T.StructField(BATCH, T.LongType())])


@dataclass(frozen=True)
class WeatherStreamPaths:
    """Where the stream keeps its outputs and progress (all on shared storage)."""

    landed: str
    monthly_pieces: str
    checkpoint: str
    merged_pieces: str

    @classmethod
    def under(cls, folder: str) -> WeatherStreamPaths:
        base = folder.rstrip("/")
        return cls(f"{base}/landed_daily", f"{base}/monthly_pieces", f"{base}/_checkpoint", f"{base}/merged_pieces")


def _write_batch(df: DataFrame, batch_id: int, path: str, *parts: str) -> None:
    """Write a batch's rows, replacing what an earlier attempt at the same batch left."""
    rows = df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, BATCH).parquet(path)


def _landed(spark: SparkSession, paths: WeatherStreamPaths) -> DataFrame:
    """The landed rows; the schema is given, as the first batches may have had no rows."""
    return spark.read.schema(LANDED_SCHEMA).parquet(paths.landed)


def monthly_parts(spark: SparkSession, paths: WeatherStreamPaths) -> DataFrame:
    """Pieces that add up to all landed rows: the last merged ones, and those of later batches."""
    pieces = spark.read.parquet(paths.monthly_pieces)
    if not path_exists(spark, paths.merged_pieces):
        return pieces
    merged = read_current(spark, paths.merged_pieces)
    upto = merged.agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]
    return pieces.where(F.col(BATCH) > upto).unionByName(merged)


def merge_pieces(spark: SparkSession, paths: WeatherStreamPaths, batch_id: int) -> None:
    """Add up the pieces of all batches before ``batch_id``, which are finished."""
    earlier = monthly_parts(spark, paths).where(F.col(BATCH) < batch_id).drop(BATCH)
    replace_table(energy.combine_monthly_partials(earlier).withColumn(BATCH, F.lit(batch_id - 1)), paths.merged_pieces)


def land_batch(batch: DataFrame, batch_id: int, paths: WeatherStreamPaths, monthly: bool, merge_every: int = MERGE_EVERY) -> None:
    """Process one micro-batch; safe to run again for the same ``batch_id``.

    Landed rows are partitioned by month, and a batch reads the keys of its
    own months only.
    """
    spark = batch.sparkSession
    if monthly and batch_id and batch_id % merge_every == 0 and path_exists(spark, paths.monthly_pieces):
        merge_pieces(spark, paths, batch_id)
    month = (F.year("date") * 100 + F.month("date")).cast("int")
    rows = batch.select(*CLIMATE_COLUMNS, month.alias(MONTH)).filter(F.col("date").isNotNull())
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]
    if not months:
        return
    first = first_per_key(rows, energy.CLIMATE_KEY)
    if path_exists(spark, paths.landed):
        earlier = _landed(spark, paths).filter(F.col(MONTH).isin(months) & (F.col(BATCH) != batch_id))
        first = without_keys(first, earlier, energy.CLIMATE_KEY)
    _write_batch(first, batch_id, paths.landed, MONTH)
    if monthly and path_exists(spark, paths.landed):
        written = _landed(spark, paths).filter(F.col(MONTH).isin(months) & (F.col(BATCH) == batch_id))
        _write_batch(energy.monthly_partials(written.drop(BATCH, MONTH)), batch_id, paths.monthly_pieces)


def start_weather_stream(
    spark: SparkSession,
    source: str,
    paths: WeatherStreamPaths,
    monthly: bool = True,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Start the landing stream over Parquet files arriving in ``source``.

    ``available_now`` processes everything present and stops (a scheduled,
    restartable run); otherwise the query keeps running, triggered every
    ``processing_time``.
    """
    reader = spark.readStream.schema(CLIMATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, paths, monthly, merge_every)).option(
        "checkpointLocation", paths.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_daily(spark: SparkSession, paths: WeatherStreamPaths) -> DataFrame:
    """The landed daily table: one row per (area, station, date), the first write."""
    if not path_exists(spark, paths.landed):
        return spark.createDataFrame([], CLIMATE_SCHEMA)
    return _landed(spark, paths).select(*CLIMATE_COLUMNS)


def live_monthly_climate(spark: SparkSession, paths: WeatherStreamPaths) -> DataFrame:
    """Monthly climate over everything landed so far, from the monthly pieces."""
    if not path_exists(spark, paths.monthly_pieces):
        return energy.monthly_climate(spark.createDataFrame([], CLIMATE_SCHEMA))
    pieces = monthly_parts(spark, paths).drop(BATCH)
    return energy.as_doubles(
        energy.finish_monthly(energy.combine_monthly_partials(pieces)), energy.MEASURES.values()
    )
