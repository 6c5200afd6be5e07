"""As-of join: give each row the last values known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_known(rows: DataFrame, known: DataFrame, by: str, time: str, values: Sequence[str]) -> DataFrame:
    """All ``rows`` with ``values`` and ``<time>_known`` of the latest row of ``known`` with the same ``by`` that is not later.

    ``known`` holds one row for each ``by`` and ``time``, and names its values
    unlike any column of ``rows``.  A row without an
    earlier match, or whose ``by`` or ``time`` is NULL, gets NULLs.

    Only the distinct times of each key are put in order, so a key that holds
    a large share of the rows costs no more than its times.
    """
    found = F.struct(F.col(time).alias(f"{time}_known"), *values)
    asked = rows.select(by, time).where(F.col(by).isNotNull() & F.col(time).isNotNull()).distinct()
    given = known.where(F.col(by).isNotNull() & F.col(time).isNotNull()).select(by, time, found.alias("_found"))
    # Both sides become one row for each key and time before the window.
    times = asked.withColumn("_found", F.lit(None).cast(given.schema["_found"].dataType)).withColumn("_asked", F.lit(True))
    times = times.unionByName(given.withColumn("_asked", F.lit(False))).groupBy(by, time).agg(F.max("_found").alias("_found"), F.bool_or("_asked").alias("_asked"))
    last = F.last("_found", ignorenulls=True).over(Window.partitionBy(by).orderBy(time))
    latest = times.withColumn("_found", last).where("_asked").select(by, time, "_found.*")
    return rows.join(latest, [by, time], "left").select(*rows.columns, f"{time}_known", *values)
