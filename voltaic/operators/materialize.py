"""Materialize a reused intermediate once, on shared storage.

When one plan reads an intermediate result along several branches with
different column needs (a global rank reads the targets twice, a quality
gate reads six models), Catalyst prunes each branch differently and cannot
reuse the shuffle, so the whole upstream chain runs once per branch.
Writing the intermediate once to the session's shared work folder and
reading it back runs the chain once, cuts the lineage, and survives the loss
of executors without recomputation.  Use it for intermediates that are small
next to their inputs (monthly climate, per-area scores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from voltaic.session import work_dir


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the stored rows."""
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
