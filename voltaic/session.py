"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# SQL settings every job relies on: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes toward the advisory size,
# and splits skewed join partitions; ANSI mode turns silent overflow into
# errors.  Scan splits and shuffle partitions aim at a few hundred MB each,
# which fits executor memory and keeps task counts manageable on large
# inputs.
SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
RECOMMENDED_CONF = {
    **SQL_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_sql_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Set :data:`SQL_CONF` on a running session (for example a cluster session).

    ``shuffle_partitions`` is the initial partition count of every shuffle;
    adaptive execution coalesces it at run time, so size it for the largest
    shuffle: its bytes divided by the advisory partition size.
    """
    for key, value in SQL_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app: str = "voltaic", memory: str = "4g"
) -> SparkSession:
    """A single-machine session for development and tests.

    In local mode the executors live in the driver JVM, so ``memory`` sizes
    the heap that every task shares.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job outputs and stream progress.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; every
    executor must be able to reach it.  Only a local session without that
    setting gets a fresh private folder, which is then recorded in the
    session so later calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="voltaic-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
