"""First-write dedupe against a brute-force window, and the raw-table audits."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.operators.dedupe import first_per_key, first_per_key_keep_nulls
from voltaic.plans import audits, energy

SCHEMA = "id long, k1 string, k2 int, v double, ingested_at timestamp_ntz"


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        k1 = rnd.choice(["a", "b", "a ", "ä", None])
        k2 = rnd.choice([1, 2, 3, None])
        # Few distinct load times, so ties on ingested_at are common and the id decides.
        ts = base + dt.timedelta(hours=rnd.randint(0, 3))
        rows.append((i, k1, k2, rnd.choice([None, 1.5, 2.25, 0.0]), ts))
    rnd.shuffle(rows)
    return rows


def test_first_per_key_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    ours = first_per_key(df, ["k1", "k2"])
    w = Window.partitionBy("k1", "k2").orderBy("ingested_at", "id")
    brute = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    assert ours.columns == df.columns
    assert sorted(ours.collect()) == sorted(brute.collect())


def test_first_per_key_keep_nulls_keeps_every_null_key_row(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    out = first_per_key_keep_nulls(df, ["k1", "k2"], "k2")
    nulls = df.filter(F.col("k2").isNull()).count()
    keyed = df.filter(F.col("k2").isNotNull()).select("k1", "k2").distinct().count()
    assert out.count() == nulls + keyed


def test_a_hot_key_collapses(spark):
    # One key holding most rows, spread over many input partitions.
    rows = [(i, "hot", 1, float(i), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i % 50)) for i in range(3000)]
    rows += [(10_000 + i, "cold", i, 1.0, dt.datetime(2024, 1, 1)) for i in range(20)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    out = {(r.k1, r.k2): r.id for r in first_per_key(df, ["k1", "k2"]).collect()}
    assert out[("hot", 1)] == 0
    assert len(out) == 21


def test_rerun_duplicates_counts_copies_and_versions(spark):
    t = dt.datetime(2024, 1, 1)
    ind = spark.createDataFrame(
        [
            (1, "A", "Area", "SP.POP.TOTL", "Pop", 2020, 5.0, t),
            (2, "A", "Area", "SP.POP.TOTL", "Pop", 2020, 5.0, t),
            (3, "A", "Area", "SP.POP.TOTL", "Pop", 2020, 6.0, t),
            (4, "A", "Area", "SP.POP.TOTL", "Pop", 2021, 6.0, t),
        ],
        "id long, country_code string, country_name string, indicator_code string, indicator_name string, "
        "year int, value double, ingested_at timestamp_ntz",
    )
    clim = spark.createDataFrame(
        [
            (1, "A", "Area", "s", dt.date(2024, 1, 5), None, 1.0, None, None, t),
            (2, "A", "Area", "s", dt.date(2024, 1, 5), None, 1.0, None, None, t),
            (3, "A", "Area", "s", None, None, 1.0, None, None, t),
            (4, "A", "Area", "s", None, None, 1.0, None, None, t),
        ],
        "id long, country_code string, country_name string, city string, date date, solar_irradiance_wm2 double, "
        "max_temp_c double, precipitation_mm double, wind_speed_ms double, ingested_at timestamp_ntz",
    )
    disp = spark.createDataFrame(
        [(1, "A", "Area", None, 1, 1, 1, 1, 4, t), (2, "A", "Area", None, 1, 1, 1, 1, 4, t)],
        "id long, country_code string, country_name string, year int, refugees long, asylum_seekers long, "
        "idps long, stateless long, total_displaced long, ingested_at timestamp_ntz",
    )
    got = {(r.table_name, r.key_text): (r.copies, r.versions) for r in audits.rerun_duplicates(ind, clim, disp).collect()}
    # NULL measures compare equal; keys with a NULL part are ignored.
    assert got == {("raw_indicators", "A|SP.POP.TOTL|2020"): (3, 2), ("raw_climate", "A|s|2024-01-05"): (2, 1)}


def test_area_name_conflicts_sorted_by_code_point(spark):
    a = spark.createDataFrame([("A", "Zeta"), ("A", "Alpha "), ("B", "Same")], "country_code string, country_name string")
    b = spark.createDataFrame([("A", "alpha"), ("A", "Alpha"), ("B", "Same")], "country_code string, country_name string")
    rows = audits.area_name_conflicts(a, b).collect()
    assert [(r.country_code, r.names, r.name_list) for r in rows] == [("A", 4, "Alpha | Alpha  | Zeta | alpha")]


def test_kept_days_of_a_month_lie_together(spark):
    days = spark.range(600).selectExpr(
        "id", "concat('C', id % 3) country_code", "'name' country_name", "concat('s', id % 5) city", "date_add(date'2024-01-01', int(id div 5)) date", "timestamp_ntz'2024-06-01 00:00:00' ingested_at"
    )
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        kept = energy.kept_climate(days).withColumn("task", F.spark_partition_id())
        tasks = kept.groupBy("country_code", F.month("date")).agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("n")).collect()
    finally:
        spark.conf.set(name, before)
    assert {r.tasks for r in tasks} == {1} and sum(r.n for r in tasks) == 600
