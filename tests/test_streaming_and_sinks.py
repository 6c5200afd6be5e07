"""Streaming landing and live monthly climate, restarts and replays; sinks and seeds."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from voltaic.plans import energy
from voltaic.sources.seeds import SEED_SCHEMAS, read_seed, read_seeds, write_seed
from voltaic.sources.sinks import append_new_keys, read_current, replace_table, run_timestamp
from voltaic.streaming import weather

T0 = dt.datetime(2025, 1, 1)


def _daily(spark, rows):
    return spark.createDataFrame(rows, weather.CLIMATE_SCHEMA)


def _row(i, city, day, temp, hours):
    return (i, "A", "Area", city, dt.date(2024, 1, day) if day else None, 100.0, temp, 1.0, 2.0, T0 + dt.timedelta(hours=hours))


def test_stream_keeps_first_write_and_updates_months(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    source = f"{base}/in"
    paths = weather.WeatherStreamPaths.under(base)
    batches = [
        [_row(1, "s", 1, 20.0, 1), _row(2, "s", 2, 21.0, 1), _row(3, "s", None, 5.0, 1)],
        # Same key again with a revised value, inside one batch with an earlier copy by id.
        [_row(5, "s", 3, 23.0, 5), _row(4, "s", 3, 22.0, 5), _row(6, "s", 1, 99.0, 6)],
        # A late row for an old day of the same month, long after its date.
        [_row(7, "t", 1, 30.0, 900)],
    ]
    for rows in batches:
        _daily(spark, rows).write.mode("append").parquet(source)
        weather.start_weather_stream(spark, source, paths).awaitTermination()
    landed = {(r.city, r.date.day): (r.id, r.max_temp_c) for r in weather.landed_daily(spark, paths).collect()}
    assert landed == {("s", 1): (1, 20.0), ("s", 2): (2, 21.0), ("s", 3): (4, 22.0), ("t", 1): (7, 30.0)}

    everything = _daily(spark, [r for b in batches for r in b])
    expected = energy.monthly_climate(energy.kept_climate(everything)).collect()
    assert weather.live_monthly_climate(spark, paths).collect() == expected
    assert expected[0].avg_max_temp_c == 23.25 and expected[0].days_recorded == 4


def test_replayed_batch_does_not_count_twice(spark):
    base = tempfile.mkdtemp(prefix="stream-replay-")
    source = f"{base}/in"
    paths = weather.WeatherStreamPaths.under(base)
    _daily(spark, [_row(1, "s", 1, 20.0, 1), _row(2, "s", 2, 22.0, 1)]).write.mode("append").parquet(source)
    weather.start_weather_stream(spark, source, paths).awaitTermination()
    # Simulate a stop after the batch wrote its output but before its commit was recorded.
    jvm = spark.sparkContext._jvm
    commit = jvm.org.apache.hadoop.fs.Path(f"{paths.checkpoint}/commits/0")
    commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(commit, False)
    weather.start_weather_stream(spark, source, paths).awaitTermination()
    assert weather.landed_daily(spark, paths).count() == 2
    m = weather.live_monthly_climate(spark, paths).first()
    assert m.days_recorded == 2 and m.avg_max_temp_c == 21.0


def test_merged_pieces_give_the_same_months(spark, tmp_path):
    source, paths = str(tmp_path / "in"), weather.WeatherStreamPaths.under(str(tmp_path))
    rows = [_row(k, f"s{k % 2}", 1 + k // 2, 20.0 + k, k) for k in range(5)]
    for row in rows:
        _daily(spark, [row]).write.mode("append").parquet(source)
        weather.start_weather_stream(spark, source, paths, merge_every=2).awaitTermination()
    assert {r[0] for r in read_current(spark, paths.merged_pieces).select(weather.BATCH).collect()} == {3}
    assert {r[0] for r in weather.monthly_parts(spark, paths).select(weather.BATCH).collect()} == {3, 4}
    expected = energy.monthly_climate(energy.kept_climate(_daily(spark, rows))).collect()
    assert weather.live_monthly_climate(spark, paths).collect() == expected
    # A merge that is run again, as after a stop, changes nothing.
    weather.merge_pieces(spark, paths, 4)
    assert weather.live_monthly_climate(spark, paths).collect() == expected


def test_append_new_keys_is_idempotent(spark):
    target = tempfile.mkdtemp(prefix="append-") + "/t"
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    ts = run_timestamp(dt.datetime(2026, 1, 1))
    append_new_keys(df, target, ["k"], ts)
    again = append_new_keys(df.union(spark.createDataFrame([("c", 3)], "k string, v int")), target, ["k"], ts)
    assert sorted((r.k, r.v) for r in again.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_replace_table_points_at_the_new_version(spark):
    target = tempfile.mkdtemp(prefix="replace-") + "/recs"
    replace_table(spark.createDataFrame([(1,)], "x int"), target)
    replace_table(spark.createDataFrame([(2,), (3,)], "x int"), target)
    assert sorted(r.x for r in read_current(spark, target).collect()) == [2, 3]


def test_seed_csv_round_trip_keeps_text_exactly(spark):
    # Made-up product rows with quotes, commas, spaces and line breaks; empty text reads back as NULL.
    rows = [
        ("SKU-1", '"quoted" name, with comma', "jaffle", 950, "trailing space "),
        ("SKU-2", "  leading", None, 100, ""),
        ("SKU-3", "multi\nline", "beverage ", 0, None),
    ]
    df = spark.createDataFrame(rows, SEED_SCHEMAS["raw_products"])
    path = tempfile.mkdtemp(prefix="seed-") + "/raw_products.csv"
    write_seed(df, path)
    back = read_seed(spark, path, SEED_SCHEMAS["raw_products"])
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_seed_timestamps_keep_microseconds(spark):
    rows = [("s1", "Store", dt.datetime(2079, 10, 27, 23, 59, 59, 999999), None), ("s2", "B", dt.datetime(2016, 9, 1), 0.06)]
    df = spark.createDataFrame(rows, SEED_SCHEMAS["raw_stores"])
    path = tempfile.mkdtemp(prefix="seed-") + "/raw_stores.csv"
    write_seed(df, path)
    assert sorted(read_seed(spark, path, SEED_SCHEMAS["raw_stores"]).collect()) == sorted(df.collect())


def test_batch_without_dates_then_restart(spark, tmp_path):
    """A first batch of undated rows lands nothing, and later batches and replays go on."""
    paths = weather.WeatherStreamPaths.under(str(tmp_path / "out"))
    row = (1, "A", "a", "s", None, 1.0, 20.0, 0.0, 1.0, None)
    undated = spark.createDataFrame([row], weather.CLIMATE_SCHEMA)
    dated = undated.withColumn("date", F.lit("2024-02-03").cast("date"))
    assert weather.live_monthly_climate(spark, paths).count() == 0
    for batch_id, batch in enumerate([undated, dated, undated, dated]):
        weather.land_batch(batch, batch_id, paths, monthly=True)
    weather.land_batch(dated, 1, paths, monthly=True)
    assert weather.landed_daily(spark, paths).count() == 1
    assert weather.live_monthly_climate(spark, paths).first().days_recorded == 1


def test_keys_with_nulls_are_appended_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", 1)], "k string, j int")
    for _ in range(2):
        stored = append_new_keys(rows, str(tmp_path / "t"), ["k", "j"], run_timestamp())
    assert stored.count() == 2


def test_large_order_and_item_seeds_are_split(spark, tmp_path):
    (tmp_path / "raw_items.csv").write_text("id,order_id,sku\n" + "".join(f"i{k},o{k},s\n" for k in range(200_000)))
    for name in SEED_SCHEMAS.keys() - {"raw_items"}:
        (tmp_path / f"{name}.csv").write_text(",".join(SEED_SCHEMAS[name].names) + "\n")
    items = read_seeds(spark, str(tmp_path))["raw_items"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        assert items.rdd.getNumPartitions() > 1 and items.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
