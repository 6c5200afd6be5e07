"""Landed batches compared before and after, reports in reading order, and the forecast on unseen days."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.energy_tables import write_tables
from voltaic import jobs
from voltaic.plans import demand, energy, impact, ingest, reports
from voltaic.sources.tables import Tables

TARGET = "country_code string, country_name string, year int, resilience_priority_score double, deployment_priority_rank int, priority_tier string"


def test_targets_side_by_side(spark):
    before = spark.createDataFrame([("A", "Aland", 2023, 50.0, 1, "HIGH"), ("B", "Bland", 2023, 40.0, 2, "MEDIUM")], TARGET)
    after = spark.createDataFrame([("A", "New Aland", 2024, 30.0, 2, "MEDIUM"), ("B", "Bland", 2023, 40.0, 1, "MEDIUM")], TARGET)
    rows = {tuple(r) for r in impact.compare_targets(before, after).collect()}
    assert rows == {
        ("A", "Aland", 2023, None, 50.0, None, 1, None, "HIGH", None),
        ("A", "New Aland", None, 2024, None, 30.0, None, 2, None, "MEDIUM"),
        ("B", "Bland", 2023, 2023, 40.0, 40.0, 2, 1, "MEDIUM", "MEDIUM"),
    }


def test_impact_before_equals_the_targets(spark, sf001):
    found = jobs.landing_impact(spark, sf001)
    own = found.where("rank_before is not null").select("country_code", "country_name", "year_before", "score_before", "rank_before", "tier_before")
    targets = jobs.deployment_targets(spark, sf001).select(
        "country_code", "country_name", "year", "resilience_priority_score", "deployment_priority_rank", "priority_tier"
    )
    assert sorted(map(tuple, own.collect())) == sorted(map(tuple, targets.collect()))


def test_report_files_hold_the_rows_in_order(spark, tmp_path):
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    rows = [(f"C{k % 7}", "name", f"city {k % 3}", day(k // 21), k) for k in range(2100)]
    df = spark.createDataFrame(rows, "country_code string, country_name string, city string, date date, extra int").repartition(5)
    stored = reports.write_report(df, "weather", str(tmp_path))
    files = sorted(glob.glob(os.path.join(tmp_path, "weather", "v-*", "*.parquet")))
    read = [r for f in files for r in pq.ParquetFile(f).read().to_pylist()]
    expected = sorted(rows, key=lambda r: (r[0], r[3], r[2]))
    assert [r["extra"] for r in read] == [r[4] for r in expected]
    assert [r["position"] for r in read] == list(range(1, 2101))
    index = reports.report_index({"weather": stored})
    assert index.dtypes == [("report", "string"), ("position", "bigint"), ("country_code", "string"), ("country_name", "string"), ("year", "int"), ("day", "date")]


def test_backtest_of_short_series(spark):
    d = lambda k: dt.date(2022, 1, 1) + dt.timedelta(days=k)
    rows = [("short", d(0), 1.0), ("short", d(3), 2.0), ("one", d(0), 10.0), ("one", d(365), 13.0), ("one", d(365), 15.0)]
    out = {r.country_code: tuple(r)[1:] for r in demand.forecast_backtest(spark.createDataFrame(rows, "country_code string, date date, demand_index double")).collect()}
    assert out == {"short": (0, 2, None, None, None), "one": (1, 2, 4.0, None, None)}


def test_backtest_beats_a_flat_mean(spark, sf001):
    out = jobs.forecast_backtest(spark, sf001)
    dates = jobs.series_catalog(spark, sf001).where("distinct_dates >= 1095").select("country_code")
    total = out.join(dates, "country_code", "left_semi").agg(
        *[(F.sum(F.col(c) * F.col("test_rows")) / F.sum("test_rows")).alias(c) for c in ("flat_error", "model_error", "coverage")]
    ).first()
    assert total.model_error <= 0.85 * total.flat_error
    assert 0.90 <= total.coverage <= 0.99


def test_report_of_first_loads(spark, tmp_path):
    rows = [(k, f"C{k % 4}", "name", "city", dt.date(2024, 1, 1 + k % 28), dt.datetime(2024, 3, 1)) for k in range(84)]
    df = spark.createDataFrame(rows, "id long, country_code string, country_name string, city string, date date, ingested_at timestamp_ntz").repartition(6)
    stored = reports.write_report(df, "weather", str(tmp_path), energy.first_daily_rows)
    expected = sorted(rows[:28], key=lambda r: (r[1], r[4]))
    assert [(r.position, r.id) for r in stored.orderBy("position").collect()] == [(n, r[0]) for n, r in enumerate(expected, 1)]


def test_only_landed_days_are_compared(spark, tmp_path):
    t = Tables(spark, write_tables(spark, tmp_path / "tables"))
    new = ingest.new_rows(t.payloads, t.climate, "weather")
    assert [(r.city, str(r.date)) for r in new.collect()] == [("b1", "2023-05-03")]
    assert "LeftSemi" in new._jdf.queryExecution().optimizedPlan().toString()


def test_impact_chooses_daily_rows_once(spark, tmp_path, monkeypatch):
    calls, keep = [], energy.kept_climate
    monkeypatch.setattr(energy, "kept_climate", lambda raw: calls.append(raw) or keep(raw))
    jobs.landing_impact(spark, write_tables(spark, tmp_path / "tables")).collect()
    assert len(calls) == 1
