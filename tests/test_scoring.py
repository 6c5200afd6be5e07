"""Scores, tiers, rank and the demand index on hand-worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.plans import demand, energy, reports
from voltaic.operators.ranking import global_rank, latest_per_key

# (access, temp, rain, rate %, solar) -> (E, C, D, S, score, tier), worked by hand from the formulas.
SCORE_CASES = [
    ((40, 30, 300, 2.5, 180), (60, 50, 25, 60, 48.00, "MEDIUM")),
    ((None, None, None, None, None), (100, 15, 0, 0, 54.50, "HIGH")),
    ((10, 45, 0, 20, 330), (90, 100, 100, 100, 86.00, "CRITICAL")),
    ((95, 15, 900, None, 240), (5, 0, 0, 80, 4.00, "LOW")),
    ((0, 20, 500, 0, 0), (100, 0, 0, 0, 50.00, "HIGH")),
]


def test_component_and_priority_scores(spark):
    rows = [tuple(None if v is None else float(v) for v in inp) for inp, _ in SCORE_CASES]
    df = spark.createDataFrame(rows, "access double, temp double, rain double, rate double, solar double")
    w = energy.ScoreWeights()
    e, c, d, s = energy.component_scores(F.col("access"), F.col("temp"), F.col("rain"), F.col("rate"), F.col("solar"), w)
    out = df.select(e.alias("e"), c.alias("c"), d.alias("d"), s.alias("s"))
    out = out.withColumn("score", energy.priority_score(F.col("e"), F.col("c"), F.col("d"), F.col("s"), w))
    out = out.withColumn("tier", energy.priority_tier(F.col("score")))
    got = [(float(r.e), float(r.c), float(r.d), float(r.s), float(r.score), r.tier) for r in out.collect()]
    assert got == [tuple(float(x) if not isinstance(x, str) else x for x in exp) for _, exp in SCORE_CASES]


@pytest.mark.parametrize(
    "score,tier",
    [(70.0, "CRITICAL"), (69.99, "HIGH"), (50.0, "HIGH"), (49.99, "MEDIUM"), (30.0, "MEDIUM"), (29.99, "LOW"), (None, "LOW")],
)
def test_tier_cut_offs(spark, score, tier):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(energy.priority_tier(F.col("s"))).first()[0] == tier


def test_rounding_is_half_away_from_zero_on_exact_values(spark):
    # 48.245 is exactly representable as a decimal but not as a double.
    df = spark.createDataFrame([(48.245,), (1.005,), (-1.005,)], "x double")
    from voltaic.functions.numeric import exact, round_half_up

    got = [r[0] for r in df.select(round_half_up(exact("x"), 2)).collect()]
    assert got == [Decimal("48.25"), Decimal("1.01"), Decimal("-1.01")]


def test_monthly_means_are_exact_before_rounding(spark):
    rows = [
        (1, "A", "Area", "s1", dt.date(2024, 1, 1), 1.00, 10.0, 1.0, 1.0, dt.datetime(2024, 1, 2)),
        (2, "A", "Area", "s1", dt.date(2024, 1, 2), 1.01, None, None, 2.0, dt.datetime(2024, 1, 3)),
        (3, "A", "Area", "s1", dt.date(2024, 2, 1), None, None, None, None, dt.datetime(2024, 2, 2)),
    ]
    raw = spark.createDataFrame(
        rows,
        "id long, country_code string, country_name string, city string, date date, solar_irradiance_wm2 double, "
        "max_temp_c double, precipitation_mm double, wind_speed_ms double, ingested_at timestamp_ntz",
    )
    m = {(r.month): r for r in energy.monthly_climate(energy.kept_climate(raw)).collect()}
    # (1.00 + 1.01) / 2 = 1.005 exactly, which rounds up; a double mean would round down.
    assert m[1].avg_solar_irradiance == 1.01
    assert m[1].days_recorded == 2 and m[1].total_precipitation_mm == 1.0
    # A month whose rain is all NULL has NULL rain here.
    assert m[2].total_precipitation_mm is None and m[2].days_recorded == 1


def test_global_rank_matches_builtin_rank_with_ties(spark):
    scores = [80.0, 80.0, 70.0, 55.5, 55.5, 55.5, 10.0, 99.99]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "k int, s double")
    ours = {r.k: r.r for r in global_rank(df, "s", "r").collect()}
    builtin = {r.k: r.r for r in df.select("k", F.rank().over(Window.orderBy(F.desc("s"))).alias("r")).collect()}
    assert ours == builtin
    assert [ours[0], ours[1], ours[2]] == [2, 2, 4]


def test_latest_per_key_keeps_ties_and_drops_null_years(spark):
    df = spark.createDataFrame(
        [("A", "a", 2020), ("A", "a2", 2021), ("A", "a3", 2021), ("B", "b", None), ("B", "b", 2019)],
        "country_code string, country_name string, year int",
    )
    got = sorted((r.country_code, r.country_name) for r in latest_per_key(df, ["country_code"], "year").collect())
    assert got == [("A", "a2"), ("A", "a3"), ("B", "b")]


def test_demand_index_cases(spark):
    rows = [
        ("A", "Area", "s", dt.date(2024, 1, 1), 30.0, 20.0, 5.0),
        ("A", "Area", "s", dt.date(2024, 1, 2), 20.0, 150.0, 80.0),
        ("A", "Area", "s", dt.date(2024, 1, 3), None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "country_code string, country_name string, city string, date date, max_temp_c double, "
        "solar_irradiance_wm2 double, precipitation_mm double",
    )
    got = {r.date.day: r.demand_index for r in demand.demand_index(df).collect()}
    assert got[1] == pytest.approx(78.0)
    assert got[2] == pytest.approx(30.0)
    assert got[3] == pytest.approx(77.5)


def test_ordered_report_puts_missing_values_where_readers_look(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("c", 1), ("d", 3)], "name string, n int")
    assert [r.name for r in reports.ordered_report(df, [("n", False)]).collect()] == ["c", "b", "d", "a"]
    assert [r.name for r in reports.ordered_report(df, [("n", True)]).collect()] == ["a", "d", "b", "c"]
