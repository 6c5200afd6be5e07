"""Declared data tests each catch a planted defect; advice rules and formatting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaic.operators.quality import Check, CheckedWriter, QualityGateError, enforce, quality_report
from voltaic.plans import advice


def test_each_check_fails_on_its_defect_and_nulls_pass(spark):
    child = spark.createDataFrame(
        [(1, "a", "x", 2, 2), (2, "a", "y", 1, 3), (None, None, None, None, None), (3, "b", "z", 5, 5)],
        "id int, k string, tag string, lhs int, rhs int",
    )
    parent = spark.createDataFrame([("a",)], "k string")
    checks = [
        Check("not_null", "child", "id"),
        Check("unique", "child", "k"),
        Check("accepted_values", "child", "tag", values=("x", "y")),
        Check("relationships", "child", "k", parent="parent", parent_field="k"),
        Check("expression", "child", "1", predicate="lhs = rhs", name="expression:child.1", severity="warn"),
    ]
    rows = {r.test: (r.failures, r.status) for r in quality_report(checks, {"child": child, "parent": parent}).collect()}
    assert rows == {
        "not_null:child.id": (1, "error"),
        "unique:child.k": (1, "error"),
        "accepted_values:child.tag": (1, "error"),
        "relationships:child.k": (1, "error"),
        "expression:child.1": (1, "warn"),
    }


def test_row_checks_are_counted_while_a_table_is_written(spark, tmp_path):
    checks = [
        Check("not_null", "t", "k"),
        Check("expression", "t", "1", predicate="k < 90", severity="warn"),
        Check("unique", "t", "k"),
        Check("not_null", "empty", "k"),
        Check("not_null", "other", "k"),
    ]
    table = spark.range(100).selectExpr("nullif(id % 99, 5) as k").repartition(7)
    frames = {"t": table, "empty": table.where("k > 1000"), "other": table.where("k is null")}

    def write(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    writer = CheckedWriter(checks, write)
    stored = {name: writer(df, name) for name, df in frames.items() if name != "other"}
    assert writer.failures["not_null:t.k"] == 1 and writer.failures["expression:t.1"] == 9
    report = quality_report(checks, stored | {"other": frames["other"]}, writer.failures)
    assert sorted(report.collect()) == sorted(quality_report(checks, frames).collect())
    # Only the key check reads the stored table.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_warning_passes_the_gate_and_error_stops_it(spark):
    df = spark.createDataFrame([(None,)], "x int")
    warn_only = quality_report([Check("not_null", "t", "x", severity="warn")], {"t": df})
    assert enforce(warn_only).passed
    with pytest.raises(QualityGateError):
        enforce(quality_report([Check("not_null", "t", "x")], {"t": df}))


TARGET_SCHEMA = (
    "country_code string, country_name string, year int, electricity_access_pct double, poverty_rate double, "
    "population double, gdp_per_capita double, annual_avg_solar double, annual_avg_temp double, "
    "annual_precipitation double, total_displaced long, displacement_rate_pct double, "
    "energy_vulnerability_score double, climate_stress_score double, displacement_pressure_score double, "
    "solar_opportunity_score double, resilience_priority_score double, deployment_priority_rank int, priority_tier string"
)


def _target(code, access, poverty, solar, temp, displaced, tier, year=2024, pop=None, gdp=None):
    return (code, "n", year, access, poverty, pop, gdp, solar, temp, None, displaced, None, 0.0, 0.0, 0.0, 0.0, 0.0, 1, tier)


def test_rule_branches_at_cut_offs_and_formatting(spark):
    rows = [
        _target("A", 30.0, 40.0, 200.0, 30.0, 500000, "CRITICAL"),
        _target("B", 29.99, 40.01, 200.01, 30.01, 500001, "HIGH"),
        _target("C", 59.99, None, 150.0, None, 100000, "MEDIUM"),
        _target("D", None, 48.25, 150.01, 48.25, 100001, "LOW"),
    ]
    df = spark.createDataFrame(rows, TARGET_SCHEMA)
    got = {r.country_code: r for r in advice.recommendation_rules(df).collect()}
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a.tier_rule, a.solar_rule, a.access_rule, a.displaced_rule, a.poverty_rule, a.heat_rule) == (
        "critical", "moderate", "significant_gap", "significant", None, None)
    assert (b.tier_rule, b.solar_rule, b.access_rule, b.displaced_rule, b.poverty_rule, b.heat_rule) == (
        "high", "strong", "critical_gap", "large", "subsidise", "cooling")
    assert (c.solar_rule, c.access_rule, c.displaced_rule, c.poverty_shown) == ("hybrid", "significant_gap", None, None)
    assert (d.tier_rule, d.solar_rule, d.access_rule, d.access_shown) == ("lower", "moderate", "critical_gap", "0.0")
    # Exact binary halves round to even; thousands get commas.
    assert (d.poverty_shown, d.heat_shown, d.displaced_shown) == ("48.2", "48.2", "100,001")
    assert b.displaced_shown == "500,001" and b.solar_shown == "200.0"


def test_recommendation_text_joins_chosen_sentences(spark):
    df = spark.createDataFrame([_target("B", 29.99, 40.01, 200.01, 30.01, 500001, "HIGH")], TARGET_SCHEMA)
    scores = spark.createDataFrame([], TARGET_SCHEMA).drop("deployment_priority_rank", "priority_tier")
    ts = F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    row = advice.deployment_recommendations(df, scores, ts).first()
    text = row.recommendation
    for shown in ("200.0", "30.0", "500,001", "40.0", "30.0"):
        assert shown in text
    assert "  " not in text and text.count(".") >= 6
    assert row.generated_at == dt.datetime(2026, 6, 1)


def test_donor_fills_all_four_from_one_row(spark):
    targets = spark.createDataFrame([_target("A", None, None, 1.0, 1.0, 0, "LOW", year=2024)], TARGET_SCHEMA)
    scores = spark.createDataFrame(
        [
            # The latest year with access is the donor, even though an older year has poverty.
            _target("A", 50.0, None, 1.0, 1.0, 0, "LOW", year=2022, pop=7.0, gdp=None)[:17],
            _target("A", 40.0, 33.0, 1.0, 1.0, 0, "LOW", year=2021, pop=6.0, gdp=9.0)[:17],
            _target("A", None, 99.0, 1.0, 1.0, 0, "LOW", year=2023, pop=8.0, gdp=8.0)[:17],
        ],
        ", ".join(TARGET_SCHEMA.split(", ")[:17]),
    )
    r = advice.backfill_from_latest(targets, scores).first()
    assert (r.electricity_access_pct, r.poverty_rate, r.population, r.gdp_per_capita) == (50.0, None, 7.0, None)
