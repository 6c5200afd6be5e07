"""From raw rows to scores and panels, with every expected figure worked out by hand.

Aland in 2023: the monthly means are 220 and 260 W/m², 32 and 40 °C, and 100 mm
of rain fall.  Access of 30 % gives 70 points; (36 - 20) * 3 + (500 - 100) * 0.1
is 88; 20,000 displaced of a million are 2 %, so 20 points; 240 / 3 is 80.  In all
0.4 * 70 + 0.3 * 88 + 0.2 * 20 + 0.1 * (100 - 80) = 60.4.
"""

import datetime as dt

import pytest

from tests.energy_tables import CODES, write_tables
from voltaic import jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("panels"))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_models(spark, root):
    assert rows(jobs.energy_access_by_year(spark, root)) == [
        ("AA", "Aland", 2022, 20.0, 41.0, None, None),
        ("AA", "Aland", 2023, 30.0, None, 1_000_000.0, None),
        ("BB", "Bland", 2023, 90.0, None, 500_000.0, None),
        ("CC", "Cland", 2021, 50.0, None, None, None),
    ]
    assert rows(jobs.annual_climate(spark, root)) == [("AA", 2023, 240.0, 36.0, 100.0, 3.0), ("BB", 2023, 21.0, 23.0, 601.0, 1.0)]
    parts = ["energy_vulnerability_score", "climate_stress_score", "displacement_pressure_score", "solar_opportunity_score"]
    panel = ["country_code", "year", "annual_avg_temp", "total_displaced", "displacement_rate_pct"]
    assert rows(jobs.resilience_scores(spark, root), *panel, *parts, "resilience_priority_score") == [
        ("AA", 2022, None, None, None, 80.0, 15.0, 0.0, 0.0, 46.5),
        ("AA", 2023, 36.0, 20_000, 2.0, 70.0, 88.0, 20.0, 80.0, 60.4),
        ("BB", 2023, 23.0, None, None, 10.0, 9.0, 0.0, 7.0, 16.0),
        ("CC", 2021, None, None, None, 50.0, 15.0, 0.0, 0.0, 34.5),
    ]


def test_panels(spark, root):
    assert rows(jobs.overview_kpis(spark, root)) == [(1_500_000.0, 20_000, 1, 3, 47.5)]
    assert rows(jobs.score_breakdown(spark, root).where("country_code = 'AA'"), "component", "score") == [
        ("Climate Stress", 88.0),
        ("Displacement Pressure", 20.0),
        ("Energy Vulnerability", 70.0),
        ("Solar Opportunity", 80.0),
    ]
    assert rows(jobs.targets_map(spark, root), "country_code", "priority_tier", "iso3", "lat", "lon") == [
        ("AA", "HIGH", "AAA", 1.0, 2.0),
        ("BB", "LOW", None, None, None),
        ("CC", "MEDIUM", "CCC", -3.0, 4.0),
    ]
    assert rows(jobs.top_targets(spark, root, 2), "place", "country_code", "resilience_priority_score") == [(1, "AA", 60.4), (2, "CC", 34.5)]
    assert rows(jobs.monthly_climate_trend(spark, root)) == [
        ("Aland", dt.date(2023, 1, 1), 32.0, 220.0, 30.0),
        ("Aland", dt.date(2023, 2, 1), 40.0, 260.0, 70.0),
        ("Bland", dt.date(2023, 5, 1), 23.0, 21.0, 601.0),
    ]
    assert rows(jobs.series_catalog(spark, root)) == [
        ("AA", "Aland", dt.date(2023, 1, 1), dt.date(2023, 2, 1), 3, 4),
        ("BB", "Bland", dt.date(2023, 5, 1), dt.date(2023, 5, 2), 2, 2),
    ]


def test_forecast_comparison_splits_history_and_forecast(spark, root):
    got = jobs.forecast_comparison(spark, root, codes=["AA"])
    history = rows(got.where("is_historical"), "forecast_date", "segment")
    assert [str(d) for d, _ in history] == ["2023-01-01", "2023-01-02", "2023-02-01"]
    ahead = got.where("not is_historical")
    assert ahead.count() == 730 and ahead.agg({"forecast_date": "min"}).first()[0] == dt.date(2023, 2, 2)
    assert {s for _, s in history}.isdisjoint(r.segment for r in ahead.collect())


def test_ingest_summary(spark, root):
    found = [r for r in rows(jobs.ingest_summary(spark, root)) if any(r[3:])]
    assert found == [
        ("displacement", "AA", None, 1, 1, 0, 0),
        ("displacement", "BB", None, 1, 0, 1, 1),
        ("indicators", "CC", CODES["access"], 1, 0, 2, 1),
        ("weather", "AA", None, 1, 1, 0, 0),
        ("weather", "BB", None, 1, 0, 2, 1),
    ]


def test_daily_sums_of_solar_radiation_are_found(spark, root):
    """Bland's 21 MJ/m² a day are 243.06 W/m², and so 81.02 points in place of 7."""
    got = {r.country_code: r for r in jobs.solar_unit_impact(spark, root).collect()}
    assert {c: r.solar_unit for c, r in got.items()} == {"AA": "mean", "BB": "sum", "CC": None}
    assert got["BB"].annual_avg_solar == pytest.approx(243.0555555)
    assert [(r.score_before, r.score_after, r.rank_after) for _, r in sorted(got.items())] == [(60.4, 60.4, 1), (16.0, 8.6, 3), (34.5, 34.5, 2)]


@pytest.mark.parametrize("values, unit", [([49.0, 51.0], "mean"), ([48.0, 51.0], "sum"), ([49.0], "sum"), ([50.0], "mean"), ([1.0, 49.0, 300.0], "sum"), ([None, 60.0, 1.0, 70.0], "mean")])
def test_unit_follows_the_median(spark, values, unit):
    from voltaic.plans.solar_units import solar_units

    daily = spark.createDataFrame([("A", v) for v in values], "country_code string, solar_irradiance_wm2 double")
    assert solar_units(daily).first().solar_unit == unit
