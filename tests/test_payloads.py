"""Decoding landed responses: the planted shapes each land in the right bucket.

All response bodies below are made up for the test.
"""

import datetime as dt
import json

import pytest

from voltaic.plans import ingest
from voltaic.sources import payloads as pl

SCHEMA = (
    "payload_id long, source string, country_code string, country_name string, city string, "
    "indicator_code string, indicator_name string, http_status int, body string, landed_at timestamp_ntz"
)
T = dt.datetime(2026, 6, 1)


def _frame(spark, rows):
    full = []
    for i, (source, status, body, extra) in enumerate(rows, start=1):
        full.append(
            (
                i,
                source,
                extra.get("code", "A"),
                "Area",
                extra.get("city"),
                extra.get("ind"),
                "name" if extra.get("ind") else None,
                status,
                body,
                extra.get("at", T),
            )
        )
    return spark.createDataFrame(full, SCHEMA)


def _status(spark, rows):
    df = _frame(spark, rows)
    return {r.payload_id: (r.status, r.rows_decoded) for r in pl.classify_payloads(df).collect()}


def ind(body):
    return ("indicators", 200, body if isinstance(body, str) else json.dumps(body), {"ind": "SP.POP.TOTL"})


def test_indicator_bodies(spark):
    rows = [
        ind([{"page": 1}, [{"date": "2023", "value": 40.0}, {"date": "2022", "value": None}, {"date": "2021", "value": 0}]]),
        ind([{"message": "bad"}]),  # one element
        ind([{"page": 1}, None]),  # NULL second element
        ind([{"page": 1}, []]),
        ind([{"page": 1}, [{"date": "2025Q1", "value": 1.0}]]),  # not an integer year
        ind('[{"page":1},[{"date":"2023","value":4'),  # truncated
        ("indicators", 500, "Service unavailable", {"ind": "SP.POP.TOTL"}),
        ("indicators", None, None, {"ind": "SP.POP.TOTL"}),
        ind({"not": "an array"}),
    ]
    got = _status(spark, rows)
    assert got == {
        1: ("ok", 2),
        2: ("empty", 0),
        3: ("empty", 0),
        4: ("empty", 0),
        5: ("malformed", 0),
        6: ("malformed", 0),
        7: ("http_error", 0),
        8: ("http_error", 0),
        9: ("malformed", 0),
    }
    decoded = sorted((r.year, r.value) for r in pl.decode_indicators(_frame(spark, rows)).collect())
    # NULL values are dropped, zeros kept.
    assert decoded == [(2021, 0.0), (2023, 40.0)]


def wx(daily, status=200, city="S"):
    body = json.dumps({"latitude": 1.0, "daily": daily} if daily is not None else {"error": True})
    return ("weather", status, body, {"city": city})


def test_weather_arrays_short_long_missing(spark):
    rows = [
        wx(
            {
                "time": ["2024-01-01", "2024-01-02", None, "2024-01-04"],
                "shortwave_radiation_sum": [10.0, None],  # too short
                "temperature_2m_max": [30.0, 31.0, 32.0, 33.0, 34.0],  # too long
                "precipitation_sum": [1.0, 2.0, 3.0, 4.0],
            }  # wind absent
        ),
        wx(None),
        wx({"time": []}),
        ("weather", 200, "{not json", {"city": "S"}),
    ]
    got = _status(spark, rows)
    assert got == {1: ("ok", 3), 2: ("empty", 0), 3: ("empty", 0), 4: ("malformed", 0)}
    out = {r.date.day: r for r in pl.decode_daily_weather(_frame(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 4]
    assert (out[1].solar_irradiance_wm2, out[1].max_temp_c, out[1].wind_speed_ms) == (10.0, 30.0, None)
    assert (out[2].solar_irradiance_wm2, out[4].solar_irradiance_wm2) == (None, None)
    assert out[4].max_temp_c == 33.0 and out[4].precipitation_mm == 4.0


def disp(body):
    return ("displacement", 200, json.dumps(body), {})


def test_displacement_counts(spark):
    rows = [
        disp({"items": [], "data": [{"year": 2020, "refugees": "7", "asylum_seekers": "", "idps": None}, {"year": None, "refugees": 1}]}),
        disp({"items": [{"year": 2020, "refugees": "-"}]}),
        disp({"results": [{"year": 2020, "refugees": 12.5}]}),
        disp({"population": [{"year": 2020, "refugees": "12.5"}]}),
        disp({"message": "no data"}),
    ]
    got = _status(spark, rows)
    assert got == {1: ("ok", 1), 2: ("malformed", 0), 3: ("malformed", 0), 4: ("malformed", 0), 5: ("empty", 0)}
    out = pl.decode_displacement(_frame(spark, rows)).collect()
    assert [(r.year, r.refugees, r.asylum_seekers, r.idps, r.stateless, r.total_displaced) for r in out] == [
        (2020, 7, 0, 0, 0, 7)
    ]


def test_earliest_landing_wins_and_existing_keys_are_skipped(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("indicators", 200, json.dumps([{}, [{"date": "2020", "value": 2.0}]]), {"ind": "X", "at": late}),
        ("indicators", 200, json.dumps([{}, [{"date": "2020", "value": 1.0}, {"date": "2019", "value": 5.0}]]), {"ind": "X", "at": early}),
    ]
    payloads = _frame(spark, rows)
    existing = spark.createDataFrame([("A", "X", 2019)], "country_code string, indicator_code string, year int")
    out = ingest.ingest_indicator_payloads(payloads, existing).collect()
    assert [(r.year, r.value) for r in out] == [(2020, 1.0)]


@pytest.mark.parametrize("source", ["indicators", "weather", "displacement"])
def test_reingesting_after_append_returns_nothing(spark, sf001, source):
    from voltaic.sources.tables import Tables

    t = Tables(spark, sf001)
    target = {"indicators": t.indicators, "weather": t.climate, "displacement": t.displacement}[source]
    new = ingest.new_rows(t.payloads, target, source)
    keys = ingest.KEYS[source]
    appended = target.select(*keys).unionByName(new.select(*keys))
    assert new.count() > 0
    assert ingest.new_rows(t.payloads, appended, source).count() == 0


def test_whole_body_must_be_json(spark):
    """Bodies made up for the test: text after the value, joined objects and repeated keys."""
    bodies = ['{"daily": {}} oops', '{"a": 1}{"b": 2}', '{"a": 1, "a": 2}', '{"a": 1}', '{"a": 1}}', '{"a": 1}], [2']
    rows = [(k, "weather", 200, b) for k, b in enumerate(bodies)] + [(6, "elsewhere", 500, "x"), (7, "elsewhere", 200, "{}")]
    df = spark.createDataFrame(rows, "payload_id long, source string, http_status int, body string")
    got = {r.payload_id: r.status for r in pl.classify_payloads(df).collect()}
    assert got == {0: "malformed", 1: "malformed", 2: "empty", 3: "empty", 4: "malformed", 5: "malformed", 6: "http_error", 7: "malformed"}


def test_years_as_numbers_and_times_that_are_no_dates(spark):
    """A year counts with or without quotes; a time that is no date is counted but gives no row."""
    rows = [
        ind([{}, [{"date": 2023, "value": 1.0}]]),
        ind([{}, [{"date": 2023.5, "value": 1.0}]]),
        ("weather", 200, json.dumps({"daily": {"time": ["2024-01-01", "soon", None]}}), {"city": "c"}),
    ]
    assert _status(spark, rows) == {1: ("ok", 1), 2: ("malformed", 0), 3: ("ok", 2)}
    df = _frame(spark, rows)
    assert [r.year for r in pl.decode_indicators(df).collect()] == [2023]
    assert [str(r.date) for r in pl.decode_daily_weather(df).collect()] == ["2024-01-01"]
