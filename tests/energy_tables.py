"""A few areas worked out by hand.  All figures and responses are made up for the tests."""

import datetime as dt
import json

T0 = dt.datetime(2026, 1, 1)
CODES = {"access": "EG.ELC.ACCS.ZS", "poverty": "SI.POV.DDAY", "population": "SP.POP.TOTL", "gdp": "NY.GDP.PCAP.CD"}

INDICATORS = [
    ("AA", "Aland", "access", 2022, 20.0),
    ("AA", "Aland", "access", 2023, 30.0),
    ("AA", "Aland", "population", 2023, 1_000_000.0),
    ("AA", "Aland", "poverty", 2022, 41.0),
    ("BB", "Bland", "access", 2023, 90.0),
    ("BB", "Bland", "population", 2023, 500_000.0),
    ("CC", "Cland", "access", 2021, 50.0),
]
# Two months with different numbers of days: each month weighs the same in a year's mean.
WEATHER = [
    ("AA", "Aland", "a1", "2023-01-01", 200.0, 30.0, 10.0, 2.0),
    ("AA", "Aland", "a1", "2023-01-02", 220.0, 32.0, 20.0, None),
    ("AA", "Aland", "a2", "2023-01-02", 240.0, 34.0, 0.0, 4.0),
    ("AA", "Aland", "a1", "2023-02-01", 260.0, 40.0, 70.0, 3.0),
    ("BB", "Bland", "b1", "2023-05-01", 20.0, 22.0, 600.0, 1.0),
    ("BB", "Bland", "b1", "2023-05-02", 22.0, 24.0, 1.0, 1.0),
]
DISPLACED = [("AA", "Aland", 2023, 10_000, 5_000, 4_000, 1_000), ("BB", "Bland", 2022, 1, 0, 0, 0)]
GEO = [("AA", "AAA", 1.0, 2.0), ("CC", "CCC", -3.0, 4.0)]


def _weather_body(*days):
    time, temps = zip(*days)
    return json.dumps({"daily": {"time": time, "temperature_2m_max": temps}})


PAYLOADS = [
    ("indicators", "CC", "Cland", None, CODES["access"], 200, json.dumps([{}, [{"date": "2021", "value": 99}, {"date": "2024", "value": 10}]])),
    ("weather", "BB", "Bland", "b1", None, 200, _weather_body(("2023-05-02", 50.0), ("2023-05-03", 26.0))),
    ("displacement", "BB", "Bland", None, None, 200, json.dumps({"items": [{"year": 2023, "idps": "7"}]})),
    ("weather", "AA", "Aland", "a1", None, 503, "busy"),
    ("displacement", "AA", "Aland", None, None, 200, json.dumps({"items": [{"year": 2024, "idps": "-"}]})),
]


def write_tables(spark, root, undated=False):
    """Store the tables under ``root``; ``undated`` adds a displacement row without a year, which fails a data test."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    numbered = lambda rows: [(k, *r, T0) for k, r in enumerate(rows, 1)]
    write(
        "raw_indicators",
        numbered([(c, n, CODES[i], i, y, v) for c, n, i, y, v in INDICATORS]),
        "id long, country_code string, country_name string, indicator_code string, indicator_name string, year int, value double, ingested_at timestamp_ntz",
    )
    write(
        "raw_climate",
        numbered([(*r[:3], dt.date.fromisoformat(r[3]), *r[4:]) for r in WEATHER]),
        "id long, country_code string, country_name string, city string, date date, solar_irradiance_wm2 double, max_temp_c double, precipitation_mm double, wind_speed_ms double, ingested_at timestamp_ntz",
    )
    displaced = DISPLACED + ([("AA", "Aland", None, 1, 1, 1, 1)] if undated else [])
    write(
        "raw_displacement",
        numbered([(*r, sum(r[3:])) for r in displaced]),
        "id long, country_code string, country_name string, year int, refugees long, asylum_seekers long, idps long, stateless long, total_displaced long, ingested_at timestamp_ntz",
    )
    write("area_geo", GEO, "country_code string, iso3 string, lat double, lon double")
    write(
        "payloads",
        [(k, s, c, n, city, i, i, status, body, T0) for k, (s, c, n, city, i, status, body) in enumerate(PAYLOADS, 1)],
        "payload_id long, source string, country_code string, country_name string, city string, indicator_code string, indicator_name string, http_status int, body string, landed_at timestamp_ntz",
    )
    return str(root)
