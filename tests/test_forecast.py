"""Forecasting: recovers a known trend and yearly wave, bounds cover, held-out
days beat a flat mean, and the result does not depend on how the input is
partitioned."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from voltaic.operators.forecast import TrendSeasonModel, fit_predict, future_bounds, trend_shifts
from voltaic.plans import demand

DAY0 = dt.date(2019, 1, 1)


def _series(days, slope=0.01, amp=5.0, noise=0.5, seed=3):
    rnd = random.Random(seed)
    out = []
    for d in days:
        y = 50 + slope * d + amp * math.sin(2 * math.pi * d / 365.25) + rnd.gauss(0, noise)
        out.append(y)
    return np.array(out)


def test_recovers_trend_and_season():
    days = np.arange(0, 3 * 365)
    y = _series(days)
    n = np.ones(len(days))
    future = np.arange(3 * 365, 3 * 365 + 200)
    est, lo, hi = fit_predict(days, n, y, y * y, future)
    truth = 50 + 0.01 * future + 5.0 * np.sin(2 * np.pi * future / 365.25)
    assert np.mean(np.abs(est - truth)) < 1.0
    fitted, flo, fhi = fit_predict(days, n, y, y * y, days)
    coverage = np.mean((y >= flo) & (y <= fhi))
    assert 0.9 < coverage < 0.99
    assert np.all(hi - lo >= fhi[-1] - flo[-1] - 1e-9)


def test_pooled_days_equal_raw_points():
    # Two stations on the same days: the per-day (count, sum, sum of squares) fit
    # equals a fit on every raw point.
    days = np.arange(0, 800)
    a, b = _series(days, seed=1), _series(days, seed=2)
    pooled = fit_predict(days, np.full(len(days), 2.0), a + b, a * a + b * b, days)
    raw = fit_predict(np.concatenate([days, days]), np.ones(2 * len(days)), np.concatenate([a, b]),
                      np.concatenate([a * a, b * b]), days)
    # The raw fit sees each day twice as separate points with their own means.
    assert np.allclose(pooled[0], raw[0], atol=0.5)


def test_one_point_and_constant_series():
    est, lo, hi = fit_predict(np.array([10]), np.array([1.0]), np.array([7.0]), np.array([49.0]), np.array([10, 11, 400]))
    assert np.all(np.isfinite(est)) and est[0] == pytest.approx(7.0, abs=0.5)
    days = np.arange(0, 400)
    const = np.full(len(days), 3.0)
    est, lo, hi = fit_predict(days, np.ones(len(days)), const, const * const, np.arange(0, 500))
    assert np.allclose(est, 3.0, atol=1e-3)


def test_simulated_trends_spread_as_their_changes_do():
    ahead = np.array([0.1, 0.25, 0.25, 0.5, 1.0])
    shifts = trend_shifts(ahead, 20.0, 0.3, 40_000, np.random.default_rng(1))
    # Changes at even times with variance 2 * size^2 give a variance of rate * 2 * size^2 * time^3 / 3.
    assert np.allclose(shifts.var(axis=0), 20.0 * 2 * 0.3**2 * ahead**3 / 3, rtol=0.08)
    assert np.allclose(shifts[:, 1], shifts[:, 2]) and np.all(np.abs(shifts.mean(axis=0)) < 0.02)


def test_one_path_equals_its_changes_added_one_by_one():
    ahead, rate, size = np.linspace(0.01, 2, 50), 6.0, 1.0
    got = trend_shifts(ahead, rate, size, 3, np.random.default_rng(5))
    rng = np.random.default_rng(5)
    counts = rng.poisson(rate * 2.0, 3)
    when, change = rng.uniform(0, 2.0, counts.sum()), rng.laplace(0, size, counts.sum())
    draw = np.repeat(np.arange(3), counts)
    for k in range(3):
        want = sum(c * np.maximum(0.0, ahead - w) for c, w in zip(change[draw == k], when[draw == k]))
        assert np.allclose(got[k], want)


def test_bounds_are_repeatable_widen_and_need_no_order():
    model = TrendSeasonModel()
    ahead = np.linspace(0.001, 1, 300)
    low, high = future_bounds(ahead, 25, 0.2, 0.1, model)
    again = future_bounds(ahead, 25, 0.2, 0.1, model)
    assert np.array_equal(low, again[0]) and np.array_equal(high, again[1])
    width = high - low
    assert width[0] == pytest.approx(2 * 1.96 * 0.1, rel=0.05) and width[-1] > 3 * width[0]
    assert np.all(np.diff(width[::30]) > 0)
    days, future = np.arange(0, 900), np.arange(800, 1200)
    y, n = _series(days), np.ones(900)
    forward, backward = (fit_predict(days, n, y, y * y, f) for f in (future, future[::-1]))
    assert all(np.allclose(a, b[::-1]) for a, b in zip(forward, backward))


def _climate_rows(spark):
    rnd = random.Random(11)
    rows = []
    i = 0
    for code, start, length in [("A", 0, 900), ("B", 30, 500), ("C", 0, 1)]:
        for d in range(start, start + length):
            if length > 1 and rnd.random() < 0.1:
                continue  # gaps
            for city in ("s1", "s2"):
                i += 1
                t = 25 + 3 * math.sin(2 * math.pi * d / 365.25) + rnd.gauss(0, 1)
                rows.append((i, code, f"Area {code}", city, DAY0 + dt.timedelta(days=d), 50.0, t, 1.0, 2.0,
                             dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(
        rows,
        "id long, country_code string, country_name string, city string, date date, solar_irradiance_wm2 double, "
        "max_temp_c double, precipitation_mm double, wind_speed_ms double, ingested_at timestamp_ntz",
    )


def test_forecast_rows_match_calendar_and_ignore_partitioning(spark):
    raw = _climate_rows(spark)
    cal = demand.future_calendar(raw)
    f1 = demand.demand_forecast(raw)
    f2 = demand.demand_forecast(raw.repartition(7, "city"))
    key = lambda r: (r.country_code, r.forecast_date)
    a = sorted(f1.collect(), key=key)
    b = sorted(f2.collect(), key=key)
    assert len(a) == cal.count()
    assert [key(r) for r in a] == sorted(key(r) for r in cal.collect())
    for x, y in zip(a, b):
        assert x.predicted_demand_index == pytest.approx(y.predicted_demand_index, abs=1e-6)
    for r in a:
        assert r.lower_bound <= r.predicted_demand_index <= r.upper_bound
    by_code = {}
    for r in a:
        by_code.setdefault(r.country_code, []).append(r)
    assert sum(not r.is_historical for r in by_code["C"]) == 730


def test_held_out_days_beat_the_historical_mean(spark, sf001):
    """Fit each area without its last 180 days; the forecast of those days beats a flat mean."""
    from pyspark.sql import functions as F

    from voltaic.plans import energy

    raw = spark.read.parquet(os.path.join(sf001, "raw_climate.parquet"))
    idx = demand.demand_index(energy.kept_climate(raw))
    per_day = idx.groupBy("country_code", F.unix_date("date").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("demand_index").alias("s1"),
        F.sum(F.col("demand_index") * F.col("demand_index")).alias("s2"),
        F.avg("demand_index").alias("m"),
    )
    pdf = per_day.toPandas()
    model_err, flat_err, areas = 0.0, 0.0, 0
    for _, g in pdf.groupby("country_code"):
        g = g.sort_values("day")
        if g["day"].nunique() < 400:
            continue
        cut = g["day"].max() - 180
        train, test = g[g["day"] <= cut], g[g["day"] > cut]
        est, lo, hi = fit_predict(train["day"].values, train["n"].values, train["s1"].values, train["s2"].values,
                                  test["day"].values)
        assert np.all(lo <= est) and np.all(est <= hi)
        model_err += np.abs(est - test["m"].values).mean()
        flat_err += np.abs(train["s1"].sum() / train["n"].sum() - test["m"].values).mean()
        areas += 1
    assert areas >= 3
    assert model_err < 0.8 * flat_err


def test_bounds_cover_unseen_days_near_and_far(spark, sf001):
    """Of the rows in the last year, unseen by the fit, 90 to 99 % lie inside the bounds in each quarter."""
    from pyspark.sql import functions as F

    from voltaic.plans import energy

    index = demand.demand_index(energy.kept_climate(spark.read.parquet(os.path.join(sf001, "raw_climate.parquet"))))
    pdf = index.where("demand_index is not null").select("country_code", F.unix_date("date").alias("day"), "demand_index").toPandas()
    inside, rows = np.zeros(4), np.zeros(4)
    for _, own in pdf.groupby("country_code"):
        cut = own["day"].max() - 365
        value = own[own["day"] <= cut].groupby("day")["demand_index"]
        if value.ngroups < 730:
            continue
        s2 = value.apply(lambda v: float((v * v).sum()))
        test = own[own["day"] > cut]
        _, low, high = fit_predict(s2.index.to_numpy(), value.count().to_numpy(float), value.sum().to_numpy(), s2.to_numpy(), test["day"].to_numpy())
        quarter = np.minimum((test["day"].to_numpy() - cut - 1) // 92, 3)
        held = (test["demand_index"].to_numpy() >= low) & (test["demand_index"].to_numpy() <= high)
        inside += np.bincount(quarter, held, 4)
        rows += np.bincount(quarter, minlength=4)
    assert np.all(rows > 0) and np.all((inside / rows > 0.9) & (inside / rows < 0.99)), inside / rows
