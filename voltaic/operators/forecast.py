"""Per-series forecasting: piecewise-linear trend plus yearly seasonality.

The model is the additive one of Taylor and Letham, *Forecasting at Scale*
(2018): a continuous piecewise-linear trend with candidate changepoints over
the first 80% of history, shrunk by a Laplace prior, plus a Fourier series of
period 365.25 days with a Gaussian prior.  The posterior mode is found by
iteratively reweighted ridge regression in numpy.

Bounds of future days come from simulated paths of the trend: changes arrive as
often as in the fitted past and are as large, so bounds widen with the horizon
as far as the series' own trend has moved.  The draws are seeded, so a forecast
is the same on every run.

Spark runs one fit per series with ``groupBy(keys).applyInPandas``.  Before
the grouped step the daily rows are reduced to one row per (series, date)
holding the count, sum and sum of squares of ``y``, so a series that pools
many stations still sends at most one row per calendar day to its worker,
and the weighted fit on that table has exactly the least-squares solution
of a fit on every raw row.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class TrendSeasonModel:
    """Fit settings; the defaults follow the published model's defaults."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    yearly_order: int = 10
    period_days: float = 365.25
    interval_width: float = 0.95
    iterations: int = 40
    draws: int = 1000
    seed: int = 20


def _z(width: float) -> float:
    """Two-sided standard normal quantile for an interval of ``width``."""
    return NormalDist().inv_cdf(0.5 + width / 2.0)


def _design(t: np.ndarray, days: np.ndarray, cps: np.ndarray, order: int, period: float) -> np.ndarray:
    cols = [np.ones_like(t), t]
    if len(cps):
        cols.append(np.maximum(0.0, t[:, None] - cps[None, :]))
    x = 2.0 * np.pi * days / period
    k = np.arange(1, order + 1)
    cols.append(np.sin(x[:, None] * k[None, :]))
    cols.append(np.cos(x[:, None] * k[None, :]))
    return np.column_stack([c if c.ndim == 2 else c[:, None] for c in cols])


def trend_shifts(ahead: np.ndarray, rate: float, size: float, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Simulated departures from the last trend: a row for each draw, a column for each time ``ahead`` of the end (rising).

    Changes of slope arrive at ``rate`` per unit of time; their sizes follow a
    Laplace distribution with mean magnitude ``size``.
    """
    horizon = float(ahead[-1])
    draw = np.repeat(np.arange(draws), rng.poisson(rate * horizon, draws))
    when = rng.uniform(0.0, horizon, len(draw))
    change = rng.laplace(0.0, size, len(draw))
    # A change moves every later time by change * (time - when); both terms add up along the row.
    cell = draw * len(ahead) + np.searchsorted(ahead, when)
    add_up = lambda values: np.cumsum(np.bincount(cell, values, draws * len(ahead)).reshape(draws, -1), axis=1)
    return add_up(change) * ahead - add_up(change * when)


def future_bounds(ahead: np.ndarray, rate: float, size: float, sigma: float, model: TrendSeasonModel) -> tuple[np.ndarray, np.ndarray]:
    """How far below and above the estimate the interval reaches at each time ``ahead`` of the end (rising)."""
    rng = np.random.default_rng(model.seed)
    # Noise is spread evenly over its quantiles, in random order.
    noise = np.array([NormalDist().inv_cdf((k + 0.5) / model.draws) for k in rng.permutation(model.draws)])
    paths = trend_shifts(ahead, rate, size, model.draws, rng) + sigma * noise[:, None]
    low, high = np.quantile(paths, [0.5 - model.interval_width / 2.0, 0.5 + model.interval_width / 2.0], axis=0)
    # A trend that may change is never surer than one that does not.
    known = _z(model.interval_width) * sigma
    return np.minimum(low, -known), np.maximum(high, known)


def fit_predict(
    hist_days: np.ndarray,
    n: np.ndarray,
    s1: np.ndarray,
    s2: np.ndarray,
    pred_days: np.ndarray,
    model: TrendSeasonModel = TrendSeasonModel(),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one series from per-day (count, sum, sum of squares); predict ``pred_days``.

    Days are integers (days since the epoch).  Returns estimate, lower and
    upper bound for each predicted day.
    """
    order = np.argsort(hist_days)
    hist_days, n, s1, s2 = hist_days[order], n[order], s1[order], s2[order]
    total = float(n.sum())
    ybar = s1 / n
    scale = float(np.max(np.abs(ybar))) or 1.0
    start, end = float(hist_days[0]), float(hist_days[-1])
    span = (end - start) or 1.0
    t = (hist_days - start) / span
    tp = (pred_days - start) / span

    n_hist = len(hist_days)
    n_cp = min(model.n_changepoints, max(0, int(np.floor(n_hist * model.changepoint_range)) - 1))
    if n_cp > 0:
        last = int(np.floor(n_hist * model.changepoint_range))
        idx = np.linspace(0, last - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.array([])

    X = _design(t, hist_days.astype(float), cps, model.yearly_order, model.period_days)
    y = ybar / scale
    w = n.astype(float)
    p = X.shape[1]
    n_seas = 2 * model.yearly_order
    hinge = slice(2, 2 + len(cps))
    base_prec = np.zeros(p)
    base_prec[0:2] = 1.0 / model.trend_prior_scale**2
    base_prec[p - n_seas :] = 1.0 / model.seasonality_prior_scale**2

    # Sum of squares inside each day, which a fit on daily means cannot reduce.
    within = float(np.sum(np.maximum(s2 / scale**2 - n * y**2, 0.0)))
    sigma2 = max(float(np.var(y)) if n_hist > 1 else 1.0, 1e-6)
    beta = np.zeros(p)
    XtW = X.T * w
    XtWX = XtW @ X
    XtWy = XtW @ y
    tau = model.changepoint_prior_scale
    for _ in range(model.iterations):
        prec = base_prec.copy()
        if len(cps):
            # Laplace prior as a reweighted ridge: |d| ~ d^2 / (2|d_prev|).
            prec[hinge] = 1.0 / (tau * np.maximum(np.abs(beta[hinge]), 1e-4))
        A = XtWX / sigma2 + np.diag(prec)
        beta = np.linalg.solve(A, XtWy / sigma2)
        resid = y - X @ beta
        sigma2 = max((float(np.sum(w * resid**2)) + within) / total, 1e-10)

    Xp = _design(tp, pred_days.astype(float), cps, model.yearly_order, model.period_days)
    yhat = Xp @ beta
    low = np.full(len(yhat), -_z(model.interval_width) * np.sqrt(sigma2))
    high = -low
    future = np.flatnonzero(tp > 1.0)
    if len(future) and len(cps):
        future = future[np.argsort(tp[future], kind="stable")]
        size = float(np.mean(np.abs(beta[hinge])))
        low[future], high[future] = future_bounds(tp[future] - 1.0, len(cps), size, float(np.sqrt(sigma2)), model)
    return yhat * scale, (yhat + low) * scale, (yhat + high) * scale


def forecast_group(pdf: pd.DataFrame, model: TrendSeasonModel = TrendSeasonModel()) -> pd.DataFrame:
    """Grouped-map body: rows of one series, observed days and calendar days mixed.

    Input columns: country_code, country_name, day (int), n, s1, s2 (NULL on
    calendar-only rows), is_historical.  Output: one row per calendar day.
    """
    obs = pdf[pdf["n"].notna() & (pdf["n"] > 0)]
    cal = pdf.drop_duplicates("day").sort_values("day")
    if obs.empty:
        est = lo = hi = np.full(len(cal), np.nan)
    else:
        est, lo, hi = fit_predict(
            obs["day"].to_numpy(np.int64),
            obs["n"].to_numpy(float),
            obs["s1"].to_numpy(float),
            obs["s2"].to_numpy(float),
            cal["day"].to_numpy(np.int64),
            model,
        )
    return pd.DataFrame(
        {
            "country_code": cal["country_code"].to_numpy(),
            "country_name": cal["country_name"].to_numpy(),
            "day": cal["day"].to_numpy(np.int64),
            "predicted_demand_index": np.round(est, 4),
            "lower_bound": np.round(lo, 4),
            "upper_bound": np.round(hi, 4),
            "is_historical": cal["is_historical"].to_numpy(bool),
        }
    )
