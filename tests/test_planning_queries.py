"""Stations, neighbours, weights and baskets against plain searches.  All figures are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from voltaic.plans import planning, retail, stations

DAY = dt.date(2020, 1, 1)
DAILY = "country_code string, country_name string, city string, date date, solar_irradiance_wm2 double, max_temp_c double, precipitation_mm double, wind_speed_ms double"


def daily(spark, values):
    """Rows from (area, station, day number, temperature, rain)."""
    return spark.createDataFrame([(a, a, c, DAY + dt.timedelta(d), None, t, r, 1.0) for a, c, d, t, r in values], DAILY)


def test_planted_breaks_are_found(spark):
    rng = random.Random(1)
    season = lambda d: 20 + 8 * math.sin(d / 58)
    rows = [("A", "moved", d, season(d) + rng.gauss(0, 1) + (6 if d >= 700 else 0), 0.0) for d in range(1200) if d % 7]
    rows += [("A", "flat", d, 5.0, 0.0) for d in range(400)] + [("A", "short", d, float(d), 0.0) for d in range(364)] + [("A", "silent", 1, None, 0.0)]
    got = {r.city: r for r in stations.station_breaks(daily(spark, rows)).collect()}
    assert abs((got["moved"].break_date - DAY).days - 700) <= 7 and 5 < got["moved"].shift_c < 6.5
    assert {c: r.days_used for c, r in got.items()} == {"moved": sum(1 for d in range(1200) if d % 7), "flat": 400, "short": 364, "silent": 0}
    assert all(got[c].break_date is got[c].statistic is got[c].shift_c is None for c in ("flat", "short", "silent"))


def test_break_statistic_matches_its_definition(spark):
    rng = random.Random(2)
    temps = [rng.randint(0, 60) / 2 for _ in range(40)]
    (got,) = stations.station_breaks(daily(spark, [("A", "s", d, t, None) for d, t in enumerate(temps)]), least_days=10).collect()
    months = defaultdict(list)
    for d, t in enumerate(temps):
        months[(DAY + dt.timedelta(d)).month].append(t)
    off = [t - sum(m) / len(m) for d, t in enumerate(temps) for m in [months[(DAY + dt.timedelta(d)).month]]]
    mean = sum(off) / 40
    spread = math.sqrt(sum((o - mean) ** 2 for o in off) / 40)
    z = [(o - mean) / spread for o in off]
    score = lambda k: k * (sum(z[:k]) / k) ** 2 + (40 - k) * (sum(z[k:]) / (40 - k)) ** 2
    best = max(range(1, 40), key=score)
    assert got.break_date == DAY + dt.timedelta(best) and got.statistic == pytest.approx(score(best))
    assert got.shift_c == pytest.approx(sum(off[best:]) / (40 - best) - sum(off[:best]) / best)


def test_shocks_end_at_gaps_and_missing_values(spark):
    hot = {40, 41, 42, 43, 59, 60, 61}  # the last three cross into March
    temps = lambda d: None if d == 100 else 30.0 + d / 100 if d in hot else 20.0
    rows = [("A", "s", d, temps(d), None if d == 230 else 0.9 if 200 <= d < 265 else 1.0) for d in range(730) if d != 42]
    got = [(r.kind, (r.first_day - DAY).days, (r.last_day - DAY).days, r.days, r.hottest_c) for r in stations.climate_shocks(daily(spark, rows)).collect()]
    assert sorted(got) == [("dry", 200, 229, 30, 20.0), ("dry", 231, 264, 34, 20.0), ("heat", 59, 61, 3, 30.61)]


def test_drift_is_the_largest_gap_between_shares(spark):
    rng = random.Random(3)
    stored = [("A", "s", d, float(rng.randint(0, 9)), 0.0) for d in range(31)] + [("B", "s", 0, 1.0, None)]
    landed = [("A", "t", d, float(rng.randint(5, 14)), None) for d in range(20)] + [("C", "s", 0, 1.0, None)]
    got = {(r.country_code, r.measure): r for r in stations.landing_drift(daily(spark, stored), daily(spark, landed)).collect()}
    assert set(got) == {("A", "max_temp_c"), ("A", "wind_speed_ms"), ("C", "max_temp_c"), ("C", "wind_speed_ms")}
    old, new = ([t for a, _, _, t, _ in rows if a == "A"] for rows in (stored, landed))
    gap = max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in range(15))
    r = got["A", "max_temp_c"]
    assert r.distance == pytest.approx(gap) and (r.new_values, r.stored_values) == (20, 31)
    assert (r.new_mean, r.stored_mean) == (pytest.approx(sum(new) / 20), pytest.approx(sum(old) / 31))
    assert got["A", "wind_speed_ms"].distance == 0 and got["C", "max_temp_c"].distance is None and got["C", "max_temp_c"].stored_mean is None


def test_ranks_over_all_weights(spark):
    rng = random.Random(4)
    parts = {f"t{k}": [rng.choice([0, 50, 100, rng.randint(0, 10_000) / 100]) for _ in range(4)] for k in range(12)}
    names = ["energy_vulnerability_score", "climate_stress_score", "displacement_pressure_score", "solar_opportunity_score"]
    schema = "country_code string, country_name string, deployment_priority_rank int, " + ", ".join(f"{n} double" for n in names)
    got = planning.rank_sensitivity(spark.createDataFrame([(c, c, 1, *map(float, p)) for c, p in parts.items()], schema)).collect()
    ranks, urgent = defaultdict(list), Counter()
    sets = [w for w in itertools.product(range(11), repeat=4) if sum(w) == 10]
    for w in sets:
        score = {c: sum(a * round(100 * b) for a, b in zip(w, (*p[:3], 100 - p[3]))) for c, p in parts.items()}
        for c in parts:
            ranks[c].append(1 + sum(s > score[c] for s in score.values()))
            urgent[c] += score[c] >= 50_000
    assert len(sets) == 286
    assert {r.country_code: (r.best_rank, r.worst_rank, r.urgent_sets) for r in got} == {c: (min(r), max(r), urgent[c]) for c, r in ranks.items()}


@pytest.mark.parametrize("n", [1, 4, 300])
def test_neighbours_match_all_pairs(spark, n):
    rng = random.Random(n)
    points = {f"a{k:03}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.choice([rng.uniform(-180, 180), rng.uniform(178, 182) - 360 * (k % 2)])) for k in range(n)}
    if n > 100:
        points |= {"p1": (90.0, 0.0), "p2": (90.0, 0.0), "p3": (-90.0, 77.0), "same": points["a007"]}
        points |= {f"c{k}": (10 + k / 1e5, 20.0) for k in range(40)}
    rows = [(c, *p) for c, p in points.items()] + [("none", None, 1.0), ("a000", *points["a000"])]
    got = defaultdict(list)
    for r in planning.nearest_areas(spark.createDataFrame(rows, "country_code string, lat double, lon double")).orderBy("country_code", "place").collect():
        got[r.country_code].append((r.place, r.neighbour_code, r.distance_km))

    def km(a, b):
        (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (points[a], points[b]))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    for a in points:
        best = sorted((km(a, b), b) for b in points if b != a)[:5]
        assert [p for p, _, _ in got[a]] == list(range(1, len(best) + 1))
        assert [d for _, _, d in got[a]] == pytest.approx([d for d, _ in best], abs=1e-6)
    assert "none" not in got


def test_pairs_of_products(spark):
    orders = {"o1": "abba", "o2": "ab", "o3": "ac", "o4": "b", "o5": "", "o6": "abc"}
    rows = [(o, p) for o, products in orders.items() for p in products] + [("o5", None), ("o1", None)]
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in retail.product_pairs(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    assert got == {("a", "b"): (3, 4, 4, 3 * 5 / 16), ("a", "c"): (2, 4, 2, 2 * 5 / 8), ("b", "c"): (1, 4, 2, 5 / 8)}
