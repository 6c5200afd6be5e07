"""The last values known at a time, against a plain search."""

import random

from tests.energy_tables import write_tables
from voltaic import jobs
from voltaic.operators.asof import join_last_known


def test_last_known_values_equal_a_plain_search(spark):
    rng = random.Random(4)
    known = {(k, t): rng.choice([None, t * 1.5]) for k in "abc" for t in rng.sample(range(40), 8)}
    rows = [(n, rng.choice(["a", "a", "a", "b", "c", "d", None]), rng.choice([None, *range(-2, 45)])) for n in range(400)]
    rows += rows[:5]
    left = spark.createDataFrame(rows, "n int, k string, t int")
    right = spark.createDataFrame([(*key, v) for key, v in known.items()] + [(None, 3, 1.0), ("a", None, 1.0)], "k string, t int, v double")

    def last(k, t):
        times = [at for key, at in known if key == k and t is not None and at <= t]
        return (max(times), known[k, max(times)]) if times else (None, None)

    got = join_last_known(left, right, "k", "t", ["v"])
    assert got.columns == ["n", "k", "t", "t_known", "v"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((n, k, t, *last(k, t)) for n, k, t in rows), key=str)
    assert join_last_known(left.limit(0), right, "k", "t", ["v"]).count() == 0
    assert join_last_known(left, right.limit(0), "k", "t", ["v"]).where("t_known is null").count() == len(rows)


def test_displaced_people_are_set_against_the_last_population(spark, tmp_path):
    root = write_tables(spark, tmp_path)
    later = spark.read.parquet(f"{root}/raw_displacement.parquet").selectExpr("id + 50 as id", "* except (id, year)", "year + 3 as year")
    later.write.mode("append").parquet(f"{root}/raw_displacement.parquet")
    got = {(r.country_code, r.year): (r.population_year, r.years_old, r.displacement_rate_pct) for r in jobs.displacement_burden(spark, root).collect()}
    assert got == {("AA", 2023): (2023, 0, 2.0), ("AA", 2026): (2023, 3, 2.0), ("BB", 2022): (None, None, None), ("BB", 2025): (2023, 2, 0.0002)}
