"""Whole runs over a few areas worked out by hand: order, restarts, gates and stored tables."""

import pytest

from tests.energy_tables import write_tables
from voltaic import jobs
from voltaic.plans import runs
from voltaic.sources.sinks import append_new_keys, read_current, replace_table, run_timestamp

INGESTS = [jobs.ingest_indicator_payloads, jobs.ingest_weather_payloads, jobs.ingest_displacement_payloads]
NEW = [("CC", 2024), ("BB", "2023-05-03"), ("BB", 2023)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("energy"))


def steps(df):
    return {r.step: (r.status, r.rows) for r in df.collect()}


def test_ingest_and_refresh_share_a_store_in_any_order(spark, root, tmp_path):
    store = str(tmp_path / "ingest-first")
    for ingest, (code, key) in zip(INGESTS, NEW):
        (row,) = ingest(spark, root, store).collect()
        assert (row.country_code, str(row["date"]) if "date" in row else row.year) == (code, key)
        assert ingest(spark, root, store).count() == 0
        assert ingest(spark, root).count() == 1  # a new store compares with the given tables alone
    log = steps(jobs.energy_refresh_run(spark, root, store))
    assert log["ingest"] == ("ok", 0) and log["forecast"][0] == "ok"

    store = str(tmp_path / "refresh-first")
    assert steps(jobs.energy_refresh_run(spark, root, store))["ingest"] == ("ok", 3)
    assert [ingest(spark, root, store).count() for ingest in INGESTS] == [0, 0, 0]
    again = steps(jobs.energy_refresh_run(spark, root, store))
    assert again["ingest"] == ("ok", 0)
    ids = [r.id for r in spark.read.parquet(f"{store}/tables/appended_raw_climate").collect()]
    assert ids == [7]


def test_refresh_goes_on_after_a_stop(spark, root, tmp_path, monkeypatch):
    store = str(tmp_path)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(runs.advice, "deployment_recommendations", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.energy_refresh_run(spark, root, store, run_id="r")
    log = steps(jobs.energy_refresh_run(spark, root, store, run_id="r"))
    assert [log[s][0] for s in ("ingest", "models", "quality_gate", "recommendations", "forecast")] == ["skipped", "skipped", "ok", "ok", "ok"]
    assert read_current(spark, f"{store}/tables/deployment_recommendations").count() == log["recommendations"][1] == 3


def test_failed_gate_stops_all_later_outputs(spark, tmp_path):
    root, store = write_tables(spark, tmp_path / "in", undated=True), str(tmp_path / "out")
    log = steps(jobs.energy_refresh_run(spark, root, store))
    assert [log[s][0] for s in ("quality_gate", "recommendations", "forecast")] == ["error", "stopped", "stopped"]
    kept = spark.createDataFrame([("old",)], "country_code string")
    replace_table(kept, f"{store}/tables/deployment_recommendations")
    assert jobs.deployment_recommendations(spark, root, store).count() == 3
    assert read_current(spark, f"{store}/tables/deployment_recommendations").collect() == kept.collect()


def test_passing_gate_replaces_the_recommendations(spark, root, tmp_path):
    table = f"{tmp_path}/tables/deployment_recommendations"
    replace_table(spark.createDataFrame([("old",)], "country_code string"), table)
    rows = jobs.deployment_recommendations(spark, root, str(tmp_path)).collect()
    assert sorted(read_current(spark, table).collect()) == sorted(rows) and len(rows) == 3


def test_unusable_responses_are_set_aside(spark, root):
    status = {r.payload_id: (r.status, r.rows_decoded) for r in jobs.payload_status(spark, root).collect()}
    assert status == {1: ("ok", 2), 2: ("ok", 2), 3: ("ok", 1), 4: ("http_error", 0), 5: ("malformed", 0)}
    assert sorted((r.payload_id, r.reason, r.body is None) for r in spark.table("quarantine").collect()) == [(4, "http_error", False), (5, "malformed", False)]


def test_rows_of_another_shape_are_refused(spark, tmp_path):
    append_new_keys(spark.createDataFrame([(1, "a")], "k int, v string"), str(tmp_path / "t"), ["k"], run_timestamp())
    other = spark.createDataFrame([("b", 2)], "v string, k int")
    assert append_new_keys(other, str(tmp_path / "t"), ["k"], run_timestamp()).count() == 2
    for schema, row in {"k int": (3,), "k int, v int": (3, 3), "k int, v string, w int": (3, "c", 3)}.items():
        with pytest.raises(ValueError):
            append_new_keys(spark.createDataFrame([row], schema), str(tmp_path / "t"), ["k"], run_timestamp())


def test_scores_are_stored_until_a_raw_table_changes(spark, tmp_path, monkeypatch):
    root = write_tables(spark, tmp_path / "in")
    first = jobs.resilience_scores(spark, root).collect()
    with monkeypatch.context() as m:
        m.setattr(jobs.energy, "score_chain", None)
        assert jobs.resilience_scores(spark, root).collect() == first
        assert jobs.top_targets(spark, root).count() == 3
    more = spark.read.parquet(f"{root}/raw_indicators.parquet").selectExpr("id + 100 id", "'DD' country_code", "'Dland' country_name", "* except (id, country_code, country_name)")
    more.write.mode("append").parquet(f"{root}/raw_indicators.parquet")
    assert "DD" in {r.country_code for r in jobs.resilience_scores(spark, root).collect()}


def test_rescoring_touched_areas_equals_a_full_rebuild(spark, root, tmp_path):
    store = str(tmp_path)
    got = jobs.incremental_scores(spark, root, store)
    assert {(r.country_code, r.rescored) for r in got.collect()} == {("AA", False), ("BB", True), ("CC", True)}
    jobs.energy_refresh_run(spark, root, store)
    full = read_current(spark, f"{store}/tables/resilience_scores")
    assert sorted(got.drop("rescored").collect(), key=str) == sorted(full.collect(), key=str)
    again = jobs.incremental_scores(spark, root, store)
    assert not again.where("rescored").count() and again.drop("rescored").exceptAll(full).count() == 0
