"""Jobs: each reads the tables under ``root`` and returns one result DataFrame.

These are the entry points a scheduler or notebook calls.  Each returns a
DataFrame.  Jobs whose result is a table store it under a warehouse folder,
where a new version replaces the old one only once it is complete, and publish
the stored rows as a view; their text says so.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage
from voltaic.operators.quality import CheckedWriter
from voltaic.plans import advice, audits, demand, energy, energy_gate, impact, ingest, landing, planning, reports, retail, runs, solar_units, stations
from voltaic.session import work_dir
from voltaic.sources import payloads
from voltaic.sources.sinks import path_exists, publish, read_current, read_text, replace_table, run_timestamp, write_text
from voltaic.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> str:
    """Where results are stored: by default a folder for these inputs in the session's shared work folder."""
    return warehouse or f"{work_dir(spark).rstrip('/')}/warehouse-{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def _new_store(spark: SparkSession) -> str:
    """A folder of its own for the raw rows that a job takes in."""
    return f"{work_dir(spark).rstrip('/')}/store-{uuid.uuid4().hex}"


def _stored(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table ``name`` by ``df`` and publish its stored rows."""
    return publish(replace_table(df, f"{_warehouse(df.sparkSession, root)}/tables/{name}"), name)


# ---------------------------------------------------------------------------
# Energy panel


def energy_access_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Indicator panel per (area, name, year); published as ``energy_access_by_year``."""
    t = _tables(spark, root)
    df = energy.energy_access_by_year(energy.kept_indicators(t.indicators, list(energy.PANEL_INDICATORS)))
    return publish(df, "energy_access_by_year")


def monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly climate per (area, name, year, month); published as ``monthly_climate``."""
    t = _tables(spark, root)
    return publish(energy.monthly_climate(energy.kept_climate(t.climate)), "monthly_climate")


def annual_climate(spark: SparkSession, root: str) -> DataFrame:
    """Annual climate per (area, year) from the rounded monthly figures."""
    t = _tables(spark, root)
    return energy.annual_climate(energy.monthly_climate_exact(energy.kept_climate(t.climate)))


def displacement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Displacement counts with the displaced share of the population; published as ``displacement_rates``."""
    t = _tables(spark, root)
    ind = energy.kept_indicators(t.indicators, [energy.POPULATION_CODE])
    df = energy.displacement_rates(energy.kept_displacement(t.displacement), ind)
    return publish(df, "displacement_rates")


def displacement_burden(spark: SparkSession, root: str) -> DataFrame:
    """Displacement counts as a share of the last population known by their year, with the age of that figure."""
    t = _tables(spark, root)
    ind = energy.kept_indicators(t.indicators, [energy.POPULATION_CODE])
    return energy.displacement_burden(energy.kept_displacement(t.displacement), ind)


def resilience_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores per (area, name, year); stored as the table ``resilience_scores``."""
    return publish(_scores(_tables(spark, root)), "resilience_scores")


def deployment_targets(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year targets, ranked and tiered; stored as the table ``deployment_targets``."""
    _, targets = _scores_and_targets(_tables(spark, root))
    return _stored(targets, root, "deployment_targets")


def _scores(t: Tables, daily: DataFrame | None = None) -> DataFrame:
    """The stored table ``resilience_scores``, rebuilt first if a raw table changed since.

    ``daily`` are the kept rows of the daily weather, from callers that have them stored.

    Every panel reads the scores, and only a rebuild reads the daily weather.
    The state of the raw tables is noted once the scores are stored, together with
    the version it belongs to, so a rebuild that was stopped is done again.
    """
    table = f"{_warehouse(t.spark, t.root)}/tables/resilience_scores"
    note = f"{table}/_inputs"
    state = t.state(*landing.RAW_FOR_SOURCE.values())
    version = read_text(t.spark, f"{table}/_current")
    if version and read_text(t.spark, note) == f"{state} {version}":
        return read_current(t.spark, table)
    pieces = None if daily is None else energy.monthly_partials(daily)
    scores = replace_table(energy.score_chain(t.indicators, t.climate, t.displacement, monthly_pieces=pieces), table)
    write_text(t.spark, note, f"{state} {read_text(t.spark, f'{table}/_current')}")
    return scores


def _scores_and_targets(t: Tables, daily: DataFrame | None = None):
    """The stored scores and the targets that follow from them."""
    scores = _scores(t, daily)
    return scores, energy.deployment_targets(scores)


# ---------------------------------------------------------------------------
# Advice


def recommendation_rules(spark: SparkSession, root: str) -> DataFrame:
    """Branch of each advice rule and the value its sentence shows, per target."""
    scores, targets = _scores_and_targets(_tables(spark, root))
    return advice.recommendation_rules(advice.backfill_from_latest(targets, scores))


# ---------------------------------------------------------------------------
# Dashboard panels


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over the targets and all scored years."""
    scores, targets = _scores_and_targets(_tables(spark, root))
    return reports.overview_kpis(targets, scores)


def score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Four labelled component scores per target."""
    _, targets = _scores_and_targets(_tables(spark, root))
    return reports.score_breakdown(targets)


def targets_map(spark: SparkSession, root: str) -> DataFrame:
    """Targets with display code and coordinates."""
    t = _tables(spark, root)
    _, targets = _scores_and_targets(t)
    return reports.targets_map(targets, t.geo)


def monthly_climate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded monthly climate per area name."""
    t = _tables(spark, root)
    return reports.monthly_climate_trend(energy.kept_climate(t.climate))


def top_targets(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most urgent targets."""
    _, targets = _scores_and_targets(_tables(spark, root))
    return reports.top_targets(targets, k)


def targets_report(spark: SparkSession, root: str) -> DataFrame:
    """All targets in the order of their rank, for export."""
    _, targets = _scores_and_targets(_tables(spark, root))
    return reports.ordered_report(targets, "deployment_targets")


def forecast_comparison(spark: SparkSession, root: str, codes: list[str] | None = None, k: int = 3) -> DataFrame:
    """Forecast rows of the chosen areas (default: the top ``k`` targets), split history/forecast."""
    t = _tables(spark, root)
    if codes is None:
        _, targets = _scores_and_targets(t)
        chosen = reports.top_targets(targets, k).select("country_code")
    else:
        chosen = spark.createDataFrame([(c,) for c in codes], "country_code string")
    forecast = demand.demand_forecast(energy.kept_climate(t.climate), codes=chosen, materialize=stage)
    return reports.forecast_comparison(forecast, chosen)


def dashboard_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the dashboard's five tables as reports in reading order; return the place of every row."""
    t = _tables(spark, root)
    folder = f"{_warehouse(spark, root)}/reports"
    # The weather report holds the kept daily rows, so the other reports read those.
    weather = reports.write_report(t.climate.where("date is not null"), "weather", folder, energy.first_daily_rows)
    daily = weather.drop("position")
    scores, targets = _scores_and_targets(t, daily)
    tables = {
        "targets": targets,
        "recommendations": advice.deployment_recommendations(targets, scores, run_timestamp()),
        "scores": scores,
        "forecast": stage(demand.demand_forecast(daily, materialize=stage), "forecast"),
    }
    written = {name: reports.write_report(df, name, folder) for name, df in tables.items()}
    return reports.report_index({**written, "weather": weather})


# ---------------------------------------------------------------------------
# Audits


def rerun_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of the raw energy tables loaded more than once."""
    t = _tables(spark, root)
    return audits.rerun_duplicates(t.indicators, t.climate, t.displacement)


def area_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Area codes with more than one name across the raw energy tables."""
    t = _tables(spark, root)
    return audits.area_name_conflicts(t.indicators, t.climate, t.displacement)


# ---------------------------------------------------------------------------
# Demand


def demand_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand proxy per station-day.

    The mean temperature that fills gaps comes from a narrow dedupe (key,
    load order and temperature only), not a second pass over whole rows.
    """
    t = _tables(spark, root)
    narrow = t.climate.select(*energy.CLIMATE_KEY, "ingested_at", "id", "max_temp_c")
    mean = demand.mean_temperature(energy.kept_climate(narrow))
    return demand.demand_index(energy.kept_climate(t.climate), mean)


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Demand series per area with name, date range and size."""
    t = _tables(spark, root)
    return demand.series_catalog(energy.kept_climate(t.climate))


def future_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Observed dates plus the forecast horizon per area."""
    t = _tables(spark, root)
    return demand.future_calendar(energy.kept_climate(t.climate))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fitted and future demand with 95% bounds per area; stored as the table ``demand_forecast``."""
    t = _tables(spark, root)
    return _stored(demand.demand_forecast(energy.kept_climate(t.climate), materialize=stage), root, "demand_forecast")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error and interval coverage per area on its last year, which the fit does not see."""
    return demand.forecast_backtest(stage(demand_index(spark, root), "demand-index"))


def energy_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen energy data tests, one row each with failures and status."""
    t = _tables(spark, root)
    writer = CheckedWriter(energy_gate.ENERGY_CHECKS, stage)
    models = energy.energy_models(t.indicators, t.climate, t.displacement, writer)
    return energy_gate.energy_quality_gate(models, writer.failures)


# ---------------------------------------------------------------------------
# Shop models


def _retail(spark: SparkSession, root: str, materialize=None) -> retail.RetailModels:
    t = _tables(spark, root)
    raw = {
        "raw_customers": t.customers,
        "raw_items": t.items,
        "raw_orders": t.orders,
        "raw_products": t.products,
        "raw_supplies": t.supplies,
        "raw_stores": t.stores,
    }
    return retail.RetailModels(raw, materialize)


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers; published as view ``stage_customers``."""
    return publish(_retail(spark, root)["stage_customers"], "stage_customers")


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines; published as view ``stage_order_items``."""
    return publish(_retail(spark, root)["stage_order_items"], "stage_order_items")


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders; published as view ``stage_orders``."""
    return publish(_retail(spark, root)["stage_orders"], "stage_orders")


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products; stored unchanged as the table ``products``."""
    return publish(products_mart(spark, root), "stage_products")


def stage_supplies(spark: SparkSession, root: str) -> DataFrame:
    """Staged supply costs; stored unchanged as the table ``supplies``."""
    return publish(supplies_mart(spark, root), "stage_supplies")


def stage_locations(spark: SparkSession, root: str) -> DataFrame:
    """Staged store locations; stored unchanged as the table ``locations``."""
    return publish(locations_mart(spark, root), "stage_locations")


def locations_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store locations, stored as the table ``locations``."""
    return _stored(_retail(spark, root)["stage_locations"], root, "locations")


def products_mart(spark: SparkSession, root: str) -> DataFrame:
    """Products, stored as the table ``products``."""
    return _stored(_retail(spark, root)["stage_products"], root, "products")


def supplies_mart(spark: SparkSession, root: str) -> DataFrame:
    """Supply costs, stored as the table ``supplies``."""
    return _stored(_retail(spark, root)["stage_supplies"], root, "supplies")


def supply_cost_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Supply cost of one unit of each product."""
    return _retail(spark, root)["supply_cost_per_product"]


def order_items_mart(spark: SparkSession, root: str) -> DataFrame:
    """Enriched order lines; stored as the table ``order_items_mart``."""
    return _stored(_retail(spark, root)["order_items_mart"], root, "order_items_mart")


def orders_mart(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with item totals and the customer's order number; stored as the table ``orders_mart``."""
    return _stored(_retail(spark, root)["orders_mart"], root, "orders_mart")


def customers_mart(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer row with lifetime figures; stored as the table ``customers_mart``."""
    return _stored(_retail(spark, root)["customers_mart"], root, "customers_mart")


def store_monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, supply cost and gross profit per store."""
    models = _retail(spark, root)
    return retail.store_monthly_profit(models["orders_mart"], models["stage_locations"])


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers who first ordered in a month order again later, and what they spend."""
    models = _retail(spark, root)
    return retail.customer_cohorts(models["stage_customers"], models["stage_orders"])


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, and how much more often than chance."""
    return retail.product_pairs(_retail(spark, root)["stage_order_items"])


def duplicate_supply_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate supply keys held by more than one row."""
    return retail.duplicate_supply_keys(_retail(spark, root)["stage_supplies"])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Child keys with no parent, per declared relationship."""
    return retail.orphan_references(_retail(spark, root, stage))


def order_amount_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the exact money identities."""
    return retail.order_amount_violations(_retail(spark, root, stage))


def retail_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 27 declared shop tests, one row each with failures and status.

    The marts are written once, as the tests read each along several branches;
    tests of single rows are counted during that write.
    """
    writer = CheckedWriter(retail.RETAIL_CHECKS, stage)
    models = _retail(spark, root, writer)
    for name in runs.MART_TABLES:
        models[name]
    return retail.retail_quality_report(models, writer.failures)


# ---------------------------------------------------------------------------
# Landed responses


def payload_status(spark: SparkSession, root: str) -> DataFrame:
    """Status (ok, empty, http_error, malformed) and decoded rows of every landed response.

    Unusable responses go to the table ``quarantine`` with their status as the reason.
    """
    responses = payloads.parsed_once(_tables(spark, root).payloads)
    _stored(ingest.quarantined(responses), root, "quarantine")
    return ingest.payload_status(responses)


def _ingest(spark: SparkSession, root: str, source: str, store: str | None) -> DataFrame:
    """Take the landed responses of a source into its raw table; return the rows that are new.

    ``store`` is the folder with the rows and results of earlier runs, which may
    be a refresh's warehouse.  Its raw tables grow by the new rows, and unusable
    responses go to its table ``quarantine_<source>``.  Without it the job starts a
    new store, and so compares with the tables under ``root`` alone.
    """
    store = store or _new_store(spark)
    t = _tables(spark, root)
    responses = payloads.parsed_once(t.payloads.where(F.col("source") == source))
    replace_table(ingest.quarantined(responses), f"{store}/tables/quarantine_{source}")
    return landing.take_in(t, store, responses, source, run_timestamp())


def ingest_indicator_payloads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the landed indicator values whose keys the indicator table lacks, and return them."""
    return _ingest(spark, root, payloads.INDICATORS, store)


def ingest_weather_payloads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the landed station-day rows whose keys the daily table lacks, and return them."""
    return _ingest(spark, root, payloads.WEATHER, store)


def ingest_displacement_payloads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the landed yearly counts whose keys the displacement table lacks, and return them."""
    return _ingest(spark, root, payloads.DISPLACEMENT, store)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payloads, failures, decoded and new keys per (source, area, series)."""
    t = _tables(spark, root)
    targets = {"indicators": t.indicators, "weather": t.climate, "displacement": t.displacement}
    return ingest.ingest_summary(payloads.parsed_once(t.payloads), targets)


def incremental_scores(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take the landed responses in and rescore only the areas they touch; return all scores, marked where redone.

    ``store`` holds the raw rows taken in so far and the scores over them.  The
    first run on a store, or a run without one, starts from the scores of the
    tables under ``root``.
    """
    store = store or _new_store(spark)
    t = _tables(spark, root)
    table = f"{store}/tables/incremental_scores"
    before = read_current(spark, table) if path_exists(spark, f"{table}/_current") else _scores(t)
    responses = payloads.parsed_once(t.payloads)
    new = [landing.take_in(t, store, responses, source, run_timestamp()) for source in landing.RAW_FOR_SOURCE]
    raw = [landing.raw_table(t, store, name) for name in landing.RAW_FOR_SOURCE.values()]
    marked = impact.rescored(before, raw, new)
    return publish(replace_table(marked, table), "incremental_scores")


def solar_unit_impact(spark: SparkSession, root: str) -> DataFrame:
    """Areas that report solar radiation as a daily sum, and every target's score, rank and tier in one unit."""
    t = _tables(spark, root)
    _, targets = _scores_and_targets(t)
    return solar_units.unit_impact(stage(targets, "targets"), solar_units.solar_units(energy.kept_climate(t.climate)))


def landing_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far newly landed weather differs from what is stored for the same area and season; stores no raw rows."""
    t = _tables(spark, root)
    responses = payloads.parsed_once(t.payloads.where(F.col("source") == payloads.WEATHER))
    return stations.landing_drift(energy.kept_climate(t.climate), ingest.new_rows(responses, t.climate, payloads.WEATHER))


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each weather station's temperature level shifts most, and by how much."""
    return stations.station_breaks(energy.kept_climate(_tables(spark, root).climate))


def climate_shocks(spark: SparkSession, root: str) -> DataFrame:
    """Every heat wave and dry spell at each weather station."""
    return stations.climate_shocks(energy.kept_climate(_tables(spark, root).climate))


def rank_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How far each target's rank depends on the weights of the score."""
    _, targets = _scores_and_targets(_tables(spark, root))
    return planning.rank_sensitivity(stage(targets, "targets"))


def target_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other targets of each, with their distance."""
    return planning.nearest_areas(targets_map(spark, root))


def landing_impact(spark: SparkSession, root: str) -> DataFrame:
    """How accepting the landed responses would change every area's score, rank and tier; stores no raw rows."""
    t = _tables(spark, root)
    raw = {payloads.INDICATORS: t.indicators, payloads.WEATHER: t.climate, payloads.DISPLACEMENT: t.displacement}
    responses = payloads.parsed_once(t.payloads)
    new = {source: ingest.new_rows(responses, table, source) for source, table in raw.items()}
    landed = [impact.with_landed(table, new[source]) for source, table in raw.items()]
    # No landed day replaces a stored one, so its sums add to those of the stored days.
    pieces = stage(energy.monthly_partials(energy.kept_climate(t.climate)), "monthly-pieces")
    more = energy.combine_monthly_partials(pieces.unionByName(energy.monthly_partials(new[payloads.WEATHER])))
    sides = [(raw.values(), pieces), (landed, more)]
    before, after = (energy.deployment_targets(energy.score_chain(*tables, stage, monthly)) for tables, monthly in sides)
    return impact.compare_targets(before, after)


# ---------------------------------------------------------------------------
# Whole runs


def deployment_recommendations(spark: SparkSession, root: str, warehouse: str | None = None, run_ts=None) -> DataFrame:
    """Recommendations per target; replaces the recommendations table when the gate passes."""
    return runs.publish_recommendations(spark, root, _warehouse(spark, root, warehouse), run_ts)


def energy_refresh_run(spark: SparkSession, root: str, warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """The whole energy refresh; returns its step log."""
    return runs.energy_refresh_run(spark, root, _warehouse(spark, root, warehouse), run_id)


def retail_build_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build, publish and test the shop models from the raw tables; returns the test report."""
    t = _tables(spark, root)
    raw = {name: t(name) for name in ("raw_customers", "raw_items", "raw_orders", "raw_products", "raw_supplies", "raw_stores")}
    return runs.retail_build_run(spark, raw, _warehouse(spark, root, warehouse))
