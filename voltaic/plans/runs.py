"""End-to-end runs: the energy refresh and the shop build.

A run writes every step's output as a table under a warehouse folder, which
cuts lineage between steps (each step starts from stored files, not from a
recomputed plan) and makes the run resumable: a step that finished leaves a
marker, and a restarted run with the same run id skips it.  Ingest steps
append only keys the target lacks, so repeating an interrupted ingest adds
nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators.materialize import stage
from voltaic.operators.quality import CheckedWriter, QualityGateError, enforce
from voltaic.plans import advice, demand, energy, energy_gate, ingest, landing, retail
from voltaic.sources import payloads as pl
from voltaic.sources.seeds import SEED_SCHEMAS, read_seeds
from voltaic.sources.sinks import (
    path_exists,
    publish,
    read_current,
    replace_table,
    run_timestamp,
    write_text,
)
from voltaic.sources.tables import RAW_CLIMATE, Tables

log = logging.getLogger(__name__)

@dataclass
class RunLog:
    """Step records of one run, returned as a DataFrame at the end."""

    spark: SparkSession
    run_id: str
    steps: list

    def add(self, step: str, status: str, rows: int | None = None, detail: str = "") -> None:
        self.steps.append((self.run_id, step, status, rows, detail))

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.steps, "run_id string, step string, status string, rows bigint, detail string"
        )


class Run:
    """Markers and table locations of one run under ``warehouse``."""

    def __init__(self, spark: SparkSession, warehouse: str, run_id: str | None):
        self.spark = spark
        self.base = warehouse.rstrip("/")
        self.run_id = run_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.log = RunLog(spark, self.run_id, [])

    def table(self, name: str) -> str:
        return f"{self.base}/tables/{name}"

    def _marker(self, step: str) -> str:
        return f"{self.base}/runs/{self.run_id}/{step}.done"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, self._marker(step))

    def finish(self, step: str) -> None:
        write_text(self.spark, self._marker(step), dt.datetime.now(dt.timezone.utc).isoformat())


def energy_refresh_run(
    spark: SparkSession,
    root: str,
    warehouse: str,
    run_id: str | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Ingest landed responses, rebuild panels and scores, test, replace recommendations, forecast demand.

    Returns the step log.  When an error-severity data test fails, the
    steps after it are skipped and logged as stopped; warnings pass.
    """
    run = Run(spark, warehouse, run_id)
    tables = Tables(spark, root)
    loaded_at = run_timestamp(run_ts)

    step = "ingest"
    if run.done(step):
        run.log.add(step, "skipped", detail="finished earlier")
    else:
        responses = pl.parsed_once(tables.payloads)
        taken = {name: landing.take_in(tables, run.base, responses, source, loaded_at).count() for source, name in landing.RAW_FOR_SOURCE.items()}
        replace_table(ingest.quarantined(responses), run.table(f"quarantine/{run.run_id}"))
        run.finish(step)
        run.log.add(step, "ok", sum(taken.values()), ", ".join(f"{name}: {rows}" for name, rows in taken.items()))

    stored: dict[str, DataFrame] = {}
    writer = CheckedWriter(energy_gate.ENERGY_CHECKS, lambda df, name: replace_table(df, run.table(name)))
    step = "models"
    if run.done(step):
        run.log.add(step, "skipped", detail="finished earlier")
        stored = {name: read_current(spark, run.table(name)) for name in energy.ENERGY_MODELS}
    else:
        models = energy.energy_models(
            *(landing.raw_table(tables, run.base, name) for name in landing.RAW_FOR_SOURCE.values()),
            materialize=lambda df, name: replace_table(df, run.table(f"work/{name}")),
        )
        for name, df in models.items():
            stored[name] = publish(writer(df, name), name)
        run.finish(step)
        run.log.add(step, "ok", stored["resilience_scores"].count(), "score rows")

    step = "quality_gate"
    report = replace_table(energy_gate.energy_quality_gate(stored, writer.failures), run.table("energy_quality_gate"))
    try:
        result = enforce(report)
        run.log.add(step, "ok", len(result.rows), "tests passed or warned")
        passed = True
    except QualityGateError as err:
        run.log.add(step, "error", None, str(err))
        passed = False

    def recommendations() -> DataFrame:
        return advice.deployment_recommendations(stored["deployment_targets"], stored["resilience_scores"], loaded_at)

    def forecast() -> DataFrame:
        daily = energy.kept_climate(landing.raw_table(tables, run.base, RAW_CLIMATE))
        return demand.demand_forecast(daily, materialize=stage)

    outputs = {"recommendations": ("deployment_recommendations", recommendations), "forecast": ("demand_forecast", forecast)}
    for step, (name, build) in outputs.items():
        if not passed:
            run.log.add(step, "stopped", None, "an error-severity data test failed")
        elif run.done(step):
            run.log.add(step, "skipped", detail="finished earlier")
        else:
            written = replace_table(build(), run.table(name))
            run.finish(step)
            run.log.add(step, "ok", written.count(), f"rows in {name}")
    return run.log.frame()


def publish_recommendations(
    spark: SparkSession, root: str, warehouse: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Recommendations for the current targets; replaces the table only when the gate passes.

    Returns the recommendation rows either way; when an error test fails
    the stored table is left as it was and the failure is logged.
    """
    tables = Tables(spark, root)
    writer = CheckedWriter(energy_gate.ENERGY_CHECKS, stage)
    models = energy.energy_models(tables.indicators, tables.climate, tables.displacement, writer)
    recs = advice.deployment_recommendations(
        models["deployment_targets"], models["resilience_scores"], run_timestamp(run_ts)
    )
    try:
        enforce(energy_gate.energy_quality_gate(models, writer.failures))
    except QualityGateError as err:
        log.warning("recommendations table not replaced: %s", err)
        return recs
    return replace_table(recs, f"{warehouse.rstrip('/')}/tables/deployment_recommendations")


# ---------------------------------------------------------------------------
# Shop build

MART_TABLES = ["order_items_mart", "orders_mart", "customers_mart"]
DIMENSION_TABLES = {"stage_products": "products", "stage_supplies": "supplies", "stage_locations": "locations"}


def load_retail_seeds(spark: SparkSession, seed_folder: str, warehouse: str) -> dict[str, DataFrame]:
    """Read the six seed CSVs with their schemas and publish them as raw tables."""
    out = {}
    for name, df in read_seeds(spark, seed_folder).items():
        out[name] = publish(replace_table(df, f"{warehouse.rstrip('/')}/tables/{name}"), name)
    return out


def retail_build_run(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Stage, build the item, order and customer marts, publish and test them.

    Staging models are views; marts (and the three dimensions) are stored
    tables.  Returns the data-test report over what was published.
    """
    base = warehouse.rstrip("/")
    writer = CheckedWriter(retail.RETAIL_CHECKS, lambda df, name: replace_table(df, f"{base}/tables/{name}"))
    models = retail.RetailModels(raw, writer)
    published: dict[str, DataFrame] = {}
    for name in SEED_SCHEMAS:
        publish(raw[name], name)
    for name, df in models.items():
        if name.startswith("stage_"):
            published[name] = publish(df, name)
    for stage, mart in DIMENSION_TABLES.items():
        publish(replace_table(models[stage], f"{base}/tables/{mart}"), mart)
    published["supply_cost_per_product"] = models["supply_cost_per_product"]
    for name in MART_TABLES:
        published[name] = publish(models[name], name)
    return replace_table(retail.retail_quality_report(published, writer.failures), f"{base}/tables/retail_quality_report")
