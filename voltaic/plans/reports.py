"""Dashboard panels: headline figures, score breakdown, map rows, climate
trend, default comparison set and forecast slices.

Each panel is one DataFrame, computed where the data lives; nothing is
pulled into the driver to be reshaped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.ranking import numbered_in_order
from voltaic.sources.sinks import replace_table

COMPONENTS = [
    "energy_vulnerability_score",
    "climate_stress_score",
    "displacement_pressure_score",
    "solar_opportunity_score",
]


# Presentation orders of the published reports.  Each entry is (column,
# descending); NULLs sort as PostgreSQL sorts them: last when ascending,
# first when descending.
REPORT_ORDERS = {
    "resilience_scores": [("resilience_priority_score", True)],
    "deployment_targets": [("deployment_priority_rank", False)],
    "monthly_climate": [("country_name", False), ("year", False), ("month", False)],
    "demand_forecast": [("country_code", False), ("forecast_date", False)],
}


def ordered_report(df: DataFrame, by: str | Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort a report for presentation, by a named order or explicit (column, descending) pairs.

    A total sort is a range-partitioned shuffle; use it only where the
    order is the product (an exported report), never inside a model.
    """
    keys = REPORT_ORDERS[by] if isinstance(by, str) else by
    cols = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in keys]
    return df.orderBy(*cols)


def component_label(column: str) -> str:
    """'energy_vulnerability_score' -> 'Energy Vulnerability'."""
    return column.removesuffix("_score").replace("_", " ").title()


def overview_kpis(targets: DataFrame, scores: DataFrame) -> DataFrame:
    """One row of headline figures.

    Two global aggregates (each reduced map-side to one row per task) joined
    as one-row frames.
    """
    t = targets.agg(
        F.coalesce(F.sum("population"), F.lit(0.0)).cast("double").alias("total_population"),
        F.coalesce(F.sum("total_displaced"), F.lit(0)).cast("bigint").alias("total_displaced"),
        F.count_if(F.col("priority_tier").isin("CRITICAL", "HIGH")).cast("bigint").alias("high_or_critical"),
        F.count(F.lit(1)).cast("bigint").alias("targets"),
    )
    s = scores.agg(F.avg("electricity_access_pct").cast("double").alias("avg_access_pct"))
    return t.crossJoin(s)


def score_breakdown(targets: DataFrame, components: Sequence[str] = COMPONENTS) -> DataFrame:
    """Four labelled rows per target, NULL scores kept."""
    long = targets.unpivot(
        ["country_code", "country_name"], list(components), "component_column", "score"
    )
    labels = F.create_map(*[x for c in components for x in (F.lit(c), F.lit(component_label(c)))])
    return long.select(
        "country_code",
        "country_name",
        labels[F.col("component_column")].alias("component"),
        F.col("score").cast("double").alias("score"),
    )


def targets_map(targets: DataFrame, geo: DataFrame) -> DataFrame:
    """Targets with display code and coordinates; areas without coordinates kept.

    ``geo`` holds one row per area code, so the left join never adds rows.
    """
    g = geo.select("country_code", "iso3", "lat", "lon")
    return targets.select(
        "country_code", "country_name", "resilience_priority_score", "deployment_priority_rank", "priority_tier"
    ).join(g, on="country_code", how="left")


def monthly_climate_trend(kept_climate: DataFrame) -> DataFrame:
    """Unrounded monthly means per area name; rain totals are 0 when nothing is recorded."""
    return kept_climate.groupBy("country_name", F.trunc("date", "month").alias("month_start")).agg(
        F.avg("max_temp_c").cast("double").alias("avg_temp"),
        F.avg("solar_irradiance_wm2").cast("double").alias("avg_solar"),
        F.coalesce(F.sum("precipitation_mm"), F.lit(0.0)).cast("double").alias("total_rain"),
    )


def top_targets(targets: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` targets by rank, then code and name.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its best ``k`` rows and only those reach the final merge.
    """
    order = [F.col("deployment_priority_rank").asc_nulls_last(), F.col("country_code"), F.col("country_name")]
    top = targets.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("place"),
        "country_code",
        "country_name",
        "deployment_priority_rank",
        "resilience_priority_score",
    )


def forecast_slice(forecast: DataFrame, codes: DataFrame | None = None, historical: bool | None = None) -> DataFrame:
    """Keep chosen areas (all when ``codes`` is None) and optionally one side of the split.

    ``codes`` is a frame with a ``country_code`` column; it is applied as a
    semi-join, so any number of areas can be chosen.
    """
    df = forecast
    if codes is not None:
        df = df.join(codes.select("country_code").distinct(), on="country_code", how="left_semi")
    if historical is not None:
        df = df.filter(F.col("is_historical") == F.lit(historical))
    return df


def forecast_comparison(forecast: DataFrame, chosen: DataFrame) -> DataFrame:
    """Fitted and future demand for the chosen areas, labelled history or forecast."""
    df = forecast_slice(forecast, chosen)
    return df.select(
        "country_code",
        "country_name",
        "forecast_date",
        "predicted_demand_index",
        "lower_bound",
        "upper_bound",
        "is_historical",
        F.when(F.col("is_historical"), "history").otherwise("forecast").alias("segment"),
    )


# Reading order of the stored reports, and the column that holds a row's day.
READING_ORDERS = {
    "targets": (["deployment_priority_rank", "country_code", "country_name"], None),
    "recommendations": (["deployment_priority_rank", "country_code", "country_name"], None),
    "scores": (["country_name", "year", "country_code"], None),
    "forecast": (["country_code", "forecast_date"], "forecast_date"),
    "weather": (["country_code", "date", "city"], "date"),
}


def write_report(df: DataFrame, name: str, folder: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Store a report in reading order with each row's ``position``; its files in name order give the rows in order.

    ``df`` should be stored, as drawing the bounds of the sort reads it once more.
    ``keep`` may choose among rows in the same place, see :func:`numbered_in_order`.
    """
    with numbered_in_order(df, READING_ORDERS[name][0], "position", keep) as numbered:
        return replace_table(numbered, f"{folder.rstrip('/')}/{name}")


def report_index(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The place of every row of the stored reports: report, position, area, and its year or day."""
    parts = []
    for name, df in reports.items():
        day = READING_ORDERS[name][1]
        year = F.lit(None).cast("int") if day else F.col("year")
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                "position",
                "country_code",
                "country_name",
                year.alias("year"),
                (F.col(day) if day else F.lit(None)).cast("date").alias("day"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
