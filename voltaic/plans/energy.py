"""Energy panel: indicator panel, monthly and annual climate, displacement rates,
resilience scores and deployment targets.

The chain is one lazy plan: raw tables -> first-write dedupe -> monthly and
annual climate -> country-year panel -> component scores -> latest year per
area -> global rank and tier.  Scores are computed on exact decimals and
rounded half away from zero, because a 0.01 difference can change a rank or
a tier; published columns are doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.numeric import clamp, dlit, exact, exact_mean, exact_sum, round_half_up, rounded_ratio
from voltaic.operators.asof import join_last_known
from voltaic.operators.dedupe import first_per_key, first_per_key_keep_nulls
from voltaic.operators.ranking import global_rank, latest_per_key

# Indicator codes of the panel and the column each becomes.
ACCESS_CODE = "EG.ELC.ACCS.ZS"
POVERTY_CODE = "SI.POV.DDAY"
POPULATION_CODE = "SP.POP.TOTL"
GDP_CODE = "NY.GDP.PCAP.CD"
PANEL_INDICATORS = {
    ACCESS_CODE: "electricity_access_pct",
    POVERTY_CODE: "poverty_rate",
    POPULATION_CODE: "population",
    GDP_CODE: "gdp_per_capita",
}

INDICATOR_KEY = ["country_code", "indicator_code", "year"]
CLIMATE_KEY = ["country_code", "city", "date"]
DISPLACEMENT_KEY = ["country_code", "year"]

MEASURES = {
    "solar_irradiance_wm2": "avg_solar_irradiance",
    "max_temp_c": "avg_max_temp_c",
    "precipitation_mm": "total_precipitation_mm",
    "wind_speed_ms": "avg_wind_speed_ms",
}


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the priority score and the defaults used for missing inputs."""

    vulnerability: str = "0.40"
    climate: str = "0.30"
    displacement: str = "0.20"
    solar_gap: str = "0.10"
    default_temp: int = 25
    comfort_temp: int = 20
    default_rain: int = 500
    rain_cap: int = 500


@dataclass(frozen=True)
class TierCutoffs:
    """Lowest score of each tier, most urgent first."""

    critical: float = 70.0
    high: float = 50.0
    medium: float = 30.0


# ---------------------------------------------------------------------------
# First-write views of the raw tables


def kept_indicators(raw_indicators: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One indicator row per (code, indicator, year): the first one loaded."""
    df = raw_indicators.select(
        "country_code", "country_name", "indicator_code", "year", "value", "ingested_at", "id"
    )
    if codes is not None:
        df = df.filter(F.col("indicator_code").isin(codes))
    return first_per_key(df, INDICATOR_KEY)


def kept_climate(raw_climate: DataFrame) -> DataFrame:
    """One daily row per (code, station, date): the first one loaded; undated rows dropped.

    The rows of an area's month go to one task, so that sums per day, month or year
    taken from the kept rows are complete there, and only the sums move again.
    """
    df = raw_climate.filter(F.col("date").isNotNull()).withColumn("_month", F.trunc("date", "month"))
    # Rows are sorted by key there; numbers that differ between keys compare faster than their texts.
    together = df.repartition("country_code", "_month").withColumn("_hash", F.xxhash64(*CLIMATE_KEY))
    return first_per_key(together, ["_hash", *CLIMATE_KEY, "_month"]).drop("_hash", "_month")


def first_daily_rows(dated: DataFrame) -> DataFrame:
    """The rows that :func:`kept_climate` keeps, from dated rows that are already placed by area, date and station."""
    return first_per_key(dated, ["country_code", "date", "city"])


def kept_displacement(raw_displacement: DataFrame) -> DataFrame:
    """One displacement row per (code, year), the first loaded; rows without a year all stay."""
    return first_per_key_keep_nulls(raw_displacement, DISPLACEMENT_KEY, "year")


# ---------------------------------------------------------------------------
# Panels


def energy_access_by_year(kept: DataFrame, mapping: dict[str, str] = PANEL_INDICATORS) -> DataFrame:
    """Widen kept indicator rows to one row per (code, name, year).

    Each panel column is the largest value of its indicator in the group.
    Written as conditional ``max`` aggregates rather than ``pivot`` so the
    plan needs no extra pass to discover pivot values.
    """
    df = kept.filter(F.col("indicator_code").isin(list(mapping)))
    aggs = [
        F.max(F.when(F.col("indicator_code") == code, F.col("value"))).cast("double").alias(name)
        for code, name in mapping.items()
    ]
    out = df.groupBy("country_code", "country_name", "year").agg(*aggs)
    return out.select(
        "country_code", "country_name", F.col("year").cast("int").alias("year"), *mapping.values()
    )


MONTH_KEY = ["country_code", "country_name", "year", "month"]


def monthly_partials(kept: DataFrame) -> DataFrame:
    """Additive monthly pieces: exact decimal sums and non-NULL counts per measure, and rows.

    Pieces of the same month from different batches add up, which is what
    lets a stream update a month when late rows arrive.
    """
    grouped = kept.groupBy(
        "country_code",
        "country_name",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    )
    aggs = []
    for src in MEASURES:
        aggs.append(exact_sum(src).alias(f"{src}__sum"))
        aggs.append(F.count(src).cast("bigint").alias(f"{src}__n"))
    aggs.append(F.count(F.lit(1)).cast("bigint").alias("days_recorded"))
    return grouped.agg(*aggs)


def combine_monthly_partials(parts: DataFrame) -> DataFrame:
    """Add up monthly pieces of the same month."""
    aggs = []
    for src in MEASURES:
        aggs.append(F.sum(f"{src}__sum").cast("decimal(38,18)").alias(f"{src}__sum"))
        aggs.append(F.sum(f"{src}__n").cast("bigint").alias(f"{src}__n"))
    aggs.append(F.sum("days_recorded").cast("bigint").alias("days_recorded"))
    return parts.groupBy(*MONTH_KEY).agg(*aggs)


def finish_monthly(parts: DataFrame) -> DataFrame:
    """Monthly figures from summed pieces: exact means and totals, rounded half away from zero."""
    cols = []
    for src, name in MEASURES.items():
        s, n = F.col(f"{src}__sum"), F.col(f"{src}__n")
        value = s if name.startswith("total_") else exact_mean(s, n)
        cols.append(F.when(n > 0, round_half_up(value, 2)).cast("decimal(20,2)").alias(name))
    return parts.select(
        "country_code",
        "country_name",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *cols,
        F.col("days_recorded").cast("bigint").alias("days_recorded"),
    )


def monthly_climate_exact(kept: DataFrame) -> DataFrame:
    """Monthly climate per (code, name, year, month) as exact 2-place decimals.

    Means are over non-NULL values; rain is their sum; ``days_recorded``
    counts rows.  Stations are pooled.
    """
    return finish_monthly(monthly_partials(kept))


def as_doubles(df: DataFrame, columns) -> DataFrame:
    """Cast the given decimal columns to double, keeping column order."""
    names = set(columns)
    return df.select(*[F.col(c).cast("double").alias(c) if c in names else F.col(c) for c in df.columns])


def monthly_climate(kept: DataFrame) -> DataFrame:
    """Monthly climate with double columns, as published."""
    return as_doubles(monthly_climate_exact(kept), MEASURES.values())


ANNUAL_COLUMNS = {
    "avg_solar_irradiance": "annual_avg_solar",
    "avg_max_temp_c": "annual_avg_temp",
    "total_precipitation_mm": "annual_precipitation",
    "avg_wind_speed_ms": "annual_avg_wind",
}


def annual_climate_exact(monthly: DataFrame) -> DataFrame:
    """Per (code, year): unweighted mean of the rounded monthly means, total rain.

    Each month row weighs the same whatever its day count; names are
    ignored.  Not rounded again.  Must run on the rounded monthly figures,
    so it is a second aggregation, never fused with the monthly one.
    """
    aggs = []
    for src in ANNUAL_COLUMNS:
        aggs.append(F.sum(src).alias(f"{src}__sum"))
        aggs.append(F.count(src).alias(f"{src}__n"))
    df = monthly.groupBy("country_code", "year").agg(*aggs)
    cols = []
    for src, name in ANNUAL_COLUMNS.items():
        s, n = F.col(f"{src}__sum"), F.col(f"{src}__n")
        value = s.cast("decimal(38,2)") if name == "annual_precipitation" else exact_mean(s, n)
        cols.append(F.when(n > 0, value).alias(name))
    return df.select("country_code", "year", *cols)


def annual_climate(monthly: DataFrame) -> DataFrame:
    return as_doubles(annual_climate_exact(monthly), ANNUAL_COLUMNS.values())


def population_by_year(kept: DataFrame) -> DataFrame:
    """Largest kept population value per (code, year)."""
    return (
        kept.filter(F.col("indicator_code") == POPULATION_CODE)
        .groupBy("country_code", "year")
        .agg(F.max("value").alias("population"))
    )


def displacement_rates_exact(kept_disp: DataFrame, kept_ind: DataFrame) -> DataFrame:
    """Displacement rows with ``displacement_rate_pct`` as an exact 4-place decimal.

    The population side is reduced to one row per (code, year) before the
    left join, so the join never adds rows; a NULL year matches nothing.
    """
    pop = population_by_year(kept_ind)
    joined = kept_disp.join(pop, on=["country_code", "year"], how="left")
    rate = rounded_ratio(F.col("total_displaced").cast("decimal(20,0)") * 100, F.col("population"), 4)
    return joined.select(
        "country_code",
        "country_name",
        F.col("year").cast("int").alias("year"),
        *[F.col(c).cast("bigint").alias(c) for c in ("refugees", "asylum_seekers", "idps", "stateless", "total_displaced")],
        F.when(F.col("population") != 0, rate).cast("decimal(30,4)").alias("displacement_rate_pct"),
    )


def displacement_rates(kept_disp: DataFrame, kept_ind: DataFrame) -> DataFrame:
    return as_doubles(displacement_rates_exact(kept_disp, kept_ind), ["displacement_rate_pct"])


def displacement_burden(kept_disp: DataFrame, kept_ind: DataFrame) -> DataFrame:
    """Displaced people as a share of the last population known by that year, and how old that figure is.

    Counts of displaced people often appear before the year's population does;
    the plain yearly rate is then NULL just where it is needed most.
    """
    known = population_by_year(kept_ind).where("population is not null")
    rows = join_last_known(kept_disp, known, "country_code", "year", ["population"])
    rate = rounded_ratio(F.col("total_displaced").cast("decimal(20,0)") * 100, F.col("population"), 4)
    return rows.select(
        "country_code",
        "country_name",
        F.col("year").cast("int").alias("year"),
        F.col("total_displaced").cast("bigint").alias("total_displaced"),
        "population",
        F.col("year_known").cast("int").alias("population_year"),
        (F.col("year") - F.col("year_known")).cast("int").alias("years_old"),
        F.when(F.col("population") != 0, rate).cast("double").alias("displacement_rate_pct"),
    )


# ---------------------------------------------------------------------------
# Scores


def component_scores(access: Column, temp: Column, rain: Column, rate: Column, solar: Column, w: ScoreWeights):
    """The four 2-place component scores from exact decimal inputs."""
    vuln = round_half_up(F.lit(100) - F.coalesce(exact(access), F.lit(0)), 2)
    t = F.coalesce(temp.cast("decimal(38,20)"), F.lit(w.default_temp).cast("decimal(38,20)"))
    r = F.coalesce(rain.cast("decimal(30,4)"), F.lit(w.default_rain).cast("decimal(30,4)"))
    stress_raw = (t - w.comfort_temp) * 3 + (F.lit(w.rain_cap) - F.least(r, F.lit(w.rain_cap).cast("decimal(30,4)"))) * dlit("0.1")
    stress = round_half_up(clamp(stress_raw, F.lit(0), F.lit(100)), 2)
    pressure = round_half_up(F.least(F.coalesce(rate.cast("decimal(30,4)"), F.lit(0)) * 10, F.lit(100)), 2)
    return vuln, stress, pressure, solar_score(solar)


def solar_score(solar: Column) -> Column:
    """A third of the annual mean radiation, at most 100, rounded to 2 places; 0 without one."""
    s = F.coalesce(solar.cast("decimal(38,20)"), F.lit(0).cast("decimal(38,20)"))
    return round_half_up(F.least(F.try_divide(s, F.lit(3).cast("decimal(1,0)")), F.lit(100)), 2)


def priority_score(e: Column, c: Column, d: Column, s: Column, w: ScoreWeights) -> Column:
    """Weighted sum of the rounded components, rounded; never NULL."""
    total = (
        e * dlit(w.vulnerability)
        + c * dlit(w.climate)
        + d * dlit(w.displacement)
        + (F.lit(100) - s) * dlit(w.solar_gap)
    )
    return round_half_up(total, 2)


SCORE_COLUMNS = [
    "country_code",
    "country_name",
    "year",
    "electricity_access_pct",
    "poverty_rate",
    "population",
    "gdp_per_capita",
    "annual_avg_solar",
    "annual_avg_temp",
    "annual_precipitation",
    "annual_avg_wind",
    "total_displaced",
    "displacement_rate_pct",
    "energy_vulnerability_score",
    "climate_stress_score",
    "displacement_pressure_score",
    "solar_opportunity_score",
    "resilience_priority_score",
]


def country_year_panel(panel: DataFrame, annual: DataFrame, rates: DataFrame) -> DataFrame:
    """The indicator panel with annual climate and displacement, by two left joins on (code, year).

    Both right sides are unique on (code, year), so the panel keeps its rows;
    years with no indicator row do not appear.
    """
    disp = rates.filter(F.col("year").isNotNull()).select("country_code", "year", "total_displaced", "displacement_rate_pct")
    return panel.join(annual, on=["country_code", "year"], how="left").join(disp, on=["country_code", "year"], how="left")


def resilience_scores(
    panel: DataFrame,
    annual_exact: DataFrame,
    rates_exact: DataFrame,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Score every (code, name, year) of the indicator panel.

    Climate and displacement are matched on (code, year) by left joins; both
    sides are unique on that key, so the panel keeps its rows.  Years with
    no indicator row do not appear.
    """
    df = country_year_panel(panel, annual_exact, rates_exact)
    e, c, d, s = component_scores(
        F.col("electricity_access_pct"),
        F.col("annual_avg_temp"),
        F.col("annual_precipitation"),
        F.col("displacement_rate_pct"),
        F.col("annual_avg_solar"),
        weights,
    )
    df = df.select(
        *[c_ for c_ in df.columns],
        e.alias("energy_vulnerability_score"),
        c.alias("climate_stress_score"),
        d.alias("displacement_pressure_score"),
        s.alias("solar_opportunity_score"),
    )
    df = df.withColumn(
        "resilience_priority_score",
        priority_score(
            F.col("energy_vulnerability_score"),
            F.col("climate_stress_score"),
            F.col("displacement_pressure_score"),
            F.col("solar_opportunity_score"),
            weights,
        ),
    )
    doubles = [c_ for c_ in SCORE_COLUMNS if c_ not in ("country_code", "country_name", "year", "total_displaced")]
    return df.select(
        "country_code",
        "country_name",
        F.col("year").cast("int").alias("year"),
        *[F.col(c_).cast("double").alias(c_) for c_ in doubles[:10]],
        F.col("total_displaced").cast("bigint").alias("total_displaced"),
        *[F.col(c_).cast("double").alias(c_) for c_ in doubles[10:]],
    ).select(*SCORE_COLUMNS)


def priority_tier(score: Column, cutoffs: TierCutoffs = TierCutoffs()) -> Column:
    """CRITICAL / HIGH / MEDIUM at or above each cut-off, else LOW (NULL included)."""
    return (
        F.when(score >= cutoffs.critical, "CRITICAL")
        .when(score >= cutoffs.high, "HIGH")
        .when(score >= cutoffs.medium, "MEDIUM")
        .otherwise("LOW")
    )


TARGET_COLUMNS = [c for c in SCORE_COLUMNS if c != "annual_avg_wind"] + ["deployment_priority_rank", "priority_tier"]


def deployment_targets(scores: DataFrame, cutoffs: TierCutoffs = TierCutoffs()) -> DataFrame:
    """Latest scored year of every area, ranked over all areas and tiered.

    Rows of different names sharing the latest (code, year) are all kept.
    The rank is 1 plus the number of targets with a strictly higher score.
    """
    latest = latest_per_key(scores, ["country_code"], "year")
    ranked = global_rank(latest, "resilience_priority_score", "deployment_priority_rank")
    return ranked.withColumn("priority_tier", priority_tier(F.col("resilience_priority_score"), cutoffs)).select(
        *TARGET_COLUMNS
    )


# ---------------------------------------------------------------------------
# Whole chains from raw tables


def score_chain(
    raw_indicators: DataFrame,
    raw_climate: DataFrame,
    raw_displacement: DataFrame,
    materialize=None,
    monthly_pieces: DataFrame | None = None,
) -> DataFrame:
    """Raw tables to the published resilience scores.

    Callers that have the :func:`monthly_partials` of the daily table already
    give them as ``monthly_pieces``; the daily table is then not read.

    ``materialize`` (e.g. :func:`voltaic.operators.materialize.stage`) is
    applied to the scores, for callers that read them along several
    branches.  Everything upstream is read once by the scores, so it runs
    inside that one job.
    """
    m = materialize or (lambda df, name="": df)
    ind = kept_indicators(raw_indicators, list(PANEL_INDICATORS))
    panel = energy_access_by_year(ind)
    pieces = monthly_partials(kept_climate(raw_climate)) if monthly_pieces is None else monthly_pieces
    annual = annual_climate_exact(finish_monthly(pieces))
    rates = displacement_rates_exact(kept_displacement(raw_displacement), ind)
    return m(resilience_scores(panel, annual, rates), "resilience_scores")


ENERGY_MODELS = [
    "energy_access_by_year",
    "monthly_climate",
    "annual_climate",
    "displacement_rates",
    "resilience_scores",
    "deployment_targets",
]


def energy_models(
    raw_indicators: DataFrame,
    raw_climate: DataFrame,
    raw_displacement: DataFrame,
    materialize=None,
) -> dict[str, DataFrame]:
    """Every energy model from the raw tables, keyed by model name, sharing subplans.

    ``materialize`` is applied to the monthly climate (the daily table's
    dedupe, read by its checks and by the annual figures) and to the scores
    (read by their checks and twice by the targets).  The indicator panel and
    the displacement rates come from small per-area-year tables and are
    cheaper to recompute than to store.
    """
    m = materialize or (lambda df, name="": df)
    ind = kept_indicators(raw_indicators, list(PANEL_INDICATORS))
    panel = energy_access_by_year(ind)
    monthly = m(monthly_climate_exact(kept_climate(raw_climate)), "monthly_climate")
    annual = annual_climate_exact(monthly)
    rates = displacement_rates_exact(kept_displacement(raw_displacement), ind)
    scores = m(resilience_scores(panel, annual, rates), "resilience_scores")
    return {
        "energy_access_by_year": panel,
        "monthly_climate": as_doubles(monthly, MEASURES.values()),
        "annual_climate": as_doubles(annual, ANNUAL_COLUMNS.values()),
        "displacement_rates": as_doubles(rates, ["displacement_rate_pct"]),
        "resilience_scores": scores,
        "deployment_targets": deployment_targets(scores),
    }
