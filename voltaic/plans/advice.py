"""Deployment advice: fill missing indicators from a donor year, pick rule
branches, and write the recommendation text.

Everything is a native expression (``when`` chains, ``format_number``,
``concat_ws``); no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.text import one_decimal, with_thousands
from voltaic.plans.energy import TARGET_COLUMNS

FILLED = ["electricity_access_pct", "poverty_rate", "population", "gdp_per_capita"]


@dataclass(frozen=True)
class AdviceRules:
    """Cut-offs of the six advice rules; comparisons are strict."""

    strong_solar: float = 200.0
    moderate_solar: float = 150.0
    critical_access: float = 30.0
    significant_access: float = 60.0
    large_displacement: int = 500_000
    significant_displacement: int = 100_000
    subsidy_poverty: float = 40.0
    cooling_temp: float = 30.0


def backfill_from_latest(targets: DataFrame, scores: DataFrame, columns=FILLED, anchor="electricity_access_pct") -> DataFrame:
    """Fill NULL indicator columns of each target from one donor row.

    The donor is the area's latest scored year whose ``anchor`` is not NULL;
    all columns come from that one row (it is not a per-column fill).  The
    donor table has one row per area, so the left join keeps the targets'
    rows.  Scores are not recomputed.
    """
    donors = (
        scores.filter(F.col(anchor).isNotNull())
        .groupBy("country_code")
        .agg(F.max(F.struct("year", "country_name", *columns)).alias("_donor"))
    )
    joined = targets.join(donors, on="country_code", how="left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_donor.{c}")).alias(c) if c in columns else F.col(c)
            for c in targets.columns
        ]
    )


def _n(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def rule_columns(df: DataFrame, rules: AdviceRules = AdviceRules()) -> DataFrame:
    """Add the branch each rule picks and the value its sentence shows.

    NULL numbers count as 0; the first matching branch wins.
    """
    tier = F.col("priority_tier")
    solar, access = _n("annual_avg_solar"), _n("electricity_access_pct")
    displaced, poverty, heat = _n("total_displaced"), _n("poverty_rate"), _n("annual_avg_temp")
    out = df.select(
        "*",
        F.when(tier == "CRITICAL", "critical")
        .when(tier == "HIGH", "high")
        .when(tier == "MEDIUM", "medium")
        .otherwise("lower")
        .alias("tier_rule"),
        F.when(solar > rules.strong_solar, "strong")
        .when(solar > rules.moderate_solar, "moderate")
        .otherwise("hybrid")
        .alias("solar_rule"),
        F.when(access < rules.critical_access, "critical_gap")
        .when(access < rules.significant_access, "significant_gap")
        .otherwise("moderate")
        .alias("access_rule"),
        F.when(displaced > rules.large_displacement, "large")
        .when(displaced > rules.significant_displacement, "significant")
        .alias("displaced_rule"),
        F.when(poverty > rules.subsidy_poverty, "subsidise").alias("poverty_rule"),
        F.when(heat > rules.cooling_temp, "cooling").alias("heat_rule"),
    )
    return out.select(
        "*",
        one_decimal(solar).alias("solar_shown"),
        one_decimal(access).alias("access_shown"),
        F.when(F.col("displaced_rule").isNotNull(), with_thousands(displaced)).alias("displaced_shown"),
        F.when(F.col("poverty_rule").isNotNull(), one_decimal(poverty)).alias("poverty_shown"),
        F.when(F.col("heat_rule").isNotNull(), one_decimal(heat)).alias("heat_shown"),
    )


RULE_COLUMNS = [
    "country_code",
    "country_name",
    "tier_rule",
    "solar_rule",
    "access_rule",
    "displaced_rule",
    "poverty_rule",
    "heat_rule",
    "solar_shown",
    "access_shown",
    "displaced_shown",
    "poverty_shown",
    "heat_shown",
]


def recommendation_rules(filled_targets: DataFrame, rules: AdviceRules = AdviceRules()) -> DataFrame:
    return rule_columns(filled_targets, rules).select(*RULE_COLUMNS)


# Sentence per rule branch; {v} is the shown value.
SENTENCES = {
    "tier_rule": {
        "critical": "Critical priority: deploy off-grid solar capacity immediately.",
        "high": "High priority: schedule deployment in the next planning cycle.",
        "medium": "Medium priority: plan a phased deployment.",
        "lower": "Lower priority: monitor and reassess at the next review.",
    },
    "solar_rule": {
        "strong": "Strong solar resource ({v} W/m2) suits utility-scale photovoltaics.",
        "moderate": "Moderate solar resource ({v} W/m2) suits rooftop and mini-grid solar.",
        "hybrid": "Limited solar resource ({v} W/m2): pair solar panels with wind turbines.",
    },
    "access_rule": {
        "critical_gap": "Electricity access is only {v}%, a critical gap best served by off-grid systems.",
        "significant_gap": "Electricity access of {v}% leaves a significant gap for mini-grids to close.",
        "moderate": "Electricity access of {v}% is moderate; reinforce the existing grid.",
    },
    "displaced_rule": {
        "large": "{v} displaced people need solar power for camps and settlements.",
        "significant": "{v} displaced people warrant dedicated energy support.",
    },
    "poverty_rule": {"subsidise": "Poverty at {v}% calls for subsidised tariffs."},
    "heat_rule": {"cooling": "Average maximum temperature of {v} C adds cooling demand."},
}
SHOWN = {
    "solar_rule": "solar_shown",
    "access_rule": "access_shown",
    "displaced_rule": "displaced_shown",
    "poverty_rule": "poverty_shown",
    "heat_rule": "heat_shown",
}


def _sentence(rule: str) -> Column:
    expr = None
    shown = F.col(SHOWN[rule]) if rule in SHOWN else None
    for branch, template in SENTENCES[rule].items():
        head, _, tail = template.partition("{v}")
        text = F.concat(F.lit(head), shown, F.lit(tail)) if shown is not None and "{v}" in template else F.lit(template)
        cond = F.col(rule) == branch
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def recommendation_text() -> Column:
    """The chosen sentences in rule order, joined by single spaces (NULL rules skipped)."""
    return F.concat_ws(" ", *[_sentence(rule) for rule in SENTENCES])


RECOMMENDATION_COLUMNS = TARGET_COLUMNS + ["recommendation", "generated_at"]


def deployment_recommendations(
    targets: DataFrame, scores: DataFrame, generated_at: Column, rules: AdviceRules = AdviceRules()
) -> DataFrame:
    """Targets with donor-filled indicators, written advice and the run time."""
    filled = backfill_from_latest(targets, scores)
    ruled = rule_columns(filled, rules)
    return ruled.select(*TARGET_COLUMNS, recommendation_text().alias("recommendation"), generated_at.alias("generated_at"))
