"""Solar radiation in one unit.

A day's solar radiation should be its mean power in W/m².  Some areas report its
sum in MJ/m² instead, which is 0.0864 times as large a number, and so look as if
they had hardly any sun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.numeric import exact
from voltaic.operators.ranking import global_rank
from voltaic.plans.energy import ScoreWeights, priority_score, priority_tier, solar_score

#: A mean power of 1 W/m² over a day, in MJ/m².
DAY_SUM = 0.0864
#: Medians below this are daily sums; no place on earth has so little mean power.
LEAST_MEDIAN = 50.0


def solar_units(daily: DataFrame, least_median: float = LEAST_MEDIAN) -> DataFrame:
    """``solar_unit`` of each area: ``sum`` if the median of its readings is below ``least_median``, else ``mean``.

    Whether a median lies below a limit follows from the number of readings
    below it and the two nearest to it, so no area's readings are gathered or
    sorted.  An area without readings has no unit.
    """
    value = F.col("solar_irradiance_wm2")
    low = value < least_median
    found = daily.groupBy("country_code").agg(
        F.count(value).alias("n"),
        F.count_if(low).alias("below"),
        F.max(F.when(low, value)).alias("under"),
        F.min(F.when(~low, value)).alias("over"),
    )
    middle = (F.col("under") + F.col("over")) / 2
    is_sum = (2 * F.col("below") > F.col("n")) | ((2 * F.col("below") == F.col("n")) & (middle < least_median))
    return found.select("country_code", F.when(F.col("n") > 0, F.when(is_sum, "sum").otherwise("mean")).alias("solar_unit"))


def unit_impact(targets: DataFrame, units: DataFrame, weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Score, rank and tier of every target before and after its solar reading is put into W/m²."""
    rows = targets.join(units, "country_code", "left")
    is_sum = F.coalesce(F.col("solar_unit") == "sum", F.lit(False))
    solar = F.when(is_sum, F.col("annual_avg_solar") / DAY_SUM).otherwise(F.col("annual_avg_solar"))
    parts = [F.col(c).cast("decimal(10,2)") for c in ("energy_vulnerability_score", "climate_stress_score", "displacement_pressure_score")]
    score = priority_score(*parts, solar_score(exact(F.col("solar"))), weights).cast("double")
    before = F.col("resilience_priority_score")
    rows = rows.withColumn("solar", solar).withColumn("score_after", F.when(is_sum, score).otherwise(before))
    return global_rank(rows, "score_after", "rank_after").select(
        "country_code",
        "country_name",
        "solar_unit",
        F.col("solar").alias("annual_avg_solar"),
        before.alias("score_before"),
        "score_after",
        F.col("deployment_priority_rank").alias("rank_before"),
        "rank_after",
        F.col("priority_tier").alias("tier_before"),
        priority_tier(F.col("score_after")).alias("tier_after"),
    )
