"""Weather stations: breaks in their series, shocks to the areas around them, and drift of newly landed values.

All take the kept daily rows, one per station and date.  A station's series is
bounded by the calendar, so windows over one station stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.plans.energy import MEASURES

STATION = ["country_code", "city"]
LEAST_DAYS = 365
HOT_SHARE = 90  # percent of a month's temperatures that a hot day exceeds
HEAT_DAYS, DRY_DAYS, DRY_MM = 3, 30, 1.0


def station_breaks(daily: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """The day on which each station's temperature level shifts most, by the standard normal homogeneity test.

    Temperatures are taken less the station's mean for the month, so seasons do
    not count.  Splitting the series after k days gives two means; the test's
    statistic is largest where they differ most for their lengths.
    """
    station, month = Window.partitionBy(*STATION), Window.partitionBy(*STATION, F.month("date"))
    days = daily.where("max_temp_c is not null").withColumn("off", F.col("max_temp_c") - F.avg("max_temp_c").over(month))
    of = lambda value: value.over(station)
    varies = of(F.max("off")) - of(F.min("off")) > 1e-9
    days = days.withColumn("spread", F.when(varies, of(F.stddev_pop("off")))).withColumn("mean", of(F.avg("off")))

    so_far = station.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k, total = F.count("off").over(so_far), F.sum("off").over(so_far)
    rest = of(F.count("off")) - k
    before, after = total / k, (of(F.sum("off")) - total) / F.nullif(rest, F.lit(0))
    squared = lambda level: F.pow((level - F.col("mean")) / F.col("spread"), F.lit(2))
    splits = days.select(
        *STATION,
        F.struct(
            (k * squared(before) + rest * squared(after)).alias("statistic"),
            (-k).alias("earliest"),
            F.lead("date").over(station.orderBy("date")).alias("date"),
            (after - before).alias("shift"),
        ).alias("split"),
    )
    best = splits.where("split.date is not null").groupBy(*STATION).agg(F.max("split").alias("best"))
    counted = daily.groupBy(*STATION).agg(F.count("max_temp_c").alias("days_used"))
    known = (F.col("days_used") >= least_days) & F.col("best.statistic").isNotNull()
    parts = {"break_date": "best.date", "shift_c": "best.shift", "statistic": "best.statistic"}
    return counted.join(best, STATION, "left").select(*STATION, "days_used", *[F.when(known, F.col(c)).alias(name) for name, c in parts.items()])


def climate_shocks(daily: DataFrame) -> DataFrame:
    """Every heat wave and dry spell of each station, as long as it lasts without a missing day.

    A day is hot above the lowest temperature that ``HOT_SHARE`` percent of the
    station's readings in that calendar month do not exceed.
    """
    month = Window.partitionBy(*STATION, F.month("date"))
    up_to = F.count("max_temp_c").over(month.orderBy("max_temp_c").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    enough = 100 * up_to >= HOT_SHARE * F.count("max_temp_c").over(month)
    days = daily.select(*STATION, "date", "max_temp_c", "precipitation_mm", F.when(enough, F.col("max_temp_c")).alias("high"))
    days = days.withColumn("hot", F.col("max_temp_c") > F.min("high").over(month))
    kinds = F.array(F.when(F.col("hot"), "heat"), F.when(F.col("precipitation_mm") < DRY_MM, "dry"))
    marked = days.select(*STATION, "date", "max_temp_c", F.explode(kinds).alias("kind")).where("kind is not null")
    # Dates in a row less their number in the series give one and the same day.
    number = F.row_number().over(Window.partitionBy(*STATION, "kind").orderBy("date"))
    runs = marked.withColumn("run", F.date_sub("date", number)).groupBy(*STATION, "kind", "run")
    found = runs.agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").cast("int").alias("days"), F.max("max_temp_c").alias("hottest_c")
    )
    return found.where(F.col("days") >= F.when(F.col("kind") == "heat", HEAT_DAYS).otherwise(DRY_DAYS)).drop("run")


def _values(daily: DataFrame, new: Column) -> DataFrame:
    """One row per area, calendar month, measure and distinct value, with how often it occurs as ``new`` and as stored."""
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    rows = daily.select("country_code", F.month("date").alias("month"), new.alias("new"), measures.alias("m"))
    rows = rows.select("country_code", "month", "new", "m.*").where("value is not null")
    return rows.groupBy("country_code", "month", "measure", "value").agg(F.count_if("new").alias("news"), F.count_if(~F.col("new")).alias("olds"))


def landing_drift(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """How far landed values differ from those stored for the same area and season (Kolmogorov-Smirnov distance).

    Equal values are counted before any window runs, so it holds one row per
    distinct reading of an area and month, however many days or stations there are.
    """
    columns = ["country_code", "date", *MEASURES]
    both = stored.select(*columns, F.lit(False).alias("new")).unionByName(landed.select(*columns, F.lit(True).alias("new")))
    key = ["country_code", "month", "measure"]
    group = Window.partitionBy(*key)
    up_to = group.orderBy("value")
    share = lambda side: F.sum(side).over(up_to) / F.nullif(F.sum(side).over(group), F.lit(0))
    gaps = _values(both, F.col("new")).withColumn("gap", F.abs(share("news") - share("olds")))
    mean = lambda side: F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))
    found = gaps.groupBy(*key).agg(
        F.sum("news").alias("new_values"),
        F.sum("olds").alias("stored_values"),
        mean("news").alias("new_mean"),
        mean("olds").alias("stored_mean"),
        F.max("gap").alias("distance"),
    )
    return found.where("new_values > 0")
