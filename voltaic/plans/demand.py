"""Energy demand: a daily demand proxy, the series catalog, the forecast
calendar and the per-area forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.numeric import clamp
from voltaic.operators import forecast as forecast_module
from voltaic.operators.forecast import TrendSeasonModel, forecast_group

# The per-series fit runs in Python workers; ship its module with the
# function so workers need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(forecast_module)

HORIZON_DAYS = 730


def impute_mean(df: DataFrame, column: str, alias: str = "_mean") -> DataFrame:
    """Attach the mean of ``column`` over every row as a constant column.

    The mean is a one-row global aggregate, so joining it back is a
    broadcast of exactly one row.
    """
    mean = df.agg(F.avg(column).alias(alias))
    return df.crossJoin(F.broadcast(mean))


def mean_temperature(kept_climate: DataFrame) -> DataFrame:
    """One row, ``_mean_temp``: the mean of ``max_temp_c`` over the kept daily rows.

    Only the temperature of each kept row is needed, so the kept rows may be
    chosen from a projection of the raw table to its key, load order and
    temperature; the dedupe behind it then shuffles those few columns only.
    """
    return kept_climate.agg(F.avg("max_temp_c").alias("_mean_temp"))


def demand_index(kept_climate: DataFrame, mean_temp: DataFrame | None = None) -> DataFrame:
    """Daily demand proxy per station-day from heat, solar and rain.

    Missing temperatures take the mean temperature of all kept rows (given
    as ``mean_temp``, see :func:`mean_temperature`, or taken from
    ``kept_climate``); missing solar and rain count as 0.  Not rounded.
    """
    df = kept_climate.select(
        "country_code", "country_name", "city", "date", "max_temp_c", "solar_irradiance_wm2", "precipitation_mm"
    )
    if mean_temp is None:
        df = impute_mean(df, "max_temp_c", "_mean_temp")
    else:
        df = df.crossJoin(F.broadcast(mean_temp.select("_mean_temp")))
    temp = F.coalesce(F.col("max_temp_c"), F.col("_mean_temp"))
    solar = clamp(F.coalesce(F.col("solar_irradiance_wm2"), F.lit(0.0)), 0.0, 100.0)
    rain = clamp(F.coalesce(F.col("precipitation_mm"), F.lit(0.0)), 0.0, 50.0)
    value = F.lit(1.5) * temp + F.lit(0.3) * (F.lit(100.0) - solar) + F.lit(0.2) * (F.lit(50.0) - rain)
    return df.select("country_code", "country_name", "city", "date", value.cast("double").alias("demand_index"))


def _per_day(kept_climate: DataFrame) -> DataFrame:
    """One row per (area, date): rows that day and the earliest name seen that day."""
    return kept_climate.groupBy("country_code", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("country_name").alias("_name")
    )


def series_catalog(kept_climate: DataFrame) -> DataFrame:
    """One row per area: display name, first and last date, distinct dates, rows.

    Two aggregation levels: per (area, date), then per area; both combine
    map-side, so an area holding a large share of the rows is reduced to one
    row per date before the second shuffle.
    """
    days = _per_day(kept_climate)
    return days.groupBy("country_code").agg(
        F.min(F.struct("date", "_name")).getField("_name").alias("country_name"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_dates"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )


def future_calendar(kept_climate: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every observed date of each area plus ``horizon`` days after its own last date.

    Gaps in history are not filled.  The per-area window runs over one row
    per observed date, so its size is bounded by the calendar span, not by
    the number of stations.
    """
    return _calendar_from_days(_per_day(kept_climate), horizon)


def _calendar_from_days(days: DataFrame, horizon: int, values: Sequence[str] = ()) -> DataFrame:
    """The calendar from a per-(area, date) table with ``_name``, the smallest name that day.

    One pass over the per-day rows: each observed date gives itself with its
    ``values`` (doubles), and the last observed date also gives the ``horizon``
    days after it, where they are NULL.
    """
    w = Window.partitionBy("country_code")
    hist = days.select(
        "country_code",
        F.min(F.struct("date", "_name")).over(w).getField("_name").alias("country_name"),
        F.col("date").alias("_date"),
        F.max("date").over(w).alias("_last"),
        *values,
    )
    own = F.array(F.struct(F.col("_date").alias("forecast_date"), F.lit(True).alias("is_historical"), *values))
    unknown = [F.lit(None).cast("double").alias(c) for c in values]
    ahead = F.transform(
        F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)),
        lambda d: F.struct(d.alias("forecast_date"), F.lit(False).alias("is_historical"), *unknown),
    )
    dates = F.when(F.col("_date") == F.col("_last"), F.concat(own, ahead)).otherwise(own)
    return hist.select("country_code", "country_name", F.explode(dates).alias("_d")).select(
        "country_code", "country_name", "_d.*"
    )


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("day", T.LongType()),
        T.StructField("predicted_demand_index", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("is_historical", T.BooleanType()),
    ]
)


def daily_demand_sums(kept_climate: DataFrame) -> DataFrame:
    """One row per (area, date) with everything the calendar and the fit need.

    The demand index of a row with a temperature is known without the global
    mean; a row without one is ``1.5 * mean + rest``.  Keeping the two kinds
    apart as count, sum and sum of squares lets the mean be applied after
    the aggregation, so the daily rows are read once.
    """
    rest = F.lit(0.3) * (F.lit(100.0) - clamp(F.coalesce(F.col("solar_irradiance_wm2"), F.lit(0.0)), 0.0, 100.0)) + F.lit(
        0.2
    ) * (F.lit(50.0) - clamp(F.coalesce(F.col("precipitation_mm"), F.lit(0.0)), 0.0, 50.0))
    has_temp = F.col("max_temp_c").isNotNull()
    known = F.lit(1.5) * F.col("max_temp_c") + rest
    return kept_climate.groupBy("country_code", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("country_name").alias("_name"),
        F.count("max_temp_c").alias("_n_temp"),
        F.sum("max_temp_c").alias("_sum_temp"),
        F.sum(F.when(has_temp, known)).alias("_known_s1"),
        F.sum(F.when(has_temp, known * known)).alias("_known_s2"),
        F.sum(F.when(~has_temp, rest)).alias("_rest_s1"),
        F.sum(F.when(~has_temp, rest * rest)).alias("_rest_s2"),
    )


def demand_forecast(
    kept_climate: DataFrame,
    horizon: int = HORIZON_DAYS,
    model: TrendSeasonModel = TrendSeasonModel(),
    codes: DataFrame | None = None,
    materialize=None,
) -> DataFrame:
    """Fitted and future demand per area with interval bounds, rounded to 4 places.

    The daily rows are reduced once to :func:`daily_demand_sums` (one row per
    area and date); the global mean temperature, the calendar and the
    per-day (count, sum, sum of squares) of the demand index all come from
    that small table, which ``materialize`` may store since two branches
    read it.  One grouped pandas call per area then fits and predicts;
    historical rows hold fitted values.

    ``codes`` (a frame with ``country_code``) limits which areas are fitted.
    It is applied after the mean, which is taken over every area, and before
    the grouped fit, which no filter written after it could skip.
    """
    m = materialize or (lambda df, name="": df)
    days = m(daily_demand_sums(kept_climate), "daily_demand_sums")
    mean = days.agg((F.sum("_sum_temp") / F.sum("_n_temp")).alias("_mean_temp"))
    missing = F.col("_rows") - F.col("_n_temp")
    mt = F.col("_mean_temp")
    zero = F.lit(0.0)
    stats = days.crossJoin(F.broadcast(mean)).select(
        "country_code",
        "_name",
        "date",
        F.col("_rows").cast("double").alias("n"),
        (F.coalesce(F.col("_known_s1"), zero) + F.coalesce(F.col("_rest_s1"), zero) + F.lit(1.5) * mt * missing).alias("s1"),
        (
            F.coalesce(F.col("_known_s2"), zero)
            + F.coalesce(F.col("_rest_s2"), zero)
            + F.lit(3.0) * mt * F.coalesce(F.col("_rest_s1"), zero)
            + F.lit(2.25) * mt * mt * missing
        ).alias("s2"),
    )
    if codes is not None:
        stats = stats.join(codes.select("country_code").distinct(), on="country_code", how="left_semi")
    rows = _calendar_from_days(stats, horizon, ["n", "s1", "s2"]).select(
        "country_code",
        "country_name",
        F.unix_date("forecast_date").cast("bigint").alias("day"),
        "n",
        "s1",
        "s2",
        "is_historical",
    )

    def fit(pdf):
        return forecast_group(pdf, model)

    out = rows.groupBy("country_code").applyInPandas(fit, schema=FORECAST_SCHEMA)
    return out.select(
        "country_code",
        "country_name",
        F.date_from_unix_date(F.col("day").cast("int")).alias("forecast_date"),
        "predicted_demand_index",
        "lower_bound",
        "upper_bound",
        "is_historical",
    )


BACKTEST_DAYS = 365


def forecast_backtest(indexed: DataFrame, held_out_days: int = BACKTEST_DAYS, model: TrendSeasonModel = TrendSeasonModel()) -> DataFrame:
    """Error and interval coverage per area on its last ``held_out_days``, which the fit does not see.

    ``indexed`` holds :func:`demand_index` rows, stored, as two branches read
    them.  The fit sees one row per area and date; each held-out row is then
    compared with the prediction for its date and with the plain mean of the
    training rows.  The model's figures are NULL for an area with fewer than
    two training dates.
    """
    value = F.col("demand_index")
    days = indexed.groupBy("country_code", "date").agg(
        F.count(value).cast("double").alias("n"), F.sum(value).alias("s1"), F.sum(value * value).alias("s2"), F.count(F.lit(1)).alias("rows")
    )
    last = F.max("date").over(Window.partitionBy("country_code"))
    days = days.withColumn("train", F.col("date") <= F.date_sub(last, held_out_days))
    seen = lambda c: F.when(F.col("train"), F.col(c))
    areas = days.groupBy("country_code").agg(
        F.coalesce(F.sum(seen("rows")), F.lit(0)).alias("train_rows"),
        (F.sum(seen("s1")) / F.sum(seen("n"))).alias("flat"),
        F.count_if("train").alias("train_dates"),
    )
    rows = days.select(
        "country_code",
        F.lit(None).cast("string").alias("country_name"),
        F.unix_date("date").cast("bigint").alias("day"),
        *[seen(c).alias(c) for c in ("n", "s1", "s2")],
        F.col("train").alias("is_historical"),
    )

    def fit(pdf):
        return forecast_group(pdf, model)

    predicted = (
        rows.groupBy("country_code")
        .applyInPandas(fit, schema=FORECAST_SCHEMA)
        .where(~F.col("is_historical"))
        .withColumn("date", F.date_from_unix_date(F.col("day").cast("int")))
        .drop("country_name", "day")
    )
    errors = (
        indexed.select("country_code", "date", "demand_index")
        .join(predicted, ["country_code", "date"])
        .join(areas, "country_code")
        .groupBy("country_code", "train_rows", "train_dates")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(value - F.col("flat"))).alias("flat_error"),
            F.avg(F.abs(value - F.col("predicted_demand_index"))).alias("model_error"),
            F.avg(value.between(F.col("lower_bound"), F.col("upper_bound")).cast("double")).alias("coverage"),
        )
    )
    fitted = lambda c: F.when(F.col("train_dates") >= 2, F.col(c)).alias(c)
    return errors.select("country_code", "train_rows", "test_rows", "flat_error", fitted("model_error"), fitted("coverage"))
