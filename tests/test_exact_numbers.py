"""Exact rounding and large sums."""

from decimal import Decimal

from pyspark.sql import functions as F

from voltaic.functions.numeric import exact_mean, exact_sum, rounded_ratio


def test_ratio_is_rounded_once(spark):
    row = spark.range(1).select(
        rounded_ratio(F.lit(700 * 100), F.lit(1_400_000_001.0), 4).alias("below"),
        rounded_ratio(F.lit(700 * 100), F.lit(1_400_000_000.0), 4).alias("half"),
        rounded_ratio(F.lit(1), F.lit(0.0), 4).alias("none"),
    ).first()
    assert tuple(row) == (Decimal("0.0000"), Decimal("0.0001"), None)


def test_mean_of_large_sums(spark):
    total = F.lit("2000000000000.5").cast("decimal(38,18)")
    assert str(spark.range(1).select(exact_mean(total, F.lit(300))).first()[0]).startswith("6666666666.66833333333333333333333")


def test_sum_of_numbers_as_written(spark):
    total = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], "n double").agg(exact_sum("n")).first()[0]
    assert total(0.1, 0.2, None, -0.0001) == Decimal("0.2999")
    assert total(0.1, 0.123456789, 2_000_000.5) == Decimal("2000000.723456789")
    assert total(0.00001) == Decimal("0.00001")
    assert total(None, None) is None
