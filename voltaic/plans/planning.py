"""Planning with deployment targets: how safe their ranks are, and which lie close together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage

URGENT_SCORE = 50
EARTH_KM = 6371.0
NEIGHBOURS = 5
_AXES = ("x", "y", "z")


def rank_sensitivity(targets: DataFrame) -> DataFrame:
    """Each target's best and worst rank over all sets of four weights in steps of a tenth that add up to 1.

    Scores are whole numbers of thousandths.  Ranks come from the number of
    targets at each score of a set, so no set's targets are sorted in one place.
    """
    hundredths = lambda c: F.round(c * 100).cast("int")
    parts = ["energy_vulnerability_score", "climate_stress_score", "displacement_pressure_score"]
    e, c, d = (hundredths(F.col(name)) for name in parts)
    rows = targets.select("country_code", "country_name", "deployment_priority_rank", e.alias("e"), c.alias("c"), d.alias("d"), (10_000 - hundredths(F.col("solar_opportunity_score"))).alias("s"))
    rows = rows.withColumn("we", F.explode(F.sequence(F.lit(0), F.lit(10))))
    rows = rows.withColumn("wc", F.explode(F.sequence(F.lit(0), 10 - F.col("we"))))
    rows = rows.withColumn("wd", F.explode(F.sequence(F.lit(0), 10 - F.col("we") - F.col("wc"))))
    score = F.expr("we * e + wc * c + wd * d + (10 - we - wc - wd) * s")
    rows = rows.withColumn("score", score)
    weights = ["we", "wc", "wd"]
    higher = Window.partitionBy(*weights).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy(*weights, "score").agg(F.count("*").alias("n")).withColumn("rank", (1 + F.coalesce(F.sum("n").over(higher), F.lit(0))).cast("int"))
    return (
        rows.join(ranks, [*weights, "score"])
        .groupBy("country_code", "country_name", "deployment_priority_rank")
        .agg(
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            F.count_if(F.col("score") >= URGENT_SCORE * 1000).cast("int").alias("urgent_sets"),
        )
    )


def _angle() -> Column:
    """The angle between the points of a row, exact for close and for opposite ones."""
    x, y, z = ([F.col(a), F.col(f"n{a}")] for a in _AXES)
    cross = [u[0] * v[1] - v[0] * u[1] for u, v in ((y, z), (z, x), (x, y))]
    return F.atan2(F.sqrt(sum(c * c for c in cross)), sum(u[0] * u[1] for u in (x, y, z)))


def nearest_areas(areas: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other areas of each (``country_code``, ``lat``, ``lon``), with great-circle distances.

    Points on the sphere fall into cubes as wide as a search radius, so all within
    it lie in a point's own and the 26 adjoining cubes.  Points with too few
    neighbours there search again with twice the radius, until it spans the sphere.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = areas.where("lat is not null and lon is not null").dropDuplicates(["country_code"])
    points = stage(points.select("country_code", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")), "points")
    # Half of the points or more find enough neighbours in a circle that should hold twice as many.
    radius = 2 * math.sqrt(2 * (k + 1) / max(1, points.count()))
    others = points.select(F.col("country_code").alias("neighbour_code"), *[F.col(a).alias(f"n{a}") for a in _AXES])
    order = Window.partitionBy("country_code").orderBy("angle", "neighbour_code")
    searching, out = points, None
    while True:
        last = radius >= 2
        cube = lambda axis: F.floor(F.col(axis) / radius)
        nearby = searching
        for a in _AXES:
            cubes = F.array(F.lit(0)) if last else F.sequence(cube(a) - 1, cube(a) + 1)
            nearby = nearby.withColumn(f"c{a}", F.explode(cubes))
        homes = others.select("*", *[(F.lit(0) if last else cube(f"n{a}")).alias(f"c{a}") for a in _AXES])
        pairs = nearby.join(homes, [f"c{a}" for a in _AXES]).where("country_code <> neighbour_code").withColumn("angle", _angle())
        if not last:
            pairs = pairs.where(F.col("angle") < 2 * math.asin(radius / 2) * (1 - 1e-9))
        found = stage(pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("country_code", "place", "neighbour_code", (F.col("angle") * EARTH_KM).alias("distance_km")), "neighbours")
        if last:
            return found if out is None else out.unionByName(found)
        full = found.where(F.col("place") == k).select("country_code")
        done = found.join(full, "country_code", "left_semi")
        out = done if out is None else out.unionByName(done)
        searching = stage(searching.join(full, "country_code", "left_anti"), "searching")
        if searching.isEmpty():
            return out
        radius *= 2
