"""Nearest neighbours on the globe, by a grid that widens where nothing is near."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.storage import materialize

EARTH_RADIUS_M = 6_371_000
#: Side of the first cells, as a share of the radius: about a kilometre.
FIRST_SIDE = 2.0 ** -13
AXES = ("x", "y", "z")


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two places on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space(places: DataFrame) -> DataFrame:
    """Places as points on the unit sphere, where neither poles nor the date line are special."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def nearest(seekers: DataFrame, targets: DataFrame, group: str, key: str) -> DataFrame:
    """For each of ``seekers`` the nearest of ``targets`` in its ``group``.

    Both have ``group``, ``key``, ``lat`` and ``lon``.  Returns ``group, key,
    nearest, distance_m``; seekers in a group without targets give no row.  Of
    targets equally far, to a micrometre, the one with the smallest key counts.

    A seeker meets the targets in its own grid cell and the 26 around it.  What
    lies within a cell's side is certain to be among them, so a find no farther
    than that is the nearest.  The others look again in cells four times as wide.
    """
    spark = seekers.sparkSession
    targets = materialize(spark, _in_space(targets), "targets")
    left = _in_space(seekers).join(targets.select(group).distinct(), group, "left_semi")
    left = materialize(spark, left.select(group, key, "lat", "lon", *AXES), "seekers")
    found, side = None, FIRST_SIDE
    for _ in range(ceil(log2(4 / FIRST_SIDE) / 2) + 1):
        cell = lambda axis, step=0: (F.floor(F.col(axis) / side) + step).cast("long")
        around = F.array(*[F.struct(*[cell(a, s).alias(f"c{a}") for a, s in zip(AXES, steps)])
                           for steps in [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]])
        there = targets.select(group, F.col(key).alias("nearest"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                               *[cell(a).alias(f"c{a}") for a in AXES])
        metres = great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        met = left.select("*", F.inline(around)).join(there, [group, "cx", "cy", "cz"]).withColumn("distance_m", metres)
        best = met.groupBy(group, key).agg(F.min(F.struct(F.round("distance_m", 6).alias("about"), "nearest", "distance_m")).alias("b"))
        # A chord is shorter than its arc, so an arc within the side is a chord within it.
        sure = materialize(spark, best.select(group, key, "b.nearest", "b.distance_m").where(
            F.lit(side >= 2) | (F.col("distance_m") < side * EARTH_RADIUS_M * (1 - 1e-9))), "nearest")
        found = sure if found is None else found.unionByName(sure)
        left = materialize(spark, left.join(sure.select(group, key), [group, key], "left_anti"), "seekers")
        if left.isEmpty():
            break
        side *= 4
    return found
