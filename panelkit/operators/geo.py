"""Nearest places on a sphere, found through grid cells that are searched outwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.sources.sinks import cut_lineage

EARTH_KM = 6371.0
FIRST_REACH_KM = 100.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance between two places in degrees on a sphere of radius ``EARTH_KM``."""
    half = [F.pow(F.sin(F.radians(a - b) / 2), F.lit(2)) for a, b in ((lat, other_lat), (lon, other_lon))]
    chord = half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1]
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cell(lat: str, lon: str, side: float) -> list[Column]:
    """The cell of a place in a grid of cubes through the sphere.  Such a grid has no seams at the
    poles or at the date line."""
    up, along = F.radians(lat), F.radians(lon)
    axes = F.cos(up) * F.cos(along), F.cos(up) * F.sin(along), F.sin(up)
    return [F.floor(axis * (EARTH_KM / side)) for axis in axes]


def nearest_places(wanted: DataFrame, sources: DataFrame, key: str, group: str, reach: float = FIRST_REACH_KM) -> DataFrame:
    """For each row of ``wanted`` the nearest row of ``sources`` of the same ``group``: group, key,
    ``nearest`` (the source's key, the smallest on ties) and ``distance_km``.

    Both sides have ``key``, ``group``, ``lat`` and ``lon`` in degrees.  Each round joins the rows that are
    still open with the sources in their own and the adjacent cells, whose side is the reach of the
    round.  A source found within the reach is the nearest; the reach of the others doubles, until it
    spans the sphere.  Rows without a location or without any source get a missing ``nearest``.
    """
    located = sources.select(group, F.col(key).alias("nearest"), F.col("lat").alias("__lat"), F.col("lon").alias("__lon"))
    open_ = cut_lineage(wanted.select(group, key, "lat", "lon"))
    done = None
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    while True:
        cells = located.withColumns(dict(zip(("x", "y", "z"), _cell("__lat", "__lon", reach))))
        around = open_.withColumns(dict(zip(("x", "y", "z"), _cell("lat", "lon", reach))))
        for axis in ("x", "y", "z"):
            around = around.withColumn("__step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("__step")).drop("__step")
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("__lat"), F.col("__lon"))
        pairs = around.join(cells, [group, "x", "y", "z"]).select(group, key, distance.alias("distance_km"), "nearest")
        best = pairs.where(F.col("distance_km") <= reach).groupBy(group, key).agg(F.min(F.struct("distance_km", "nearest")).alias("best"))
        state = cut_lineage(open_.join(best, [group, key], "left"))
        last = reach > 4 * EARTH_KM
        found = state.where(F.lit(last) | F.col("best").isNotNull()).select(group, key, "best.nearest", "best.distance_km")
        done = found if done is None else done.unionByName(found)
        open_ = state.where("best IS NULL").drop("best")
        if last or open_.isEmpty():
            return done
        reach *= 2
