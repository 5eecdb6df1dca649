"""The nearest place within a radius, without comparing every place with every other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.storage import checkpoint_table, run_dir

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
#: An arc is longer than its chord, so cells as wide as the radius are wide enough; the margin is for rounding.
MARGIN_M = 0.01


def usable_place(latitude: Column, longitude: Column) -> Column:
    """Whether a pair of numbers is a place on Earth; 0, 0 stands for a missing one."""
    on_earth = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    return F.coalesce(on_earth, F.lit(False))


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(width: float) -> list[Column]:
    """The cube of the given width that a place lies in. Cubes are as wide at the poles as at the equator, and
    longitude 180 meets -180."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(v * EARTH_RADIUS_M / width) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_within(spots: DataFrame, places: DataFrame, key_col: str, radius_m: float = 1000.0, steps: int = 5) -> DataFrame:
    """For each distinct spot (latitude, longitude) with one of ``places`` (latitude, longitude, ``key_col``, ...) at most
    ``radius_m`` away: the spot, ``distance_m`` and the place's other columns. The smallest key wins a tie.

    The search starts with a fraction of the radius and doubles it for the spots that found nothing. So where places
    lie densely, a spot meets only those close by, and wide cells are opened only where places are rare. Places at
    the same spot should be reduced to one before.
    """
    spark, work = spots.sparkSession, run_dir(spots.sparkSession, "nearest")
    carried = [key_col, *[c for c in places.columns if c not in ("latitude", "longitude", key_col)]]
    around = F.array(*[F.lit(n) for n in (-1, 0, 1)])

    def saved(df: DataFrame, name: str) -> DataFrame:
        return checkpoint_table(spark, df, f"{work}/{name}", df.schema)

    searching = saved(spots.select("latitude", "longitude").distinct(), "spots")
    places, found = saved(places, "places"), []
    for step in reversed(range(steps)):
        radius = radius_m / 2**step
        cell = [c.alias(axis) for axis, c in zip(AXES, _cell(radius + MARGIN_M))]
        asking = searching.select("latitude", "longitude", *cell)
        for axis in AXES:
            asking = asking.withColumn("_next", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_next"))
        there = places.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *carried, *cell)
        distance = distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        near = (asking.join(there, list(AXES)).withColumn("distance_m", distance).where(F.col("distance_m") <= radius)
                .groupBy("latitude", "longitude").agg(F.min(F.struct("distance_m", *carried)).alias("_nearest"))
                .select("latitude", "longitude", "_nearest.*"))
        found.append(saved(near, f"near-{step}"))
        if step:
            searching = saved(searching.join(found[-1], ["latitude", "longitude"], "left_anti"), f"spots-{step}")
    return reduce(DataFrame.unionByName, found)
