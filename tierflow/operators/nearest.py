"""The nearest other point on a sphere, exact at any distance.

Points are placed in cells of a grid through the sphere in space, so neither the
poles nor the 180th meridian need special care.  A point is compared with those in
its own and the 26 cells around it; all points nearer than a cell's side lie there, so
a neighbour found within that distance is the nearest.  Points without one go on to
the next round, with cells ``GROWTH`` times as large.

Cells start at ten metres, about the precision of 32-bit coordinates, so few
different points share one.  In later rounds only points that have no neighbour within
a quarter of a cell are left to ask, so a crowded cell is compared with a few of them
and never with itself.  Keys at one and the same point are reduced to two of them first.
A key with many places is done as soon as one of them has found its neighbour, and
cells that hold no other key are skipped.

All joins sort and merge.  Every side grows with the table, and sizes estimated from
compressed files are far too small, so a broadcast could fill the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FIRST_SIDE_KM = 0.01
GROWTH = 4


def _half_chord_squared(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return F.least(north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east, F.lit(1.0))


def great_circle_km(half_chord_squared: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half_chord_squared))


def _cells(side: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(EARTH_RADIUS_KM * axis / side).cast("long") for axis in axes]


def nearest_other(places: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """For each key with a place, the nearest place of another key: ``key``,
    ``nearest_<key>`` and ``distance_km``.

    Rows without a key or with coordinates that are null, not finite or out of range are
    left out.  A key may have several places; the least distance counts.  If there is
    only one key, nothing is returned.
    """
    lat, lon = F.col(latitude).cast("double"), F.col(longitude).cast("double")
    valid = F.col(key).isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
    known = places.where(valid).select(F.col(key).alias("key"), (lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))
    points = known.groupBy("lat", "lon").agg(F.min("key").alias("low"), F.max("key").alias("high")).checkpoint(eager=True)
    shared = known.join(points.where("low != high").hint("merge"), ["lat", "lon"])
    other = F.when(F.col("key") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    found = [shared.select("key", other.alias("other"), F.lit(0.0).alias("chord"))]
    asking = points.where("low = high").select("lat", "lon", F.col("low").alias("key"))
    asking = asking.join(found[0].select("key").distinct().hint("merge"), "key", "left_anti")
    side = FIRST_SIDE_KM
    around = F.array(*[F.struct(*[F.lit(d).cast("long").alias(a) for a, d in zip("xyz", (i // 9 - 1, i // 3 % 3 - 1, i % 3 - 1), strict=True)])
                       for i in range(27)])
    while not asking.isEmpty():
        x, y, z = _cells(side)
        asked = asking.withColumns({"x": x, "y": y, "z": z}).withColumn("d", F.explode(around)).select(
            "key", F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
            *[(F.col(a) + F.col("d")[a]).alias(a) for a in "xyz"])
        placed = points.withColumns({"x": x, "y": y, "z": z})
        cells = placed.groupBy("x", "y", "z").agg(F.min("low").alias("least"), F.max("high").alias("most"))
        asked = asked.join(cells.hint("merge"), ["x", "y", "z"]).where((F.col("least") != F.col("key")) | (F.col("most") != F.col("key")))
        near = asked.join(placed.hint("merge"), ["x", "y", "z"]).where((F.col("low") != F.col("key")) | (F.col("high") != F.col("key")))
        chord = _half_chord_squared(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon"))
        other = F.when(F.col("low") == F.col("key"), F.col("high")).otherwise(F.col("low"))
        best = near.groupBy("key", "lat1", "lon1").agg(F.min(F.struct(chord.alias("chord"), other.alias("other"))).alias("best"))
        # The margin covers rounding of the cell bounds.
        sure = 2 * EARTH_RADIUS_KM * F.sqrt("best.chord") <= side * (1 - 1e-6)
        best = (best if side > 2 * EARTH_RADIUS_KM else best.where(sure)).checkpoint(eager=True)
        found.append(best.select("key", "best.other", "best.chord"))
        if side > 2 * EARTH_RADIUS_KM:
            break
        # The other places of a key that is done are farther from any neighbour.
        asking = asking.join(best.select("key").distinct().hint("merge"), "key", "left_anti").checkpoint(eager=True)
        side *= GROWTH
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    nearest = pairs.groupBy("key").agg(F.min(F.struct("chord", "other")).alias("best"))
    return nearest.select(
        F.col("key").alias(key), F.col("best.other").alias(f"nearest_{key}"), great_circle_km(F.col("best.chord")).alias("distance_km"))
