"""The nearest other points of every point, however far away.

All places are put into cubes around the Earth's centre, each of which is split into
64 smaller ones per level. A place starts with the cube that holds everything and goes
down level by level: it keeps only those cubes that can hold one of its nearest points,
judged by how many points the others surely offer closer by. What a place keeps stays
small whether it lies in a city or in an ocean, and only the points of the last cubes
are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.geo import EARTH_RADIUS_KM, haversine_km
from kegline.operators.joins import join_small
from kegline.sources.lake import stored

AXES = ("x", "y", "z")
CUBE = ("cx", "cy", "cz")
DEEPEST = 14  # levels; the smallest cubes are less than a millimetre wide
CUBE_PLACES = 128  # cubes are split until none holds more places
SLACK_KM = 1e-3  # far above rounding errors


def _places(points: DataFrame, k: int) -> DataFrame:
    """One row per place with its k + 1 smallest ids, which are all that can be listed of it."""
    first = F.row_number().over(Window.partitionBy("lon", "lat").orderBy("id"))
    few = points.select("id", "lon", "lat", first.alias("n")).where(F.col("n") <= k + 1)
    lat, lon = F.radians("lat"), F.radians("lon")
    spots = few.groupBy("lon", "lat").agg(F.collect_list("id").alias("ids")).withColumns({
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS_KM * F.sin(lat)})
    side = 4 ** DEEPEST
    index = {c: F.least(F.floor((F.col(a) / (2 * EARTH_RADIUS_KM) + 0.5) * side), F.lit(side - 1)).cast("long") for a, c in zip(AXES, CUBE)}
    return spots.withColumns(index)


def _cube(level: int) -> list[Column]:
    return [F.shiftright(c, 2 * (DEEPEST - level)).alias(c) for c in CUBE]


def _gap(near: bool) -> Column:
    """Straight distance from a place to the nearest or farthest corner of what a cube holds."""
    total = F.lit(0.0)
    for a in AXES:
        below, above = F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high")
        off = F.greatest(below, above, F.lit(0.0)) if near else F.greatest(F.abs(below), F.abs(above))
        total = total + off * off
    return F.sqrt(total)


def nearest_points(points: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of each of ``points`` (id, lon, lat; one row per
    id) on the sphere: (id, rank, near_id, distance_km). Ranks go by distance in whole
    millimetres, then by id. Points at the same place are 0 km apart and count. With
    fewer other points, all are listed."""
    places = stored(_places(points, k), "nearest")
    here = ["lon", "lat"]
    kept = places.select(*here, *AXES, *[F.lit(0).cast("long").alias(c) for c in CUBE])
    for level in range(1, DEEPEST + 1):
        cubes = stored(places.groupBy(*_cube(level)).agg(
            F.count(F.lit(1)).alias("places"), F.sum(F.size("ids")).alias("points"),
            *[f(a).alias(f"{a}_{end}") for a in AXES for f, end in ((F.min, "low"), (F.max, "high"))]), "nearest")
        inside = cubes.select(*[F.col(c).alias(f"_{c}") for c in CUBE], *[F.shiftright(c, 2).alias(c) for c in CUBE],
                              "points", *[f"{a}_{end}" for a in AXES for end in ("low", "high")])
        seen = join_small(kept, inside, list(CUBE)).select(*here, *AXES, *[F.col(f"_{c}").alias(c) for c in CUBE],
                                                           "points", _gap(True).alias("near"), _gap(False).alias("far"))
        so_far = F.sum("points").over(Window.partitionBy(*here).orderBy("far"))
        seen = seen.withColumn("so_far", so_far)
        # The place itself is among the points, so k + 1 of them hold k others.
        enough = F.min(F.when(F.col("so_far") > k, F.col("far"))).over(Window.partitionBy(*here))
        seen = seen.withColumn("enough", enough).where(F.col("enough").isNull() | (F.col("near") <= F.col("enough") + SLACK_KM))
        kept = stored(seen.select(*here, *AXES, *CUBE), "nearest")
        if (cubes.agg(F.max("places")).first()[0] or 0) <= CUBE_PLACES:
            break
    others = places.select(*_cube(level), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), "ids")
    apart = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    near = kept.join(others, list(CUBE)).select(*here, apart.alias("distance_km"), F.explode("ids").alias("near_id"))
    order = [F.round(F.col("distance_km") * 1e6), F.col("near_id")]
    near = near.withColumn("n", F.row_number().over(Window.partitionBy(*here).orderBy(*order))).where(F.col("n") <= k + 1)
    listed = points.select("id", *here).join(near, here).where(F.col("id") != F.col("near_id"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("n"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "near_id", "distance_km")
