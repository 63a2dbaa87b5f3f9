"""Pairs of points within a distance, found with an exact spatial grid join.

Points are placed on a 3-D grid over the sphere's surface (Earth-centred
coordinates in km, cell edge = the search radius). Two points whose
great-circle distance is at most r have a straight-line (chord) distance of
at most r, so they lie in the same or adjacent cells. Each point is joined
against its 27 neighbouring cells only; no pole or date-line special case is
needed, and pairs are never enumerated beyond that neighbourhood.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.geo import EARTH_RADIUS_KM, haversine_km

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cells(df: DataFrame, radius_km: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    x = EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)
    y = EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)
    z = EARTH_RADIUS_KM * F.sin(lat)
    return df.withColumns(
        {
            "cx": F.floor(x / radius_km),
            "cy": F.floor(y / radius_km),
            "cz": F.floor(z / radius_km),
        }
    )


def pairs_within(points: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """(id_a, id_b, distance_km) for every unordered pair of distinct ids in
    ``points`` (id, lon, lat; one row per id) at most ``radius_km`` apart,
    with id_a < id_b."""
    cells = _cells(points.select("id", "lon", "lat"), radius_km)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _OFFSETS])
    probes = cells.select(
        F.col("id").alias("id_a"), F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "id_a", "lon_a", "lat_a",
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    targets = cells.select(F.col("id").alias("id_b"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"),
                           "cx", "cy", "cz")
    cand = probes.join(targets, ["cx", "cy", "cz"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return cand.select("id_a", "id_b", dist.alias("distance_km")).where(F.col("distance_km") <= radius_km)
