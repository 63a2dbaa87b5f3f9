"""Coordinate parsing, validation and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) in kilometres, used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True for plain decimal text; false for NULL, '', 'n/a', '1e5', ' 1'."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal_to_double(c: Column | str) -> Column:
    """Lenient cast: plain decimal text gives its value, anything else NULL."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def valid_coordinate_pair(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """Both texts are plain decimals, longitude in [-180, 180], latitude in [-90, 90]."""
    lon_d, lat_d = plain_decimal_to_double(lon), plain_decimal_to_double(lat)
    return F.coalesce(
        lon_d.between(-180.0, 180.0) & lat_d.between(-90.0, 90.0), F.lit(False)
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
