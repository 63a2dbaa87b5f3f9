"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from kegline.functions.text import (
    clean_country,
    clean_state,
    empty_to_null,
    fold_whitespace_lower,
    normalise_name,
    strip_non_alnum,
    trim_spaces,
    url_host,
)
from kegline.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    is_plain_decimal,
    plain_decimal_to_double,
    valid_coordinate_pair,
)
from kegline.functions.time import UTC_DAY_MICROS, HOUR_MICROS, utc_date

__all__ = [
    "clean_country",
    "clean_state",
    "empty_to_null",
    "fold_whitespace_lower",
    "normalise_name",
    "strip_non_alnum",
    "trim_spaces",
    "url_host",
    "EARTH_RADIUS_KM",
    "haversine_km",
    "is_plain_decimal",
    "plain_decimal_to_double",
    "valid_coordinate_pair",
    "UTC_DAY_MICROS",
    "HOUR_MICROS",
    "utc_date",
]
