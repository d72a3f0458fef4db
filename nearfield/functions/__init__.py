"""Column expressions shared by every job."""

from nearfield.functions.coords import (
    DECIMAL_PATTERN,
    LAT_LIMIT,
    LNG_LIMIT,
    is_blank,
    is_decimal,
    parse_degrees,
    parse_finite,
    parse_lat,
    parse_lng,
    parse_number,
    trimmed,
)
from nearfield.functions.geo import (
    EARTH_RADIUS_KM,
    HALF_CIRCUMFERENCE_KM,
    chord_for_km,
    haversine_km,
    unit_vector,
)
from nearfield.functions.payload import field, split_fields, unquote, utf8_text

__all__ = [
    "DECIMAL_PATTERN", "LAT_LIMIT", "LNG_LIMIT", "EARTH_RADIUS_KM",
    "HALF_CIRCUMFERENCE_KM", "chord_for_km", "field", "haversine_km",
    "is_blank", "is_decimal", "parse_degrees", "parse_finite", "parse_lat",
    "parse_lng", "parse_number", "split_fields", "trimmed", "unit_vector",
    "unquote", "utf8_text",
]
