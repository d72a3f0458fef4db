"""Great-circle geometry as Spark column expressions.

Everything here is built from Spark's own math functions, so it runs inside
whole-stage code generation with no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0
# Half the circumference of that sphere: no two points are farther apart.
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    ``h = sin²(Δφ/2) + cos φ₁ · cos φ₂ · sin²(Δλ/2)`` and
    ``d = 2 · R · atan2(√h, √max(1 − h, 0))``, with differences taken in
    degrees and then converted to radians.  The clamp keeps antipodal pairs
    finite, where rounding can push ``h`` slightly above 1.
    """
    lat1, lng1, lat2, lng2 = _c(lat1), _c(lng1), _c(lat2), _c(lng2)
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlng = F.radians(lng2 - lng1) / 2
    h = F.pow(F.sin(half_dlat), 2) + (
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlng), 2)
    )
    return F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0)))) * (2 * EARTH_RADIUS_KM)


def unit_vector(lat, lng) -> list[Column]:
    """The point as (x, y, z) on the unit sphere."""
    phi, lam = F.radians(_c(lat)), F.radians(_c(lng))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def chord_for_km(distance_km: float) -> float:
    """Straight-line distance through the unit sphere between two points
    ``distance_km`` apart on the surface (2 at or beyond the antipode)."""
    angle = min(distance_km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)
