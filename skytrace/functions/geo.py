"""Great-circle geometry as Spark SQL expressions.

Distances use the haversine central angle; route points use spherical linear
interpolation of the endpoints' unit vectors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.schemas import EARTH_RADIUS_KM

# Below this central angle (radians) a route is a point; within it of pi the
# endpoints are antipodal and the great circle is undefined.
POINT_EPSILON = 1e-6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def central_angle(lat1, lon1, lat2, lon2) -> Column:
    """Haversine central angle in radians between two points given in degrees.

    h is clamped at 1 so rounding never takes asin out of its domain; a NULL
    input gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0) * F.asin(F.sqrt(h))


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres."""
    return F.lit(float(radius_km)) * central_angle(lat1, lon1, lat2, lon2)


def route_point(lat1, lon1, lat2, lon2, fraction, angle=None) -> Column:
    """struct<latitude, longitude> at `fraction` of the great circle from point 1 to 2.

    NULL when any input is NULL or the endpoints are antipodal; point 1 itself
    when the endpoints coincide. Fractions outside [0, 1] extrapolate. Pass
    the endpoints' central angle as `angle` when it is already a column, so
    it is not computed again.
    """
    la1, lo1, la2, lo2, f = (_col(c) for c in (lat1, lon1, lat2, lon2, fraction))
    d = central_angle(la1, lo1, la2, lo2) if angle is None else _col(angle)
    p1, l1, p2, l2 = F.radians(la1), F.radians(lo1), F.radians(la2), F.radians(lo2)
    sin_d = F.sin(d)
    a = F.sin((F.lit(1.0) - f) * d) / sin_d
    b = F.sin(f * d) / sin_d
    x = a * F.cos(p1) * F.cos(l1) + b * F.cos(p2) * F.cos(l2)
    y = a * F.cos(p1) * F.sin(l1) + b * F.cos(p2) * F.sin(l2)
    z = a * F.sin(p1) + b * F.sin(p2)
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    usable = d.isNotNull() & f.isNotNull() & (F.lit(math.pi) - d >= F.lit(POINT_EPSILON))
    point = d < F.lit(POINT_EPSILON)
    return F.when(
        usable,
        F.when(point, F.struct(la1.alias("latitude"), lo1.alias("longitude"))).otherwise(
            F.struct(lat.alias("latitude"), lon.alias("longitude"))
        ),
    )


def initial_bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing in radians from point 1 towards point 2."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    return F.atan2(F.sin(dlam) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlam))


def cross_track_km(lat1, lon1, lat2, lon2, lat3, lon3, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Distance in km of point 3 from the great circle through points 1 and 2 (always >= 0).

    NULL when points 1 and 2 coincide, since they define no great circle.
    """
    angle13 = central_angle(lat1, lon1, lat3, lon3)
    turn = initial_bearing(lat1, lon1, lat3, lon3) - initial_bearing(lat1, lon1, lat2, lon2)
    inner = F.sin(angle13) * F.sin(turn)
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), inner))
    return F.when(
        central_angle(lat1, lon1, lat2, lon2) >= F.lit(POINT_EPSILON),
        F.lit(float(radius_km)) * F.abs(F.asin(clamped)),
    )
