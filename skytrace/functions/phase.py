"""Flight phase and expected altitude from the fraction of the route flown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phase boundaries as fractions of the route, and the altitude profile in feet.
CLIMB_END = 0.15
DESCENT_START = 0.85
TOP_OF_CLIMB_FT = 36000.0
CRUISE_MIN_FT = 34000
CRUISE_MAX_FT = 40000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_phase(fraction) -> Column:
    """'climbing' below 0.15, 'descending' above 0.85, else 'en_route'; NULL stays NULL."""
    f = _col(fraction)
    return (
        F.when(f < F.lit(CLIMB_END), F.lit("climbing"))
        .when(f > F.lit(DESCENT_START), F.lit("descending"))
        .when(f.isNotNull(), F.lit("en_route"))
    )


def expected_altitude_band(fraction) -> Column:
    """struct<min_ft int, max_ft int> the altitude profile expects at `fraction`.

    Climb and descent are linear ramps truncated toward zero after the double
    arithmetic (so 0.9 gives 23999); cruise is the 34000-40000 ft band.
    """
    f = _col(fraction)
    climb = (f / F.lit(CLIMB_END) * F.lit(TOP_OF_CLIMB_FT)).try_cast("int")
    descent = ((F.lit(1.0) - f) / F.lit(CLIMB_END) * F.lit(TOP_OF_CLIMB_FT)).try_cast("int")
    low = F.when(f < F.lit(CLIMB_END), climb).when(f > F.lit(DESCENT_START), descent).when(
        f.isNotNull(), F.lit(CRUISE_MIN_FT)
    )
    high = F.when(f < F.lit(CLIMB_END), climb).when(f > F.lit(DESCENT_START), descent).when(
        f.isNotNull(), F.lit(CRUISE_MAX_FT)
    )
    return F.struct(low.alias("min_ft"), high.alias("max_ft"))
