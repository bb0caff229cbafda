"""Column-level helpers: pure Spark SQL expressions, no Python per row."""

from skytrace.functions.geo import central_angle, great_circle_km, route_point
from skytrace.functions.phase import expected_altitude_band, flight_phase
from skytrace.functions.time import event_date, iso_timestamp, parse_event_time, window_start

__all__ = [
    "central_angle",
    "event_date",
    "expected_altitude_band",
    "great_circle_km",
    "iso_timestamp",
    "parse_event_time",
    "route_point",
    "window_start",
]
