"""Latest stored position per flight: NULL-time ranking, ties and the NULL flight."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from skytrace.plans import stored

T = dt.datetime(2024, 1, 1, 0, 0)
SCHEMA = (
    "id long, source string, flight_id string, icao24 string, origin_country string, event_time timestamp, "
    "latitude decimal(8,4), longitude decimal(8,4), altitude_ft int, speed_kmh int, heading_deg int, "
    "status string, origin string, destination string, ingested_at timestamp"
)


def _row(i, fid, minutes, alt):
    t = None if minutes is None else T + dt.timedelta(minutes=minutes)
    return (i, "simulator", fid, "x", "India", t, None, None, alt, 800, 0, "en_route", None, None, T)


# Made-up stored rows: a NULL time, a tie at the same time, a NULL flight id, '' as its own flight.
ROWS = [
    _row(1, "A", 0, 1), _row(2, "A", 5, 2), _row(3, "A", None, 3), _row(4, "A", 5, 4),
    _row(5, "B", 5, 5), _row(6, "B", 5, 6),
    _row(7, None, 1, 7), _row(8, None, 2, 8),
    _row(9, "", 3, 9), _row(10, " A", 9, 10),
]


def test_active_flights_horizon(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(os.path.join(folder, "stored_positions.parquet"))
    got = {r.flight_id for r in stored.active_flights(spark, folder).collect()}
    assert got == {"A", "B", "", " A"}  # newest report 00:09; 00:03 is within ten minutes, NULL ids excluded
    older = {r.flight_id for r in stored.active_flights(spark, folder, horizon_minutes=5).collect()}
    assert older == {"A", "B", " A"}
    assert stored.active_flights(spark, folder).filter(F.col("flight_id") == "A").first().altitude_ft == 2
