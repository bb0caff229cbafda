"""Take-offs and landings of made-up aircraft."""

from __future__ import annotations

from cases import log_frame, message
from skytrace.operators.decode import decode_position_log
from skytrace.operators.movements import hourly_movements, movements


def _report(icao24, minute, latitude, altitude):
    return message(icao24=icao24, timestamp=f"2024-01-01T{minute // 60:02}:{minute % 60:02}:00Z", latitude=latitude, longitude=0.0, altitude_ft=altitude)


def test_movements(spark):
    airports = spark.createDataFrame([("AAA", 0.0, 0.0), ("BBB", 2.0, 0.0)], "airport_code string, latitude double, longitude double")
    log = log_frame(spark, [
        _report("x", 0, 0.0, 900), _report("x", 5, 0.3, 0), _report("x", 10, 0.4, 9000), _report("x", 50, 2.1, 2900),  # A to B; 0 ft: unknown
        _report("y", 0, 0.0, 900), _report("y", 61, 0.5, 9000),  # silent for too long
        _report("z", 0, 0.9, 900), _report("z", 1, 0.4, 900), _report("z", 30, 1.7, 900),  # low all the way: leaves A and lands at B
    ])
    single = movements(decode_position_log(log), airports)
    got = {(r.icao24, r.airport_code, r.movement, r.time.hour * 60 + r.time.minute) for r in single.collect()}
    assert got == {("x", "AAA", "takeoff", 0), ("x", "BBB", "landing", 50), ("z", "AAA", "landing", 1), ("z", "AAA", "takeoff", 1),
                   ("z", "BBB", "landing", 30)}
    assert {(r.airport_code, r.takeoffs, r.landings) for r in hourly_movements(single).collect()} == {("AAA", 2, 1), ("BBB", 0, 2)}
