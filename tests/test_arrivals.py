"""Arrival times learned from completed flights."""

from __future__ import annotations

import datetime as dt

import pytest

from cases import log_frame, message
from skytrace.operators.arrivals import expected_arrivals, leg_ends, routed_legs, train_arrival_model
from skytrace.operators.decode import decode_position_log
from skytrace.plans.arrivals import predict_arrivals
from skytrace.plans.messages import DECODED_LOG_CTE

LEGS_UNDER_WAY_SQL = f"""WITH {DECODED_LOG_CTE}, routed AS (
  SELECT r.*, a.latitude AS lat2, a.longitude AS lon2 FROM decoded r
  JOIN airports a ON a.airport_code = destination JOIN airports o ON o.airport_code = origin
  WHERE origin != destination AND flight_id IS NOT NULL AND event_time IS NOT NULL
    AND r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
), steps AS (
  SELECT *, CASE WHEN origin = lag(origin) OVER w AND destination = lag(destination) OVER w
    AND event_time - lag(event_time) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
  FROM routed WINDOW w AS (PARTITION BY flight_id ORDER BY event_time, log_partition, log_offset)
), legs AS (
  SELECT *, sum(starts) OVER (PARTITION BY flight_id ORDER BY event_time, log_partition, log_offset) AS leg FROM steps
), ends AS (
  SELECT * FROM legs
  QUALIFY row_number() OVER (PARTITION BY flight_id, leg ORDER BY event_time DESC, log_partition DESC, log_offset DESC) = 1
)
SELECT log_partition, log_offset FROM ends
WHERE 6371.0088 * 2 * asin(sqrt(least(1, pow(sin(radians(lat2 - latitude) / 2), 2)
  + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin(radians(lon2 - longitude) / 2), 2)))) > 50"""


def _reports(flight: str, kmh: float, start: dt.datetime, minutes: int, **fields) -> list[bytes]:
    """Made-up reports every 5 minutes along the equator, from 0 degrees east."""
    return [
        message(flight_id=flight, timestamp=(start + dt.timedelta(minutes=m)).isoformat(), latitude=0.0, speed_kmh=700,
                longitude=m * kmh / 60 / 111.195, origin="AAA", destination="BBB", **fields)
        for m in range(0, minutes + 1, 5)
    ]


def test_arrivals_of_made_up_flights(spark):
    airports = spark.createDataFrame([("AAA", 0.0, 0.0), ("BBB", 0.0, 10.0)], "airport_code string, latitude double, longitude double")
    day = dt.datetime(2024, 1, 1)
    # The route is 1112 km long; each of these flights ends within 2.5 minutes of its destination.
    values = [v for k in range(20) for v in _reports(f"F{k}", 555.0 + 11 * k, day, 5 * round(1112 * 12 / (555 + 11 * k)))]
    values += _reports("LATE", 600.0, day, 60) + _reports("LATE", 600.0, day + dt.timedelta(hours=5), 30)
    values += [message(flight_id="NEW", timestamp="2024-01-01T00:00:00Z", latitude=0.0, longitude=5.0, origin="AAA", destination="BBB"),
               message(flight_id="LOOP", timestamp="2024-01-01T00:00:00Z", latitude=0.0, longitude=5.0, origin="AAA", destination="AAA"),
               message(flight_id="LOST", timestamp="2024-01-01T00:00:00Z", latitude=0.0, longitude=5.0, origin="AAA", destination="ZZZ")]
    legs = routed_legs(decode_position_log(log_frame(spark, values)), airports).persist()
    ends = leg_ends(legs)
    model, error = train_arrival_model(legs, ends)
    assert error is None or error < 4
    got = {(r.flight_id, r.last_report): r.expected_arrival for r in expected_arrivals(model, ends).collect()}
    assert {k[0] for k in got} == {"LATE", "NEW"} and len(got) == 3
    [first, second] = sorted(k for k in got if k[0] == "LATE")
    assert abs(got[first] - day - dt.timedelta(minutes=111)) < dt.timedelta(minutes=5)
    assert got[second] - day > dt.timedelta(hours=6, minutes=30)
    assert all(arrival >= last for (_, last), arrival in got.items())
    with pytest.raises(ValueError, match="no completed flight"):
        train_arrival_model(legs, ends.where("not arrived"))


def test_predicted_arrivals_of_the_log(spark, sf01, duck01, scratch_dir):
    path = f"{scratch_dir}/model"
    rows = predict_arrivals(spark, sf01, path).collect()
    want = duck01.sql(LEGS_UNDER_WAY_SQL).fetchall()
    assert sorted((r.log_partition, r.log_offset) for r in rows) == sorted(want)
    assert all(r.expected_arrival >= r.last_report for r in rows)
    assert spark.read.parquet(f"{path}_metrics").first()[0] <= 4.0
