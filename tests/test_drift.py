"""Keys and types that the decoder loses, on made-up messages."""

from __future__ import annotations

from cases import log_frame
from skytrace.operators.drift import schema_drift

# Made-up messages with unknown, repeated and oddly spelt keys, and values of every type.
ODD = [
    b'{"flight_id": "A1", "altitude_ft": 9, "gust": 1, "gust": "strong", "nested": {"x": 1, "x": 2}}',
    b'{"flight_id": 7, "altitude_ft": "9", "gust": null, "Flight_id": "A1", "": true}',
    b'{"altitude_ft": 1.5, "speed_kmh": 99999999999999999999999, "latitude": 1e1, "a\\"b\\\\": [1, "x"], "timestamp": "soon"}',
    b'{"flight_id": "say \\"12\\": 3", "longitude": -7}',
    b"[1, 2]", b"not json", b"", b"{}",
]


def test_schema_drift(spark):
    log = log_frame(spark, ODD)
    got = {(r.key, r.json_type): (r.messages, r.declared, r.lost) for r in schema_drift(log.union(log)).collect()}
    assert got == {
        ("flight_id", "string"): (2, True, 0), ("flight_id", "integer"): (1, True, 0),  # a text field keeps a number as text
        ("altitude_ft", "integer"): (1, True, 0), ("altitude_ft", "string"): (1, True, 1), ("altitude_ft", "number"): (1, True, 1),
        ("speed_kmh", "integer"): (1, True, 1), ("latitude", "number"): (1, True, 0), ("longitude", "integer"): (1, True, 0),
        ("timestamp", "string"): (1, True, 1), ("gust", "string"): (1, False, 1), ("gust", "null"): (1, False, 0),
        ("nested", "object"): (1, False, 1), ("Flight_id", "string"): (1, False, 1), ("", "boolean"): (1, False, 1),
        ('a"b\\', "array"): (1, False, 1),
    }
    assert schema_drift(log.limit(0)).count() == 0
