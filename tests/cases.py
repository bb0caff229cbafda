"""Small hand-made inputs shared by the edge-case tests.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from skytrace.sources.log import LOG_SCHEMA

UTC = dt.timezone.utc


def message(**fields) -> bytes:
    return json.dumps(fields).encode("utf-8")


# Eight made-up messages on 2024-01-01; a missing key is simply left out.
MESSAGES = [
    message(flight_id="AI101", timestamp="2024-01-01T00:00:10+00:00", status="climbing", speed_kmh=800,
            altitude_ft=10000, origin="DEL"),
    message(flight_id="AI101", timestamp="2024-01-01T00:00:59.999999+00:00", status="climbing", speed_kmh=800,
            altitude_ft=12000, origin="DEL"),
    message(flight_id="AI202", timestamp="2024-01-01T00:01:00+00:00", status="en_route", speed_kmh=800,
            altitude_ft=36000, origin="BOM"),
    message(flight_id="AIC303", timestamp="2024-01-01T05:31:30+05:30", status="en_route", speed_kmh=801,
            altitude_ft=38000),
    message(flight_id="6E404", timestamp="2024-01-01T00:02:00+00:00", status="descending", altitude_ft=5000,
            origin="DEL"),
    message(flight_id="6E404", timestamp="bad", status="descending", speed_kmh=700, altitude_ft=4000, origin="DEL"),
    message(timestamp="2024-01-01T00:02:30+00:00", speed_kmh=700),
    b"not json",
]


def log_rows(values: list[bytes], partition: int = 0, first_offset: int = 0):
    base = dt.datetime(2024, 1, 1, 0, 10, tzinfo=UTC)
    return [
        (first_offset + i, partition, base + dt.timedelta(seconds=i), bytearray(v)) for i, v in enumerate(values)
    ]


def log_frame(spark, values: list[bytes], partition: int = 0, first_offset: int = 0):
    return spark.createDataFrame(log_rows(values, partition, first_offset), LOG_SCHEMA)


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    """A UTC time on 2024-01-01 as Spark returns it to Python (naive, session time zone UTC)."""
    return dt.datetime(2024, 1, 1, hh, mm, ss)


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Made-up state vectors covering rounding ties, fallbacks and missing positions.
VECTORS = [
    '["800abc","AIC101  ","India",0,0,77.10004,28.55606,10000,false,250,90.4]',
    '["800def",null,"India",0,0,72.8,19.0,null,false,null,null]',
    '["800aaa","","India",0,0,68,6,-10,false,1.25,359.5]',
    '["800bbb","   ","India",0,0,98,37,0,false,0,2.5]',
    "[null,null,null,0,0,0,0,0,false,0,0]",
    '["800ccc","X1","India",0,0,null,20,0,false,0,0]',
    '["800ddd"]',
]
