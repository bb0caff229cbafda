"""Record layouts shared by every job.

A position message is one JSON object per aircraft observation. Both feeds
(the fleet simulator and the live state-vector feed) publish the same field
names; live messages carry no airports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a position message, in message order, with their Spark types.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("flight_id", T.StringType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude_ft", T.IntegerType()),
        T.StructField("speed_kmh", T.IntegerType()),
        T.StructField("heading_deg", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
    ]
)

MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# History columns: the message fields with the parsed event_time in place of
# the timestamp text.
HISTORY_COLUMNS = [
    "source",
    "flight_id",
    "icao24",
    "origin_country",
    "event_time",
    "latitude",
    "longitude",
    "altitude_ft",
    "speed_kmh",
    "heading_deg",
    "status",
    "origin",
    "destination",
]

# Identity of a landed log record.
LOG_KEY = ["log_partition", "log_offset"]

# Columns of the live-map view of each flight's latest position.
LATEST_COLUMNS = [
    "flight_id",
    "source",
    "latitude",
    "longitude",
    "altitude_ft",
    "speed_kmh",
    "status",
    "origin",
    "destination",
    "event_time",
]

# Maximum stored text lengths of the history table, in characters.
HISTORY_TEXT_LIMITS = [
    ("flight_id", 20),
    ("icao24", 10),
    ("origin_country", 50),
    ("status", 20),
    ("origin", 5),
    ("destination", 5),
]

# Stored coordinates are NUMERIC(8,4): four decimals, absolute value below 10000.
COORDINATE_PRECISION = 8
COORDINATE_SCALE = 4

# Maximum stored key lengths of the three aggregate tables.
AGGREGATE_KEY_LIMITS = {"live_counts": ("status", 20), "airline_perf": ("airline", 5), "airport_traffic": ("origin", 5)}

# The default map area (degrees): latitude 6 to 37 north, longitude 68 to 98 east.
DEFAULT_BOX = (6.0, 68.0, 37.0, 98.0)

# Mean Earth radius in kilometres used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088


def history_schema() -> T.StructType:
    """Spark types of the 13 history columns."""
    types = {f.name: f.dataType for f in MESSAGE_SCHEMA.fields}
    types["event_time"] = T.TimestampType()
    return T.StructType([T.StructField(c, types[c]) for c in HISTORY_COLUMNS])


def latest_schema() -> T.StructType:
    h = {f.name: f.dataType for f in history_schema().fields}
    return T.StructType([T.StructField(c, h[c]) for c in LATEST_COLUMNS])


LIVE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("flight_count", T.LongType()),
    ]
)
AIRLINE_PERF_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("airline", T.StringType()),
        T.StructField("updates", T.LongType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("max_altitude_ft", T.IntegerType()),
    ]
)
AIRPORT_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("departures", T.LongType()),
    ]
)
