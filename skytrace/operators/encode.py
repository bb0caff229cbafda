"""Serialise position records as JSON messages, the inverse of decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.time import iso_timestamp

# Keys of a live-feed message, in publishing order.
LIVE_MESSAGE_KEYS = [
    "source",
    "flight_id",
    "icao24",
    "origin_country",
    "timestamp",
    "latitude",
    "longitude",
    "altitude_ft",
    "speed_kmh",
    "heading_deg",
    "status",
]


def encode_messages(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One UTF-8 JSON message per record in `value`, event_time written as ISO-8601 UTC text.

    NULL fields are left out of the object, which decodes back to NULL.
    """
    keys = keys or LIVE_MESSAGE_KEYS
    fields = [
        (iso_timestamp("event_time") if k == "timestamp" else F.col(k)).alias(k) for k in keys
    ]
    return records.select(F.to_json(F.struct(*fields)).cast("binary").alias("value"))
