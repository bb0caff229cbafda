"""Event-time tumbling-window aggregates of position messages.

Windows are epoch-aligned and half-open, [start, start + duration), in UTC.
Records without an event time fall in no window. Counts are of messages, not
of distinct flights. Every aggregate is a plain groupBy, so Spark combines
partial aggregates map-side before the shuffle, which also absorbs hot keys
such as one flight id carrying a large share of the rows. The same functions
run on batch tables and on streams (complete or update output mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.text import airline_code
from skytrace.functions.units import round_half_up_decimal


def tumbling_window(time_col: str | Column, duration: str) -> Column:
    """Epoch-aligned tumbling window struct<start, end> of `duration` (e.g. '1 minute')."""
    return F.window(time_col, duration)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct with leading window_start and window_end columns."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *rest,
    )


def windowed_counts(
    records: DataFrame, key: str, count_name: str, duration: str = "1 minute", time_col: str = "event_time"
) -> DataFrame:
    """Messages per tumbling window and key; a NULL key is a group of its own."""
    grouped = (
        records.filter(F.col(time_col).isNotNull())
        .groupBy(tumbling_window(time_col, duration).alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return flatten_window(grouped)


def live_counts(records: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Messages per window and status as flight_count."""
    return windowed_counts(records, "status", "flight_count", duration)


def known_origin(records: DataFrame) -> DataFrame:
    """Records that name an origin; '' passes, live records (no origin) drop out."""
    return records.filter(F.col("origin").isNotNull())


def airport_traffic(records: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Messages per window and origin airport as departures."""
    return windowed_counts(known_origin(records), "origin", "departures", duration)


def airport_arrivals(records: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Messages per window and destination airport as arrivals."""
    dest = records.filter(F.col("destination").isNotNull())
    return windowed_counts(dest, "destination", "arrivals", duration)


def airline_perf(records: DataFrame, duration: str = "2 minutes") -> DataFrame:
    """Per window and airline prefix: updates, mean speed and highest altitude.

    avg_speed_kmh is the exact mean of non-NULL speeds rounded half up to one
    decimal, computed from the integer sum and count; NULL measures count in
    updates but not in the mean or maximum.
    """
    grouped = (
        records.filter(F.col("event_time").isNotNull())
        .withColumn("airline", airline_code("flight_id"))
        .groupBy(tumbling_window("event_time", duration).alias("window"), F.col("airline"))
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.sum(F.col("speed_kmh").cast("long")).alias("_speed_sum"),
            F.count("speed_kmh").alias("_speed_n"),
            F.max("altitude_ft").alias("max_altitude_ft"),
        )
    )
    return flatten_window(grouped).select(
        "window_start",
        "window_end",
        "airline",
        "updates",
        round_half_up_decimal("_speed_sum", "_speed_n", 1).alias("avg_speed_kmh"),
        "max_altitude_ft",
    )
