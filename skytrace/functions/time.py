"""Time parsing and formatting that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or a space, hh:mm:ss, an optional fraction
# and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Parse ISO-8601 text to a timestamp; anything else, or an impossible date, is NULL.

    Text without an offset is read as UTC whatever the session time zone is.
    """
    t = _col(text)
    with_offset = F.when(t.rlike(_HAS_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), with_offset.try_cast("timestamp"))


def event_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_timestamp(ts) -> Column:
    """ISO-8601 UTC text with six fractional digits, e.g. 2026-11-02T00:00:03.141472+00:00."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    in_day = micros - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000))
    frac = in_day - secs * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        micros.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit("T"),
            two(F.floor(secs / 3600)),
            F.lit(":"),
            two(F.floor(secs / 60) % 60),
            F.lit(":"),
            two(secs % 60),
            F.lit("."),
            F.lpad(frac.cast("string"), 6, "0"),
            F.lit("+00:00"),
        ),
    )


def window_start(ts, duration_seconds: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ts."""
    size = int(duration_seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(size)) * F.lit(size))
