"""Jobs over the stored history table (as the database keeps it).

The table has a surrogate id increasing with load time and the load time
itself; replayed batches appear as copies under new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.latest import in_box, latest_stored_positions, ordered_positions, pick_one_per_key
from skytrace.operators.windows import flatten_window, live_counts, tumbling_window
from skytrace.schemas import DEFAULT_BOX, HISTORY_COLUMNS, LATEST_COLUMNS
from skytrace.sources.tables import read_table

STORED_COLUMNS = ["id", *HISTORY_COLUMNS, "ingested_at"]


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_positions")


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored row per flight; a NULL event_time ranks above every time."""
    return latest_stored_positions(stored_history(spark, tables_dir), nulls_first=True)


def ordered_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """latest_positions delivered in ascending flight id order, NULL last."""
    return ordered_positions(latest_positions(spark, tables_dir))


def latest_positions_known_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored row per flight, unknown times ranked below known ones."""
    return latest_stored_positions(stored_history(spark, tables_dir), nulls_first=False)


def latest_positions_in_box(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX) -> DataFrame:
    """The live map of one area: latest rows (NULL times first) that lie in the box."""
    lamin, lomin, lamax, lomax = box
    return in_box(latest_positions(spark, tables_dir), lamin, lomin, lamax, lomax)


def active_flights(
    spark: SparkSession, tables_dir: str, as_of=None, horizon_minutes: int = 10
) -> DataFrame:
    """Flights whose latest report is no older than `horizon_minutes` before `as_of`.

    `as_of` defaults to the newest event_time among rows with a flight id; it
    is evaluated as a scalar subquery, so nothing but one value is computed
    before the per-flight pick.
    """
    rows = stored_history(spark, tables_dir).filter(
        F.col("flight_id").isNotNull() & F.col("event_time").isNotNull()
    )
    cols = ["flight_id", "source", "latitude", "longitude", "altitude_ft", "status", "event_time"]
    latest = pick_one_per_key(rows, ["flight_id"], [F.col("event_time"), -F.col("id")], cols)
    if as_of is None:
        limit = rows.select(F.max("event_time")).scalar()
    else:
        limit = F.lit(as_of).cast("timestamp")
    return latest.filter(F.col("event_time") >= limit - F.expr(f"INTERVAL {int(horizon_minutes)} MINUTES")).select(
        *cols
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Drop rows that replayed batches stored again: one row per group of equal
    data columns (NULLs equal), the one with the smallest id, unchanged."""
    # min and min_by keep fixed-width buffers, so this runs as a hash aggregate.
    grouped = history.groupBy(*HISTORY_COLUMNS).agg(
        F.min("id").alias("id"), F.min_by("ingested_at", "id").alias("ingested_at")
    )
    return grouped.select("id", *HISTORY_COLUMNS, "ingested_at")


def deduplicate_stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without replayed copies, first stored copy kept."""
    return deduplicate_history(stored_history(spark, tables_dir))


def rebuild_live_counts_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute status counts rebuilt from the stored history, replayed copies counted once."""
    return live_counts(deduplicate_stored_history(spark, tables_dir))


def ingest_lag_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of event time: rows stored, mean and greatest load lag, rows later than 60 s.

    Lags are summed as whole microseconds in decimals until the final division:
    the mean is exact up to the last floating-point step, and no number of very
    old event times overflows the sum.
    """
    h = stored_history(spark, tables_dir).filter(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    grouped = (
        h.withColumn("_lag", lag_us)
        .groupBy(tumbling_window("event_time", "1 hour").alias("window"))
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.sum(F.col("_lag").cast("decimal(20,0)")).alias("_lag_sum"),
            F.count("_lag").alias("_lag_n"),
            F.max("_lag").alias("_lag_max"),
            F.sum(F.when(F.col("_lag") > 60_000_000, 1).otherwise(0)).cast("long").alias("late_rows"),
        )
    )
    return flatten_window(grouped).select(
        "window_start",
        "window_end",
        "stored_rows",
        (F.col("_lag_sum").cast("double") / F.col("_lag_n") / F.lit(1e6)).alias("mean_lag_s"),
        (F.col("_lag_max") / F.lit(1e6)).alias("max_lag_s"),
        "late_rows",
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_LATEST_SQL_COLUMNS = ", ".join(LATEST_COLUMNS)


def _latest_sql(order: str, where: str = "TRUE") -> str:
    return f"""SELECT {_LATEST_SQL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY {order}) AS rn FROM stored_positions WHERE {where}
) WHERE rn = 1"""


LATEST_POSITIONS_SQL = _latest_sql("event_time DESC NULLS FIRST, id")
LATEST_POSITIONS_KNOWN_TIME_SQL = _latest_sql("event_time DESC NULLS LAST, id")
LATEST_POSITIONS_IN_BOX_SQL = f"""SELECT * FROM ({LATEST_POSITIONS_SQL})
WHERE latitude BETWEEN 6 AND 37 AND longitude BETWEEN 68 AND 98"""
ACTIVE_FLIGHTS_SQL = """WITH r AS (SELECT * FROM stored_positions WHERE flight_id IS NOT NULL AND event_time IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, id) AS rn FROM r)
SELECT flight_id, source, latitude, longitude, altitude_ft, status, event_time FROM l
WHERE rn = 1 AND event_time >= (SELECT max(event_time) FROM r) - INTERVAL 10 MINUTE"""
DEDUPLICATE_STORED_HISTORY_SQL = """SELECT id, source, flight_id, icao24, origin_country, event_time, latitude,
  longitude, altitude_ft, speed_kmh, heading_deg, status, origin, destination, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, flight_id, icao24, origin_country, event_time, latitude,
    longitude, altitude_ft, speed_kmh, heading_deg, status, origin, destination ORDER BY id) AS rn
  FROM stored_positions) WHERE rn = 1"""
REBUILD_LIVE_COUNTS_FROM_HISTORY_SQL = f"""WITH d AS ({DEDUPLICATE_STORED_HISTORY_SQL})
SELECT time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 MINUTE AS window_end,
       status, count(*) AS flight_count
FROM d WHERE event_time IS NOT NULL GROUP BY ALL"""
INGEST_LAG_PER_HOUR_SQL = """WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         epoch_us(ingested_at) - epoch_us(event_time) AS lag
  FROM stored_positions WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS stored_rows,
       sum(lag) / count(lag) / 1e6 AS mean_lag_s, max(lag) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag > 60000000) AS late_rows
FROM h GROUP BY ALL"""
