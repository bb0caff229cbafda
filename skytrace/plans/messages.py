"""Batch jobs over the landed position log.

All of them start from the distinct decoded records (one per log_partition,
log_offset) of the whole log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.operators.decode import (
    decode_messages,
    decode_position_log,
    distinct_records,
    history_records,
    is_json_object,
)
from skytrace.operators.drift import schema_drift
from skytrace.operators.latest import in_box
from skytrace.schemas import DEFAULT_BOX, HISTORY_COLUMNS, MESSAGE_FIELDS
from skytrace.sources.log import from_offsets, read_position_log


def decoded_log(
    spark: SparkSession, tables_dir: str, keep_value: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """Distinct decoded records of the log table, parsing only `fields` (default all)."""
    return decode_position_log(read_position_log(spark, tables_dir), keep_value=keep_value, fields=fields)


def decode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: every distinct log record decoded, with its log identity and log_time."""
    return decoded_log(spark, tables_dir).select("log_partition", "log_offset", "log_time", *HISTORY_COLUMNS)


def flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table's 13 columns for every distinct record, NULL rows kept."""
    return history_records(read_position_log(spark, tables_dir))


def positions_in_box(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX) -> DataFrame:
    """Decoded positions inside a latitude/longitude box, edges included."""
    lamin, lomin, lamax, lomax = box
    d = decoded_log(spark, tables_dir, fields=["source", "flight_id", "event_time", "latitude", "longitude"])
    kept = in_box(d, lamin, lomin, lamax, lomax)
    return kept.select("log_partition", "log_offset", "source", "flight_id", "event_time", "latitude", "longitude")


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of the landed messages, with how much of each the decoder loses."""
    return schema_drift(read_position_log(spark, tables_dir))


def replay_from_offsets(spark: SparkSession, tables_dir: str, starts: dict | None = None) -> DataFrame:
    """History rebuilt from chosen starting offsets per log partition.

    `starts` maps log_partition to its first offset; a partition without an
    entry starts at its smallest offset. The offset predicate reaches the
    Parquet scan, so skipped offsets are not read.
    """
    log = from_offsets(read_position_log(spark, tables_dir), starts)
    decoded = decode_position_log(
        log, fields=["log_time", "source", "flight_id", "event_time", "latitude", "longitude", "status"]
    )
    return decoded.select(
        "log_partition", "log_offset", "log_time", "source", "flight_id", "event_time", "latitude", "longitude", "status"
    )


def flight_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight id: reports, first and last time, highest altitude, feeds seen."""
    d = decoded_log(spark, tables_dir, fields=["flight_id", "event_time", "altitude_ft", "source"])
    return d.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max("altitude_ft").alias("max_altitude_ft"),
        F.count_distinct("source").alias("distinct_sources"),
    )


def message_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per source: messages and how many lack a time, flight id, status or position."""
    d = decoded_log(
        spark, tables_dir, fields=["source", "event_time", "flight_id", "status", "latitude", "longitude"]
    )

    def lacking(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return d.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        lacking(F.col("event_time").isNull()).alias("no_event_time"),
        lacking(F.col("flight_id").isNull()).alias("no_flight_id"),
        lacking(F.col("status").isNull()).alias("no_status"),
        lacking(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_position"),
    )


def quarantine_reason(value_col: str = "value") -> F.Column:
    """'undecodable' for a value that is not a UTF-8 JSON object, 'no_event_time' for
    an object without a usable time, NULL for a good message (needs event_time)."""
    return F.when(~is_json_object(F.col(value_col)), F.lit("undecodable")).when(
        F.col("event_time").isNull(), F.lit("no_event_time")
    )


def split_quarantine(decoded_with_value: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): good records go on to the history, bad ones keep raw bytes and a reason."""
    tagged = decoded_with_value.withColumn("reason", quarantine_reason())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "log_time", "value", "reason"
    )
    return good, bad


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that cannot feed the aggregates, with raw bytes and a reason."""
    _, bad = split_quarantine(decoded_log(spark, tables_dir, keep_value=True, fields=["log_time", "event_time"]))
    return bad


def repeated_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights reported more than once at the same instant, and whether the reports agree.

    Payloads are compared by their SHA-256 digest, so only 32 bytes per record
    travel through the shuffle instead of the whole message.
    """
    log = read_position_log(spark, tables_dir).withColumn("digest", F.unhex(F.sha2("value", 256)))
    fields = ["flight_id", "event_time", "latitude", "longitude"]
    decoded = decode_messages(log, keep=["log_partition", "log_offset", "digest"], fields=fields)
    d = distinct_records(decoded.filter(F.col("flight_id").isNotNull() & F.col("event_time").isNotNull()))
    grouped = d.groupBy("flight_id", "event_time").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("digest").alias("distinct_values"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("distinct_positions"),
    )
    return grouped.filter(F.col("reports") >= 2)


def aircraft_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight ids each aircraft address reported under, with first and last sighting."""
    d = decoded_log(spark, tables_dir, fields=["icao24", "flight_id", "event_time"]).filter(
        F.col("icao24").isNotNull() & F.col("flight_id").isNotNull()
    )
    return d.groupBy("icao24", "flight_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed (source), runs of whole minutes with no message inside the feed's active span.

    A minute is active when a record of the feed has an event_time in it.
    Each output row is one gap: gap_start is the first silent minute,
    gap_end the next active minute, missing_minutes their count. The
    ordering window runs over one row per feed and active minute, never over
    raw messages.
    """
    d = decoded_log(spark, tables_dir, fields=["source", "event_time"]).filter(
        F.col("source").isNotNull() & F.col("event_time").isNotNull()
    )
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000))
    active = d.select("source", minute.alias("m")).distinct()
    w = Window.partitionBy("source").orderBy("m")
    steps = active.withColumn("prev", F.lag("m").over(w)).filter(F.col("m") - F.col("prev") > 1)
    return steps.select(
        "source",
        F.timestamp_micros((F.col("prev") + 1) * F.lit(60_000_000)).alias("gap_start"),
        F.timestamp_micros(F.col("m") * F.lit(60_000_000)).alias("gap_end"),
        (F.col("m") - F.col("prev") - 1).alias("missing_minutes"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the tables as views, used by the
# tests as an independent statement of each job.

_TEXT_FIELDS = ["source", "flight_id", "icao24", "origin_country", "status", "origin", "destination"]
_INT_FIELDS = ["altitude_ft", "speed_kmh", "heading_deg"]
_DOUBLE_FIELDS = ["latitude", "longitude"]


def _sql_field(name: str) -> str:
    path = f"'$.{name}'"
    if name in _TEXT_FIELDS or name == "timestamp":
        return (
            f"CASE json_type(j, {path}) WHEN 'VARCHAR' THEN j->>{path} WHEN 'NULL' THEN NULL "
            f"ELSE CAST(j->{path} AS VARCHAR) END"
        )
    if name in _INT_FIELDS:
        return f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>{path} AS INTEGER) END"
    return (
        f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(j->>{path} AS DOUBLE) END"
    )


def _decoded_log_sql() -> str:
    fields = ",\n    ".join(
        f"{_sql_field(n)} AS {n}" for n in ["source", "flight_id", "icao24", "origin_country", "timestamp"]
        + _DOUBLE_FIELDS + _INT_FIELDS + ["status", "origin", "destination"]
    )
    return f"""
decoded_raw AS (
  SELECT log_partition, log_offset, log_time, value,
    CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(CAST(s AS JSON)) = 'OBJECT'
         THEN CAST(s AS JSON) END AS j
  FROM (SELECT DISTINCT log_partition, log_offset, log_time, value, try(decode(value)) AS s FROM position_log)
), decoded_fields AS (
  SELECT log_partition, log_offset, log_time, value, j IS NOT NULL AS is_object,
    {fields}
  FROM decoded_raw
), decoded AS (
  SELECT log_partition, log_offset, log_time, value, is_object,
    source, flight_id, icao24, origin_country,
    CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
         THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN "timestamp"
                            ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_time,
    latitude, longitude, altitude_ft, speed_kmh, heading_deg, status, origin, destination
  FROM decoded_fields
)"""


# CTE `decoded`: one row per distinct log record with the decoded message fields.
DECODED_LOG_CTE = _decoded_log_sql()

_HISTORY_SQL_COLUMNS = (
    "source, flight_id, icao24, origin_country, event_time, latitude, longitude, "
    "altitude_ft, speed_kmh, heading_deg, status, origin, destination"
)

DECODE_LOG_SQL = f"WITH {DECODED_LOG_CTE} SELECT log_partition, log_offset, log_time, {_HISTORY_SQL_COLUMNS} FROM decoded"

FLIGHT_HISTORY_SQL = f"WITH {DECODED_LOG_CTE} SELECT {_HISTORY_SQL_COLUMNS} FROM decoded"

POSITIONS_IN_BOX_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT log_partition, log_offset, source, flight_id, event_time, latitude, longitude FROM decoded
WHERE latitude BETWEEN 6 AND 37 AND longitude BETWEEN 68 AND 98"""

REPLAY_FROM_OFFSETS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT log_partition, log_offset, log_time, source, flight_id, event_time, latitude, longitude, status FROM decoded"""

FLIGHT_ACTIVITY_SUMMARY_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT flight_id, count(*) AS messages, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       max(altitude_ft) AS max_altitude_ft, count(DISTINCT source) AS distinct_sources
FROM decoded GROUP BY flight_id"""

MESSAGE_QUALITY_COUNTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT source, count(*) AS messages,
       count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
       count(*) FILTER (WHERE flight_id IS NULL) AS no_flight_id,
       count(*) FILTER (WHERE status IS NULL) AS no_status,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_position
FROM decoded GROUP BY source"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT log_partition, log_offset, log_time, value,
       CASE WHEN NOT is_object THEN 'undecodable' ELSE 'no_event_time' END AS reason
FROM decoded WHERE NOT is_object OR event_time IS NULL"""

REPEATED_POSITION_REPORTS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT flight_id, event_time, count(*) AS reports, count(DISTINCT value) AS distinct_values,
       count(DISTINCT {{'a': latitude, 'b': longitude}}) AS distinct_positions
FROM decoded WHERE flight_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY flight_id, event_time HAVING count(*) >= 2"""

AIRCRAFT_CALLSIGNS_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT icao24, flight_id, count(*) AS messages, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM decoded WHERE icao24 IS NOT NULL AND flight_id IS NOT NULL GROUP BY icao24, flight_id"""

PARTITIONED_HISTORY_SQL = f"""WITH {DECODED_LOG_CTE}
SELECT {_HISTORY_SQL_COLUMNS}, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM decoded"""

FEED_GAPS_SQL = f"""WITH {DECODED_LOG_CTE}, active AS (
  SELECT DISTINCT source, epoch_us(event_time) // 60000000 AS m FROM decoded
  WHERE source IS NOT NULL AND event_time IS NOT NULL
), steps AS (
  SELECT source, m, lag(m) OVER (PARTITION BY source ORDER BY m) AS prev FROM active)
SELECT source, make_timestamptz((prev + 1) * 60000000) AS gap_start, make_timestamptz(m * 60000000) AS gap_end,
  m - prev - 1 AS missing_minutes
FROM steps WHERE m - prev > 1"""

_DECODED_AS = ", ".join(f"'{f}': {c} IS NULL" for f, c in zip(MESSAGE_FIELDS, HISTORY_COLUMNS))

MESSAGE_SCHEMA_DRIFT_SQL = f"""WITH {DECODED_LOG_CTE}, objects AS (
  SELECT log_partition, log_offset, decode(value) AS body, MAP {{{_DECODED_AS}}} AS missing
  FROM decoded WHERE is_object
), entries AS (
  SELECT o.missing, e.key, CASE
      WHEN e.type IN ('VARCHAR', 'BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN replace(lower(e.type), 'varchar', 'string')
      WHEN regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'integer' ELSE 'number' END AS json_type
  FROM objects o, json_each(o.body::JSON) e
  QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset, e.key ORDER BY e.id DESC) = 1
)
SELECT key, json_type, count(*) AS messages, bool_or(missing[key] IS NOT NULL) AS declared,
  count(*) FILTER (WHERE json_type != 'null' AND coalesce(missing[key], true)) AS lost
FROM entries GROUP BY key, json_type"""
