"""Traffic over long spans from stored minutes, so that the log is read only once.

Each load adds partial results per minute: counts, sums, maxima and a sketch of
the flight ids. All of them can be merged, so hours and days are made from the
stored minutes, and a late record simply adds to its minute. Which log records
are in is stored with them, as one bit each, so a record that lands again in a
later load counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.text import airline_code
from skytrace.functions.units import round_half_up_decimal
from skytrace.sinks.commits import commit_run, committed_runs, new_run

#: Decoded fields that the minutes are made of.
MINUTE_FIELDS = ["event_time", "flight_id", "status", "origin", "speed_kmh", "altitude_ft"]
SPAN_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000}


def _start(time: str, micros: int) -> Column:
    """The start of the epoch-aligned span of `micros` that holds `time`."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / micros) * micros)


def minute_parts(records: DataFrame) -> DataFrame:
    """Mergeable results per minute and value of each dimension: status, airline and origin.

    Records without an event time are left out, and those without an origin
    count in the other two dimensions only.
    """
    def entry(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    entries = F.array(entry("status", F.col("status")), entry("airline", airline_code("flight_id")), entry("origin", F.col("origin")))
    timed = records.where("event_time is not null").select(
        _start("event_time", 60_000_000).alias("minute"), "flight_id", "speed_kmh", "altitude_ft", F.inline(entries)
    )
    return timed.where("dimension != 'origin' or value is not null").groupBy("minute", "dimension", "value").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("speed_kmh").cast("long")).alias("speed_sum"),
        F.count("speed_kmh").alias("speed_count"), F.max("altitude_ft").alias("max_altitude_ft"),
        F.hll_sketch_agg("flight_id").alias("flights"),
    )


def _bit_of(records: DataFrame) -> DataFrame:
    """`records` with the bitmap of their log partition that their offset has a bit in."""
    place = F.col("log_offset") + 1
    return records.withColumn("part", F.bitmap_bucket_number(place)).withColumn("bit", F.bitmap_bit_position(place))


def _new_records(records: DataFrame, counted: DataFrame) -> DataFrame:
    """The records whose bit is not set in `counted`."""
    byte = F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))
    known = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("bit") % 8) == 1
    merged = counted.groupBy("log_partition", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    joined = _bit_of(records).join(merged, ["log_partition", "part"], "left")
    return joined.where(~F.coalesce(known, F.lit(False))).select(*records.columns)


def _stored(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """A table of all loads that were committed, or None before the first."""
    loads = committed_runs(spark, path, "load")
    runs = [] if loads is None else [row["run"] for row in loads.select("run").collect()]  # one per load
    return spark.read.parquet(*(f"{path}/load={run}/{table}" for run in runs)) if runs else None


def add_to_minutes(records: DataFrame, path: str) -> None:
    """Add decoded, distinct log records to the minutes stored under `path`.

    Records that an earlier load added are passed over. A load counts once its
    record is in the commit log, the last step, so a load that fails part way
    can simply run again. Loads of one folder must not run at the same time.
    """
    spark = records.sparkSession
    counted = _stored(spark, path, "records")
    fresh = records if counted is None else _new_records(records, counted)
    run = new_run()
    minute_parts(fresh).write.parquet(f"{path}/load={run}/minutes")
    bits = _bit_of(records).groupBy("log_partition", "part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits.write.parquet(f"{path}/load={run}/records")
    commit_run(spark, path, "load", 0, run, query_id=run)


def stored_minutes(spark: SparkSession, path: str) -> DataFrame:
    """The mergeable minute results of all loads; a minute has a row for each load that added to it."""
    minutes = _stored(spark, path, "minutes")
    if minutes is None:
        raise FileNotFoundError(f"no stored minutes under {path}")
    return minutes


def rollups(minutes: DataFrame) -> DataFrame:
    """Hourly and daily traffic by status, airline and origin from stored minutes.

    The mean speed is exact, rounded half up to one decimal. approx_flights
    estimates the distinct flight ids to about 2 %.
    """
    spans = [F.struct(F.lit(span).alias("span"), _start("minute", n).alias("window_start"), F.lit(n).alias("micros")) for span, n in SPAN_MICROS.items()]
    placed = minutes.select("*", F.inline(F.array(*spans)))
    merged = placed.groupBy("span", "window_start", "micros", "dimension", "value").agg(
        F.sum("messages").alias("messages"), F.sum("speed_sum").alias("speed_sum"), F.sum("speed_count").alias("speed_count"),
        F.max("max_altitude_ft").alias("max_altitude_ft"), F.hll_sketch_estimate(F.hll_union_agg("flights")).alias("approx_flights"),
    )
    return merged.select(
        "span", "window_start", F.timestamp_micros(F.unix_micros("window_start") + F.col("micros")).alias("window_end"),
        "dimension", "value", "messages", round_half_up_decimal("speed_sum", "speed_count", 1).alias("avg_speed_kmh"),
        "max_altitude_ft", "approx_flights",
    )
