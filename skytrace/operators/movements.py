"""Take-offs, landings and the load of the airspace, from aircraft reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import great_circle_km
from skytrace.operators.encounters import counted_reports
from skytrace.operators.routes import airports_within
from skytrace.operators.tracks import consecutive_pairs
from skytrace.operators.windows import flatten_window, tumbling_window


def movements(
    records: DataFrame, airports: DataFrame, low_ft: float = 3000.0, near_km: float = 50.0, gap_minutes: float = 60.0
) -> DataFrame:
    """Every take-off and landing: icao24, airport_code, movement ('takeoff' or 'landing') and time.

    An aircraft is low at an airport while it is below `low_ft`, and the airport
    is the nearest one and at most `near_km` away. It takes off when one report
    is low there and the next is not, and lands the other way round, if the two
    are at most `gap_minutes` apart. Reports without an altitude don't count;
    the feeds write 0 for an unknown one.
    """
    reports = counted_reports(records).where("altitude_ft > 0")
    near = airports_within(reports.where(F.col("altitude_ft") < low_ft), airports, near_km, keep_coordinates=True)
    nearest = F.min(F.struct(great_circle_km("latitude", "longitude", "_a_lat", "_a_lon"), "airport_code"))
    low = near.groupBy("icao24", "event_time").agg(nearest.alias("best")).select(
        "icao24", "event_time", F.col("best.airport_code").alias("low_at")
    )
    placed = reports.select("icao24", "event_time").join(low, ["icao24", "event_time"], "left")
    pairs = consecutive_pairs(placed, "icao24", ["event_time"], ["event_time", "low_at"]).where(
        (F.unix_micros("event_time") - F.unix_micros("prev_event_time") <= gap_minutes * 60e6) & ~F.col("low_at").eqNullSafe(F.col("prev_low_at"))
    )

    def movement(name: str, airport: str, time: str) -> Column:
        return F.struct(F.col(airport).alias("airport_code"), F.lit(name).alias("movement"), F.col(time).alias("time"))

    both = F.array(movement("takeoff", "prev_low_at", "prev_event_time"), movement("landing", "low_at", "event_time"))
    return pairs.select("icao24", F.inline(both)).where("airport_code is not null")


def hourly_movements(single: DataFrame) -> DataFrame:
    """Take-offs and landings per hour and airport."""
    return flatten_window(single.groupBy(tumbling_window("time", "1 hour").alias("window"), "airport_code").agg(
        F.count_if(F.col("movement") == "takeoff").alias("takeoffs"), F.count_if(F.col("movement") == "landing").alias("landings")
    ))


def airspace_load(tracks: DataFrame) -> DataFrame:
    """Per hour and cell of one degree: aircraft that passed, the most at once, and the first minute with that many.

    `tracks` has one row per aircraft and whole minute, and is read twice.
    """
    cells = tracks.where("latitude is not null and longitude is not null").select(
        "icao24", "minute", tumbling_window("minute", "1 hour").alias("window"),
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon"),
    )
    key = ["window", "cell_lat", "cell_lon"]
    at_once = cells.groupBy(*key, "minute").agg(F.count(F.lit(1)).alias("n"))
    peak = at_once.groupBy(*key).agg(F.max("n").alias("peak_aircraft"), F.min_by("minute", F.struct(-F.col("n"), "minute")).alias("peak_minute"))
    return flatten_window(cells.groupBy(*key).agg(F.count_distinct("icao24").alias("aircraft")).join(peak, key))
