"""When flights under way will reach their destination, learned from those that did.

How long the rest of a route takes follows from the distance left and the pace.
The pace flown so far on the leg is the best guide, but a leg's first reports
have none yet, so they lean on the reported speed. A linear regression on both,
weighted by how long the leg has been observed, learns how far to trust each.
Every feature uses a report and earlier ones only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import great_circle_km
from skytrace.operators.routes import route_endpoints
from skytrace.operators.tracks import consecutive_pairs, running_sum

ORDER = ["event_time", "log_partition", "log_offset"]
FEATURES = ["at_flown_pace", "at_reported_speed", "new_km", "unknown_speed_km"]
#: Reports that the model is fitted on at most; a larger log is sampled by record.
MAX_TRAINING_ROWS = 200_000


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)


def routed_legs(records: DataFrame, airports: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """Located reports between two known, different airports, with the leg of their flight id and the km left.

    A leg starts at a flight's first report, where origin or destination
    changes, and after more than `gap_minutes` without a report.
    """
    located = records.where(
        F.col("flight_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("origin") != F.col("destination"))
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    ends = route_endpoints(located, airports).where("origin_lat is not null and dest_lat is not null")
    reports = ends.select(
        *ORDER, "flight_id", "origin", "destination", "speed_kmh",
        great_circle_km("latitude", "longitude", "dest_lat", "dest_lon").alias("km_left"),
    )
    pairs = consecutive_pairs(reports, "flight_id", ORDER, ["event_time", "origin", "destination"])
    goes_on = (
        (F.col("origin") == F.col("prev_origin")) & (F.col("destination") == F.col("prev_destination"))
        & (_minutes("prev_event_time", "event_time") <= gap_minutes)
    )
    starts = pairs.withColumn("starts", F.when(goes_on, 0).otherwise(1)).drop("prev_event_time", "prev_origin", "prev_destination")
    return running_sum(starts, "flight_id", ORDER, "starts", "leg").drop("starts")


def leg_ends(legs: DataFrame, arrived_km: float = 50.0) -> DataFrame:
    """One row per leg: its first report's time and km left, its last report, and whether that was at the destination."""
    first = F.min(F.struct(*ORDER, "km_left"))
    last = F.max(F.struct(*ORDER, "km_left", "speed_kmh", "origin", "destination"))
    return legs.groupBy("flight_id", "leg").agg(first.alias("first"), last.alias("last")).select(
        "flight_id", "leg", F.col("first.event_time").alias("first_time"), F.col("first.km_left").alias("first_km"), "last",
        (F.col("last.km_left") <= arrived_km).alias("arrived"),
    )


def arrival_features(reports: DataFrame) -> DataFrame:
    """`reports` with the model's features, from event_time, km_left, speed_kmh, first_time and first_km of their leg."""
    flown, minutes = F.col("first_km") - F.col("km_left"), _minutes("first_time", "event_time")
    # Trust in the pace flown grows with the time observed; none while the flight came no nearer.
    trust = F.when((flown > 0) & (minutes > 0), minutes / (minutes + 5)).otherwise(0.0)
    known = F.col("speed_kmh") > 0
    new_km = (1 - F.col("trust")) * F.col("km_left")
    return reports.withColumn("trust", trust).select(
        *reports.columns,
        F.when(F.col("trust") > 0, F.col("trust") * F.col("km_left") * minutes / flown).otherwise(0.0).alias("at_flown_pace"),
        F.when(known, new_km * 60 / F.col("speed_kmh")).otherwise(0.0).alias("at_reported_speed"),
        F.when(known, new_km).otherwise(0.0).alias("new_km"),
        F.when(known, 0.0).otherwise(new_km).alias("unknown_speed_km"),
    )


def held_out() -> Column:
    """A fifth of the flight ids, chosen by hash."""
    return F.pmod(F.xxhash64("flight_id"), F.lit(5)) == 0


def train_arrival_model(legs: DataFrame, ends: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[PipelineModel, float | None]:
    """Fit on the completed legs of four fifths of the flight ids.

    Returns the model and its median absolute error in minutes over every
    report on the completed legs of the other flight ids (None without any).
    Raises ValueError when no leg was completed, since nothing can be learned.
    """
    completed = ends.where("arrived").select("flight_id", "leg", "first_time", "first_km", F.col("last.event_time").alias("arrival"))
    known = arrival_features(legs.join(completed, ["flight_id", "leg"])).withColumn("minutes_left", _minutes("event_time", "arrival"))
    learn = known.where(~held_out())
    rows = learn.count()
    if not rows:
        raise ValueError("no completed flight to learn from")
    share = F.pmod(F.xxhash64("log_partition", "log_offset"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / rows))
    regression = LinearRegression(
        featuresCol="features", labelCol="minutes_left", predictionCol="predicted_minutes", loss="huber", maxIter=200
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(learn.where(share))
    error = F.abs(F.greatest("predicted_minutes", F.lit(0.0)) - F.col("minutes_left"))
    return model, model.transform(known.where(held_out())).agg(F.percentile_approx(error, 0.5)).first()[0]


def expected_arrivals(model: PipelineModel, ends: DataFrame) -> DataFrame:
    """One row per leg under way: its last report and when it should arrive, never before that report."""
    under_way = ends.where("not arrived").select("flight_id", "first_time", "first_km", "last.*")
    minutes = F.greatest("predicted_minutes", F.lit(0.0))
    arrival = F.timestamp_micros(F.unix_micros("event_time") + F.round(minutes * 60e6).cast("long"))
    return model.transform(arrival_features(under_way)).select(
        "log_partition", "log_offset", "flight_id", "origin", "destination", F.col("event_time").alias("last_report"),
        arrival.alias("expected_arrival"),
    )
