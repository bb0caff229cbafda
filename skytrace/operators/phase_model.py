"""Learn the flight phase (climbing, en route, descending) from reports.

Simulated reports carry their true phase in `status`; live reports always say
'en_route'. A random forest learns the phase from a report's own altitude and
speed and from how altitude changes to the previous and next report of the
same flight id (consecutive reports found with the skew-safe pair operator).
Status, origin and destination are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.tracks import consecutive_pairs

PHASES = ["climbing", "en_route", "descending"]
FEATURES = ["altitude", "speed", "rise_before", "rise_after", "rate_before", "rate_after"]
# Stand-in for a missing measurement, far outside any real value.
MISSING = -1.0e6


def phase_features(records: DataFrame) -> DataFrame:
    """Records (non-NULL flight_id and event_time) with the model's feature columns."""
    base = records.filter(F.col("flight_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "log_partition", "log_offset", "flight_id", "event_time", "altitude_ft", "speed_kmh", "source", "status"
    )
    order = ["event_time", "log_partition", "log_offset"]
    carry = ["event_time", "altitude_ft"]
    with_prev = consecutive_pairs(base, "flight_id", order, carry, direction="prev")
    both = consecutive_pairs(with_prev, "flight_id", order, carry, direction="next")

    def secs(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)

    rise_before = F.col("altitude_ft") - F.col("prev_altitude_ft")
    rise_after = F.col("next_altitude_ft") - F.col("altitude_ft")
    gap_before = secs("event_time", "prev_event_time")
    gap_after = secs("next_event_time", "event_time")

    def fill(c):
        return F.coalesce(c.cast("double"), F.lit(MISSING))

    return both.select(
        "log_partition",
        "log_offset",
        "flight_id",
        "source",
        "status",
        fill(F.col("altitude_ft")).alias("altitude"),
        fill(F.col("speed_kmh")).alias("speed"),
        fill(rise_before).alias("rise_before"),
        fill(rise_after).alias("rise_after"),
        fill(F.when(gap_before > 0, rise_before / gap_before)).alias("rate_before"),
        fill(F.when(gap_after > 0, rise_after / gap_after)).alias("rate_after"),
    )


def phase_pipeline(seed: int = 7) -> Pipeline:
    label = StringIndexer(inputCol="status", outputCol="label", stringOrderType="alphabetAsc")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=40, maxDepth=10, seed=seed, predictionCol="prediction"
    )
    return Pipeline(stages=[label, assemble, forest])


def _with_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_status", labels=labels).transform(scored)


def training_rows(features: DataFrame) -> DataFrame:
    return features.filter((F.col("source") == "simulator") & F.col("status").isin(PHASES))


def held_out(features: DataFrame, fifth: int = 0) -> F.Column:
    """A fifth of the flight ids, chosen by hash: whole flights are held out together."""
    return F.pmod(F.xxhash64("flight_id"), F.lit(5)) == F.lit(fifth)


def train_phase_model(features: DataFrame, seed: int = 7) -> tuple[PipelineModel, float]:
    """Fit on four fifths of the simulator flight ids; return the model and held-out accuracy."""
    labelled = training_rows(features)
    test_mask = held_out(labelled)
    train, test = labelled.filter(~test_mask), labelled.filter(test_mask)
    model = phase_pipeline(seed).fit(train)
    scored = _with_labels(model, model.transform(test))
    acc = scored.agg(F.avg((F.col("predicted_status") == F.col("status")).cast("double"))).first()[0]
    return model, float(acc) if acc is not None else float("nan")


def predict_phase(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Label live-feed reports with the learned phase."""
    live = features.filter(F.col("source") == "opensky")
    assembled = model.stages[1].transform(live)
    scored = model.stages[2].transform(assembled)
    return _with_labels(model, scored).select("log_partition", "log_offset", "flight_id", "predicted_status")
