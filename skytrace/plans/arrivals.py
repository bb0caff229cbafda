"""Learn from completed flights how long the rest of a route takes, and predict arrivals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators.arrivals import expected_arrivals, leg_ends, routed_legs, train_arrival_model
from skytrace.plans.messages import decoded_log
from skytrace.session import fresh_folder
from skytrace.sources.tables import read_table

log = logging.getLogger(__name__)


def predict_arrivals(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """When each flight under way will reach its destination.

    The legs are written to the shared folder, because training and prediction
    read them several times. The model is saved there too (or at `model_path`, a
    new folder), with its held-out error in minutes in `<model>_metrics`; load it
    with PipelineModel.load and give it to expected_arrivals for later reports.
    """
    folder = fresh_folder(spark, "predict_arrivals")
    fields = ["flight_id", "event_time", "latitude", "longitude", "speed_kmh", "origin", "destination"]
    routed_legs(decoded_log(spark, tables_dir, fields=fields), read_table(spark, tables_dir, "airports")).write.parquet(f"{folder}/legs")
    legs = spark.read.parquet(f"{folder}/legs")
    leg_ends(legs).write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    model, error = train_arrival_model(legs, ends)
    path = model_path or f"{folder}/model"
    model.save(path)
    spark.createDataFrame([(error,)], "median_error_minutes double").write.parquet(f"{path}_metrics")
    log.info("arrival model saved to %s, median held-out error %s minutes", path, error)
    return expected_arrivals(model, ends)
