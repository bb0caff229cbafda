"""Learn climbing, cruise and descent from simulated reports and label live ones."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.phase_model import phase_features, predict_phase, train_phase_model
from skytrace.plans.messages import decoded_log
from skytrace.session import fresh_folder

log = logging.getLogger(__name__)


def learn_flight_phase(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on simulator reports, save the model for the stream, label every live report.

    The held-out accuracy (a fifth of the simulator flight ids never seen in
    training) is logged and stored next to the model.
    """
    fields = ["flight_id", "event_time", "altitude_ft", "speed_kmh", "source", "status"]
    features = phase_features(decoded_log(spark, tables_dir, fields=fields)).persist()
    model, accuracy = train_phase_model(features)
    path = model_path or f"{fresh_folder(spark, 'learn_flight_phase')}/model"
    model.write().overwrite().save(path)
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").write.mode("overwrite").parquet(
        f"{path}_metrics"
    )
    log.info("flight phase model saved to %s, held-out accuracy %.4f", path, accuracy)
    return predict_phase(model, features)


def load_phase_model(path: str) -> PipelineModel:
    """The saved model, for labelling a stream of decoded reports with predict_phase."""
    return PipelineModel.load(path)


def held_out_accuracy(spark: SparkSession, model_path: str) -> float:
    return spark.read.parquet(f"{model_path}_metrics").select(F.first("held_out_accuracy")).first()[0]
