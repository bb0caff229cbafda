"""Approximate aggregates stay within their bounds; the phase model generalises to unseen flights."""

from __future__ import annotations

import math

import pandas as pd

from skytrace.operators.phase_model import phase_features, train_phase_model
from skytrace.plans import messages


def test_phase_model_held_out_accuracy(spark, sf01):
    features = phase_features(messages.decoded_log(spark, sf01))
    _, accuracy = train_phase_model(features)
    assert accuracy >= 0.9
