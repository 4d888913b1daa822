"""Convert model outputs to probabilities and predicted classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import clip

DECISION_THRESHOLD = 0.5


def predicted_class(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Predict an application where the score is strictly above the threshold."""
    return score > threshold


def class_probabilities(rate: Column) -> Column:
    """Convert a rate to the probabilities of labels 0 and 1, each clipped to [0, 1]."""
    return F.array(clip(1 - rate), clip(rate))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
