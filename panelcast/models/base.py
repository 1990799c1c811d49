"""Protocols, constants and exceptions shared by all models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

LABEL = "units_sold"
SEED = 42


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. All feature columns must be present and non-null."""


class Learner(Protocol):
    def fit(self, df: DataFrame, features: Sequence[str]) -> Model:
        """Fit a model on labelled rows using the given feature columns."""


class NoTrainingRows(ValueError):
    def __init__(self) -> None:
        super().__init__("there are no labelled rows to learn from")
