"""Save and load a linear model, along with any id codes that its features depend on."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from panelcast.models.linear import LinearModel
from panelcast.operators.id_codes import IdCodes
from panelcast.runtime import files

MODEL_SCHEMA = "intercept double, features array<string>, coefficients array<double>"


class SavedModel:
    """A model folder that is valid only once its `_COMPLETE` marker, written last, exists."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._model = files.join(folder, "model.json")
        self._codes = files.join(folder, "id_codes")
        self._marker = files.join(folder, "_COMPLETE")

    def exists(self) -> bool:
        return files.exists(self._spark, self._marker)

    def save(self, model: LinearModel, codes: IdCodes | None = None) -> None:
        if self.exists():
            raise FileExistsError(f"a model is already saved at {self._model}")
        payload = {
            "intercept": model.intercept,
            "features": list(model.coefficients),
            "coefficients": list(model.coefficients.values()),
        }
        if codes is not None:
            codes.table.write.parquet(self._codes, mode="overwrite")
        files.write_text(self._spark, self._model, json.dumps(payload))
        files.write_text(self._spark, self._marker)

    def load(self) -> tuple[LinearModel, IdCodes | None]:
        intercept, features, coefficients = self._spark.read.json(
            self._model, MODEL_SCHEMA
        ).first()
        model = LinearModel(intercept, dict(zip(features, coefficients)))
        if not files.exists(self._spark, self._codes):
            return model, None
        return model, IdCodes(self._spark.read.parquet(self._codes))
