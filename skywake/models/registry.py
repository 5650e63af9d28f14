"""Persist fitted models with their settings and evaluation metrics."""

import json
import logging
import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.schemas import STRING, schema
from skywake.sources.runs import RunStore
from skywake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

MODEL_RECORD_SCHEMA = schema(model_path=STRING, settings=STRING, quality=STRING)


class Saveable(Protocol):
    """A model with an MLlib-style `save` method that writes to a new directory."""

    def save(self, path: str) -> None: ...


class ModelRegistry:
    """A file-based registry with one record per training run. Earlier models remain loadable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._records = RunStore(spark, f"{path}/records", MODEL_RECORD_SCHEMA)

    def add(self, model: Saveable | None, settings: Mapping, metrics: Mapping) -> None:
        """Save a model, then register it. If `model` is None, record only settings and metrics."""
        model_path = None
        if model is not None:
            model_path = f"{self.path}/models/{uuid.uuid4().hex}"
            model.save(model_path)
        record = alias_columns(
            model_path=F.lit(model_path).cast(STRING),
            settings=F.lit(json.dumps(dict(settings))),
            quality=F.lit(json.dumps(dict(metrics))),
        )
        self._records.write(self.spark.range(0, 1, numPartitions=1).select(*record))
        log.info("model %s with %s: %s", model_path, settings, metrics)

    def records(self) -> DataFrame:
        """Return all records: `model_path`, JSON-encoded `settings` and `quality`, and `run_id`."""
        return self._records.read()

    def latest_fit(self) -> tuple[str, str | None]:
        """Return the latest model's `run_id` and path, or the latest record's if none was saved."""
        record = (
            self.records().orderBy(F.isnull("model_path"), F.desc("run_id")).first()
        )
        if record is None:
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        return record.run_id, record.model_path

    def latest_model_path(self) -> str:
        """Return the path of the latest saved model."""
        _, path = self.latest_fit()
        if path is None:
            raise FileNotFoundError(f"no model could be fitted in {self.path}")
        return path


def create_scratch_registry(spark: SparkSession) -> ModelRegistry:
    """Create a registry in a new scratch directory."""
    return ModelRegistry(spark, new_scratch_path(spark, "models"))
