"""Shared ML utilities: labels, train/test split, model fitting and evaluation."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, as_column, alias_columns
from skywake.operators.keys import first_per_key
from skywake.plans.transform import OBSERVATION_KEY
from skywake.sources.scratch import cached, staged

SEED = 7

_ROWS_PER_TASK = 20_000
_MAX_INPUT_MAGNITUDE = 1e30


def is_held_out(aircraft_id: ColumnOrName) -> Column:
    """Return true for the 25% of aircraft held out for testing. No aircraft is in both splits."""
    return F.substring(aircraft_id, -1, 1).isin(*"0123")


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_anomaly` for each reviewed observation, as `label`."""
    labelled = reviews.filter(F.col("is_anomaly").isNotNull())
    latest = first_per_key(
        labelled, OBSERVATION_KEY, [F.desc("reviewed_at"), F.desc("review_id")]
    )
    return latest.select(
        "observed_at", *alias_columns(aircraft_id="acft_id", label="is_anomaly")
    )


def finite_abs(value: ColumnOrName) -> Column:
    """Return the absolute value, clipped to a finite maximum. Nulls are preserved."""
    magnitude = F.abs(as_column(value).cast("double"))
    return F.when(magnitude > _MAX_INPUT_MAGNITUDE, _MAX_INPUT_MAGNITUDE).otherwise(
        magnitude
    )


def with_feature_vector(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Add an MLlib `features` vector of log-scaled absolute values, imputing nulls as -1."""
    values = [F.coalesce(F.log1p(finite_abs(name)), F.lit(-1.0)) for name in input_cols]
    return df.withColumn("features", array_to_vector(F.array(*values)))


def fit(estimator: Estimator, train_df: DataFrame, key: Sequence[str]) -> Model | None:
    """Fit `estimator` on all of `train_df`, or return None if it is empty.

    MLlib generates random numbers per partition. Repartitioning and sorting by `key` makes the
    model depend only on the training rows, not on their storage layout or other input data.
    """
    with staged(train_df) as staged_df:
        row_count = staged_df.count()
        if not row_count:
            return None
        # A classifier references the session that trained it, and in Spark 4.1 a session that has
        # used an Observation can no longer be serialised to executors, so train in a new session.
        reader = train_df.sparkSession.newSession().read.schema(train_df.schema)
        num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
        partitioned_df = reader.parquet(*staged_df.inputFiles()).repartition(
            num_partitions, *key
        )
        with cached(partitioned_df.sortWithinPartitions(*key)) as cached_df:
            return estimator.fit(cached_df)


def compute_roc_auc(labelled: DataFrame, score_col: str) -> float | None:
    """Return the ROC AUC of `score_col` against `label`, or None if either class is missing."""
    scored = labelled.select(F.col("label").cast("double"), score_col).dropna()
    with cached(scored):
        if scored.select("label").distinct().count() < 2:
            return None
        return BinaryClassificationEvaluator(
            rawPredictionCol=score_col, numBins=0
        ).evaluate(scored)
