"""Train an anomaly classifier for observations on labels from analyst reviews."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import motion
from skywake.functions.geo import signed_angle
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import (
    SEED,
    fit,
    is_held_out,
    compute_roc_auc,
    get_latest_labels,
    with_feature_vector,
)
from skywake.operators.timeline import next_values, with_neighbours
from skywake.plans.features import (
    FEATURE_KEY,
    FEATURE_LOOKBACK_ROWS,
    MOTION_FEATURES,
    feature_inputs,
    with_features,
)
from skywake.plans.transform import read_observations
from skywake.sources.dataset import read_table
from skywake.sources.scratch import materialize

CONTEXT_FEATURES = (
    "altitude_spike",
    "speed_spike",
    "heading_spike",
    "altimeter_mismatch",
    "climb_mismatch",
    "gap_s",
    "gs",
)
ANOMALY_INPUTS = (*MOTION_FEATURES, *CONTEXT_FEATURES)

RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 6,
    "minInstancesPerNode": 3,
    "seed": SEED,
}

# Declare both classes explicitly, so training also works when all labels are the same.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class SavedClassifier(NamedTuple):
    """A fitted classifier of any type, persisted with its input column names."""

    model: Model
    inputs: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedClassifier":
        """Load a classifier written by `save`."""
        input_cols = spark.read.parquet(f"{path}/inputs").first()[0]
        return cls(PipelineModel.load(f"{path}/model").stages[0], input_cols)

    def save(self, path: str) -> None:
        """Save the model to a new folder, wrapped in a pipeline so that its class is recorded."""
        PipelineModel([self.model]).save(f"{path}/model")
        single_row_df = SparkSession.active().range(1, numPartitions=1)
        single_row_df.select(F.lit(list(self.inputs)).alias("inputs")).write.parquet(
            f"{path}/inputs"
        )


def build_anomaly_features(
    observations: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build feature rows, with context features that separate sensor faults from real manoeuvres.

    A faulty value spikes and immediately reverts, and disagrees with the aircraft's other sensors.
    Spike features look ahead one observation, so they suit offline review, not real-time scoring.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **feature_inputs(window),
            **next_values(["alt_baro", "gs", "heading"], window),
        }

    def compute_spike(
        name: str, diff_fn: Callable[[str, str], Column] = F.try_subtract
    ) -> Column:
        return F.least(
            *[
                F.abs(diff_fn(name, f"{prefix}_{name}"))
                for prefix in ("previous", "next")
            ]
        )

    context_features = {
        "altitude_spike": compute_spike("alt_baro"),
        "speed_spike": compute_spike("gs"),
        "heading_spike": compute_spike("heading", signed_angle),
        "altimeter_mismatch": F.try_subtract("alt_baro", "geom_alt"),
        "climb_mismatch": motion.climb_rate() - F.col("climb_rate"),
        "gap_s": motion.gap_seconds(),
    }
    windowed = with_neighbours(
        observations, build_window_columns, behind=FEATURE_LOOKBACK_ROWS, ahead=1
    )
    features = with_features(windowed.withColumns(context_features))
    return features.select(
        *schemas.FEATURES.names, *CONTEXT_FEATURES, *passthrough_cols
    )


def fit_binary_classifier(
    estimator: Estimator,
    labelled: DataFrame,
    input_cols: Sequence[str] = ANOMALY_INPUTS,
) -> Model | None:
    """Fit a binary classifier on feature rows with a boolean `label`."""
    label = (
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    examples = with_feature_vector(labelled, input_cols).select(
        *FEATURE_KEY, "features", label
    )
    return fit(estimator, examples, FEATURE_KEY)


def with_anomaly_probability(
    features: DataFrame, model: Model | None, input_cols: Sequence[str] = ANOMALY_INPUTS
) -> DataFrame:
    """Add the predicted anomaly `probability`, defaulting to 0.5 if `model` is None."""
    if model is None:
        return features.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(with_feature_vector(features, input_cols)).select(
        *features.columns, probability
    )


def classify_anomalies(
    observations: DataFrame, reviews: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Train and register a random forest, then score every observation.

    Labels for held-out aircraft are used only for evaluation.
    """
    labelled = build_anomaly_features(observations).join(
        get_latest_labels(reviews), list(FEATURE_KEY), "left"
    )
    features = materialize(labelled.withColumn("held_out", is_held_out("aircraft_id")))
    reviewed = features.filter(F.col("label").isNotNull())

    model = fit_binary_classifier(
        RandomForestClassifier(**RANDOM_FOREST_PARAMS), reviewed.filter("NOT held_out")
    )
    roc_auc = compute_roc_auc(
        with_anomaly_probability(reviewed.filter("held_out"), model), "probability"
    )
    classifier = model and SavedClassifier(model, ANOMALY_INPUTS)
    registry.add(
        classifier,
        {"inputs": ANOMALY_INPUTS, **RANDOM_FOREST_PARAMS},
        {"held_out_roc_area": roc_auc},
    )
    return with_anomaly_probability(features, model).select(
        *FEATURE_KEY, "label", "held_out", "probability"
    )


def classify_with_saved(observations: DataFrame, model_path: str) -> DataFrame:
    """Score new observations with a saved classifier of any type."""
    classifier = SavedClassifier.load(observations.sparkSession, model_path)
    scored = with_anomaly_probability(build_anomaly_features(observations), *classifier)
    return scored.select(*FEATURE_KEY, "probability")


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the reviews and return each validated observation's anomaly probability."""
    reviews = read_table(spark, data_dir, "anomaly_reviews")
    return classify_anomalies(
        read_observations(spark, data_dir), reviews, create_scratch_registry(spark)
    )
