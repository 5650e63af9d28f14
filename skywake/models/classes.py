"""Predict aircraft class from motion features, for the many aircraft the type lookup misses."""

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import motion, alias_columns
from skywake.functions.aircraft import CLASS_CODES, UNKNOWN_CLASS, aircraft_class
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import SEED, fit, is_held_out, with_feature_vector
from skywake.operators.timeline import with_previous_within_gap
from skywake.plans.transform import read_observations
from skywake.sources.scratch import materialize

# Upper quantiles capture cruise behaviour; the extreme tail is dominated by faulty readings.
QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9}
MOTION_METRICS = ("speed", "altitude", "climb", "acceleration", "turn")
CLASS_INPUTS = tuple(
    f"{metric}_{name}" for metric in MOTION_METRICS for name in QUANTILES
)

RANDOM_FOREST_PARAMS = {"numTrees": 60, "maxDepth": 7, "seed": SEED}


def compute_motion_quantiles(observations: DataFrame) -> DataFrame:
    """Return `known_class` and motion quantiles for each aircraft with airborne observations."""
    is_airborne = ~F.col("on_ground")
    metric_exprs = {
        "speed": F.col("gs"),
        "altitude": F.col("alt_baro"),
        "climb": F.coalesce("climb_rate", motion.climb_rate()),
        "acceleration": motion.acceleration(),
        "turn": motion.heading_change(),
    }
    quantile_aggs = {}
    for metric in MOTION_METRICS:
        magnitude = F.when(is_airborne, F.abs(metric_exprs[metric].cast("double")))
        quantiles = F.percentile_approx(magnitude, list(QUANTILES.values()), 500)
        quantile_aggs |= {
            f"{metric}_{name}": quantiles[i] for i, name in enumerate(QUANTILES)
        }

    type_observed_at = F.when(F.col("type_code").isNotNull(), F.col("observed_at"))
    return (
        with_previous_within_gap(observations, motion.MOTION_INPUTS, MAX_FLIGHT_GAP_MS)
        .groupBy("acft_id")
        .agg(
            *alias_columns(
                type_code=F.max_by("type_code", type_observed_at),
                flew=F.bool_or(is_airborne),
                **quantile_aggs,
            )
        )
        .filter("flew")
        .select("acft_id", aircraft_class().alias("known_class"), *CLASS_INPUTS)
    )


def with_predicted_class(features: DataFrame, model: Model | None) -> DataFrame:
    """Add `predicted_class` from a fitted model, or `UNKNOWN_CLASS` if `model` is None."""
    if model is None:
        return features.withColumn("predicted_class", F.lit(UNKNOWN_CLASS))
    predicted_class = F.element_at(
        F.lit(list(CLASS_CODES)), F.col("prediction").cast("int")
    )
    scored = model.transform(with_feature_vector(features, CLASS_INPUTS))
    return scored.select(*features.columns, predicted_class.alias("predicted_class"))


def infer_classes(observations: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Train and register a random forest on labelled aircraft, then predict for all aircraft."""
    features = materialize(
        compute_motion_quantiles(observations).withColumn(
            "held_out", is_held_out("acft_id")
        )
    )
    labelled = features.filter(F.col("known_class") != UNKNOWN_CLASS)

    label = F.array_position(F.lit(list(CLASS_CODES)), F.col("known_class"))
    train_df = with_feature_vector(
        labelled.filter("NOT held_out"), CLASS_INPUTS
    ).withColumn("label", label)
    model = fit(RandomForestClassifier(**RANDOM_FOREST_PARAMS), train_df, ["acft_id"])

    is_correct = (F.col("predicted_class") == F.col("known_class")).cast("int")
    metrics = with_predicted_class(labelled.filter("held_out"), model).agg(
        *alias_columns(
            held_out_aircraft=F.count("*"), held_out_accuracy=F.avg(is_correct)
        )
    )
    registry.add(
        model,
        {"inputs": CLASS_INPUTS, **RANDOM_FOREST_PARAMS},
        metrics.first().asDict(),
    )
    return with_predicted_class(features, model).drop(*CLASS_INPUTS)


def predict_unknown_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's predicted class alongside the class derived from its type code."""
    return infer_classes(
        read_observations(spark, data_dir), create_scratch_registry(spark)
    )
