"""Cluster flights into profiles by duration, altitude and speed."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import FLIGHT_KEY, duration_ms, compute_flight_envelopes
from skywake.functions.time import MINUTE_MS
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import SEED, fit
from skywake.plans.transform import read_observations
from skywake.sources.scratch import materialize

PROFILE_INPUTS = ("duration_min", "max_altitude", "avg_speed_mph")
MIN_OBSERVATIONS = 5

KMEANS_PARAMS = {"k": 6, "maxIter": 50, "tol": 0.005, "seed": SEED}


def build_profile_features(observations: DataFrame) -> DataFrame:
    """Return clustering features for flights with enough observations and no null features."""
    return (
        compute_flight_envelopes(observations)
        .filter(F.col("observations") >= MIN_OBSERVATIONS)
        .withColumn("duration_min", duration_ms() / MINUTE_MS)
        .select(*FLIGHT_KEY, *PROFILE_INPUTS)
        .dropna()
    )


def cluster_flights(observations: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Assign each flight a `profile` by k-means on standardised features; register the pipeline."""
    features = materialize(build_profile_features(observations))
    settings = {"inputs": PROFILE_INPUTS, **KMEANS_PARAMS}
    if features.count() < 2:
        registry.add(None, settings, {})
        return features.withColumn("profile", F.lit(0))

    stages = [
        VectorAssembler(inputCols=list(PROFILE_INPUTS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(predictionCol="profile", **KMEANS_PARAMS),
    ]
    model = fit(Pipeline(stages=stages), features, FLIGHT_KEY)
    registry.add(
        model, settings, {"squared_distances": model.stages[-1].summary.trainingCost}
    )
    return model.transform(features).select(*features.columns, "profile")


def cluster_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the validated flights into six profiles."""
    return cluster_flights(
        read_observations(spark, data_dir), create_scratch_registry(spark)
    )
