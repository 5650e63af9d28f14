"""Per-observation motion features for model training."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import motion
from skywake.operators.timeline import previous_values, with_neighbours
from skywake.plans.transform import (
    read_observations,
    deduplicate_contacts,
    with_aircraft_type_and_region,
)
from skywake.sources.runs import Run, RunStore
from skywake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

FEATURE_KEY = ("aircraft_id", "observed_at")
MOTION_FEATURES = (
    "climb_rate",
    "acceleration",
    "heading_change",
    "altitude_change",
    "speed_variability",
)

# Maximum number of preceding observations a feature may depend on. Features never look ahead.
FEATURE_LOOKBACK_ROWS = 4


def feature_inputs(track: WindowSpec) -> dict[str, Column]:
    """Return the features' window expressions, looking back up to `FEATURE_LOOKBACK_ROWS` rows."""
    speed_stddev = F.stddev_samp(motion.mph("gs")).over(
        track.rowsBetween(-FEATURE_LOOKBACK_ROWS, 0)
    )
    return {
        **previous_values(motion.MOTION_INPUTS, track),
        "speed_variability": speed_stddev,
    }


def with_features(df: DataFrame) -> DataFrame:
    """Add the remaining feature columns to observations that already have `feature_inputs`."""
    return with_aircraft_type_and_region(df).withColumns(
        {
            "aircraft_id": F.col("acft_id"),
            "climb_rate": motion.climb_rate(),
            "acceleration": motion.acceleration(),
            "heading_change": motion.heading_change(),
            "altitude_change": motion.altitude_change(),
        }
    )


def to_features(observations: DataFrame) -> DataFrame:
    """Return one feature row per observation, without null imputation or scaling."""
    inputs = with_neighbours(observations, feature_inputs, behind=FEATURE_LOOKBACK_ROWS)
    return with_features(inputs).select(schemas.FEATURES.names)


def features_folder(spark: SparkSession, validated_dir: str, features_dir: str) -> Run:
    """Write the features of all validated runs as one new feature run."""
    observations = deduplicate_contacts(
        RunStore(spark, validated_dir, schemas.CONTACT).read()
    )
    run = RunStore(spark, features_dir, schemas.FEATURES).write(
        to_features(observations)
    )
    log.info("features written: %s", run)
    return run


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of the validated contacts as a run and return it."""
    runs = RunStore(spark, new_scratch_path(spark, "features"), schemas.FEATURES)
    return runs.read_run(runs.write(to_features(read_observations(spark, data_dir))))
