"""Data profiling for telemetry completeness and the plausibility of derived values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.aircraft import aircraft_class
from skywake.functions.regions import region_of
from skywake.functions.time import activity_date
from skywake.plans.features import MOTION_FEATURES, to_features
from skywake.plans.transform import filter_airborne, read_observations, to_clean
from skywake.sources.dataset import read_contacts

# Thresholds, in seconds, for classifying a polling gap as short or long.
SHORT_GAP_S = 30
LONG_GAP_S = 120


def _root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def profile_type_codes(contacts: DataFrame) -> DataFrame:
    """Return the aircraft class, contact count and distinct aircraft count for each type code."""
    return (
        contacts.filter(F.col("type_code").isNotNull())
        .groupBy("type_code")
        .agg(
            *alias_columns(contacts=F.count("*"), aircraft=F.count_distinct("acft_id"))
        )
        .select(
            "type_code", aircraft_class().alias("aircraft_type"), "contacts", "aircraft"
        )
    )


def profile_position_quality(observations: DataFrame) -> DataFrame:
    """Compute each position source's share, null counts and mean `seen` per day and region."""
    quality_metrics = {
        "no_altitude": F.count_if(F.isnull("alt_baro")),
        "no_speed": F.count_if(F.isnull("gs")),
        "no_heading": F.count_if(F.isnull("heading")),
        "avg_seen": F.avg("seen"),
    }
    group_columns = ("activity_date", "region", "position_source")
    total_observations = F.sum("observations").over(
        Window.partitionBy("activity_date", "region")
    )
    return (
        observations.groupBy(
            activity_date(), region_of().alias("region"), "position_source"
        )
        .agg(*alias_columns(observations=F.count("*"), **quality_metrics))
        .withColumn("share", F.col("observations") / total_observations)
        .select(*group_columns, "observations", "share", *quality_metrics)
    )


def compute_climb_rate_errors(clean_observations: DataFrame) -> DataFrame:
    """Compare computed and reported climb rates by aircraft class and polling gap."""
    computed = F.col("computed_climb_rate_fpm")
    reported = F.col("climb_rate")
    error = computed - reported
    gap_s = F.col("time_delta_s")
    gap_band = (
        F.when(gap_s < SHORT_GAP_S, "short")
        .when(gap_s > LONG_GAP_S, "long")
        .otherwise("normal")
    )
    return (
        filter_airborne(clean_observations)
        .filter(error.isNotNull())
        .groupBy("aircraft_type", gap_band.alias("gap_band"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            _root_mean_square(error).alias("rms_error"),
            F.count_if(F.signum(computed) == F.signum(reported)).alias("same_sign"),
        )
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Compute summary statistics for each motion feature per day and aircraft class."""

    def build_summary_stats(feature: str) -> Column:
        value = F.col(feature).cast("double")
        return F.struct(
            *alias_columns(
                feature=F.lit(feature),
                present=F.count(value),
                missing=F.count_if(value.isNull()),
                min_value=F.min(value),
                max_value=F.max(value),
                mean_abs=F.avg(F.abs(value)),
                rms=_root_mean_square(value),
            )
        )

    return (
        features.groupBy(activity_date(), "aircraft_type")
        .agg(F.array(*map(build_summary_stats, MOTION_FEATURES)).alias("profiles"))
        .select("activity_date", "aircraft_type", F.inline("profiles"))
    )


def classify_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class and traffic of each validated type code, to prioritize unknown codes."""
    return profile_type_codes(read_contacts(spark, data_dir))


def position_quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact, rounded and stale positions and telemetry completeness by day and region."""
    return profile_position_quality(read_observations(spark, data_dir))


def climb_rate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check computed climb rates against reported rates to show where they are reliable."""
    return compute_climb_rate_errors(to_clean(read_contacts(spark, data_dir)))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile model features by day and class to check plausibility and drift before training."""
    return profile_features(to_features(read_observations(spark, data_dir)))
