"""Track quality checks for late-arriving data, position jumps and shared addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.functions import motion, alias_columns
from skywake.functions.time import HOUR_MS, millis_between
from skywake.operators.timeline import SLICE_COLUMN, TRACK_TIMELINE, with_previous
from skywake.plans.transform import OBSERVATION_KEY, read_observations, with_observed_at
from skywake.sources.dataset import read_contacts

# A position jump must exceed both thresholds. Shorter distances are treated as position noise.
JUMP_THRESHOLD_NM = 5
JUMP_THRESHOLD_KNOTS = 2000


def count_late_arrivals_by_run(contacts: DataFrame) -> DataFrame:
    """Count the contacts, new keys and late-arriving new keys in each run.

    A key is late if an earlier run already contained a later timestamp for the same aircraft.
    """
    grouped_by_key = with_observed_at(contacts).groupBy(*OBSERVATION_KEY)
    first_arrivals = TRACK_TIMELINE.sliced(
        grouped_by_key.agg(F.min("run_id").alias("run_id"))
    )

    # Join the high-water mark (`horizon`) per hourly track slice to avoid skew on busy aircraft.
    slice_key = ["acft_id", "run_id", SLICE_COLUMN]
    aircraft_window = Window.partitionBy("acft_id")
    earlier_runs_window = aircraft_window.orderBy("run_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        first_arrivals.groupBy(slice_key)
        .agg(
            *alias_columns(first_at=F.min("observed_at"), last_at=F.max("observed_at"))
        )
        .withColumn("run_no", F.dense_rank().over(aircraft_window.orderBy("run_id")))
        .withColumn("horizon", F.max("last_at").over(earlier_runs_window))
        .filter("first_at < horizon")
    )
    lag_ms = millis_between("observed_at", "horizon")
    lateness_ms = F.when(lag_ms > 0, lag_ms)
    arrival_stats = (
        first_arrivals.join(high_water_marks, slice_key, "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("new_keys"),
            F.count(lateness_ms).alias("late_keys"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )
    contact_counts = contacts.groupBy("run_id").agg(F.count("*").alias("contacts"))
    return contact_counts.join(arrival_stats, "run_id", "left").fillna(
        0, ["new_keys", "late_keys"]
    )


def find_position_jumps(observations: DataFrame) -> DataFrame:
    """Find exact positions that are unreachable from the aircraft's previous exact position."""
    exact_positions = observations.filter(F.col("position_source") == "exact")
    return (
        with_previous(exact_positions, ["observed_at", "lat", "lon"])
        .withColumn("distance_nm", motion.leg_nm())
        .withColumn("implied_knots", F.col("distance_nm") / (motion.gap_ms() / HOUR_MS))
        .filter(
            (F.col("distance_nm") > JUMP_THRESHOLD_NM)
            & (F.col("implied_knots") > JUMP_THRESHOLD_KNOTS)
        )
        .withColumnRenamed("previous_observed_at", "previous_at")
        .select(*OBSERVATION_KEY, "previous_at", "distance_nm", "implied_knots")
    )


def find_registration_changes(observations: DataFrame) -> DataFrame:
    """Find addresses with multiple registrations; set `is_shared` if an earlier one reappears."""
    with_registration = observations.filter(F.col("registration") != "")
    registration_changed = F.col("registration") != F.col("previous_registration")
    return (
        with_previous(with_registration, ["registration"])
        .groupBy("acft_id")
        .agg(
            F.count_distinct("registration").alias("registrations"),
            F.count("*").alias("observations"),
            F.count_if(registration_changed).alias("switches"),
        )
        .filter("registrations > 1")
        .withColumn("is_shared", F.col("switches") >= F.col("registrations"))
    )


def late_arrivals_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and late data per validated run, to size the lookback window for repairs."""
    return count_late_arrivals_by_run(read_contacts(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report physically impossible position changes in the validated tracks."""
    return find_position_jumps(read_observations(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses that multiple airframes appear to share, which corrupts tracks and rates."""
    return find_registration_changes(read_observations(spark, data_dir))
