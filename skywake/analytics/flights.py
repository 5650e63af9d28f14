"""Sessionize each aircraft's airborne observations into flights, split at gaps over 15 minutes."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skywake.functions import motion, alias_columns
from skywake.functions.time import (
    DAY_MS,
    MINUTE_MS,
    activity_date,
    millis_between,
    period_index,
)
from skywake.operators import measures as M
from skywake.operators.segments import sessionize, with_session_start
from skywake.operators.timeline import (
    previous_values_within_gap,
    with_lookback,
    with_previous_within_gap,
)
from skywake.plans.transform import filter_airborne, read_observations

MAX_FLIGHT_GAP_MS = 15 * MINUTE_MS
FLIGHT_KEY = ("acft_id", "started_at")

FULL_CIRCLE_DEG = 360


def flights(observations: DataFrame, **measures: M.Measure) -> DataFrame:
    """Return each flight's `acft_id`, `started_at`, `ended_at`, `observations` and measures."""
    return sessionize(filter_airborne(observations), MAX_FLIGHT_GAP_MS, measures)


def sessionize_flights(observations: DataFrame) -> DataFrame:
    """Return the airborne observations, each with its flight's `started_at`."""
    return with_session_start(filter_airborne(observations), MAX_FLIGHT_GAP_MS)


def duration_ms() -> Column:
    """Return the flight duration in milliseconds."""
    return millis_between("started_at", "ended_at")


def compute_flight_envelopes(
    observations: DataFrame, **measures: M.Measure
) -> DataFrame:
    """Compute `max_altitude`, `avg_speed_mph` and any additional measures per flight."""
    summaries = flights(
        observations,
        max_altitude=M.greatest("alt_baro"),
        speed_sum=M.total(motion.mph("gs")),
        speeds=M.count(F.col("gs").isNotNull()),
        **measures,
    )
    mean_speed = F.try_divide("speed_sum", "speeds").alias("avg_speed_mph")
    base_columns = (*FLIGHT_KEY, "ended_at", "observations")
    return summaries.select(*base_columns, "max_altitude", mean_speed, *measures)


def summarise_flights(observations: DataFrame) -> DataFrame:
    """Return each flight's maximum altitude, average speed, distance flown and first callsign."""
    return compute_flight_envelopes(
        with_previous_within_gap(
            filter_airborne(observations), ["lat", "lon"], MAX_FLIGHT_GAP_MS
        ),
        distance_nm=M.total(F.zeroifnull(motion.leg_nm())),
        callsign=M.earliest(F.nullif("callsign", F.lit("")), skip_nulls=True),
    )


def detect_circling_flights(observations: DataFrame) -> DataFrame:
    """Detect flights whose net heading change reaches 360 degrees within 15 minutes.

    Left and right turns cancel out. The rolling window equals the maximum gap within a flight, so
    it never includes an earlier flight.
    """

    def rolling_heading_change(window: WindowSpec) -> dict[str, Column]:
        # Spark recomputes a sliding frame for every row; two cumulative sums take linear time.
        time_window = window.orderBy(F.unix_millis("observed_at"))

        def cumulative_turn(offset_ms: int) -> Column:
            frame = time_window.rangeBetween(Window.unboundedPreceding, offset_ms)
            return F.coalesce(F.sum(motion.heading_change()).over(frame), F.lit(0.0))

        return {
            "winding": F.round(
                F.abs(cumulative_turn(0) - cumulative_turn(-MAX_FLIGHT_GAP_MS - 1)), 3
            )
        }

    previous_heading = previous_values_within_gap(["heading"], MAX_FLIGHT_GAP_MS)
    with_winding = with_lookback(
        filter_airborne(observations),
        2 * MAX_FLIGHT_GAP_MS,
        previous_heading,
        rolling_heading_change,
    )
    is_circling = F.col("winding") >= FULL_CIRCLE_DEG
    circling_at = F.when(is_circling, F.col("observed_at"))
    summaries = flights(
        with_winding,
        first_at=M.least(circling_at),
        last_at=M.greatest(circling_at),
        circling_observations=M.count(is_circling),
        max_winding_deg=M.greatest("winding"),
    )
    return summaries.filter("circling_observations > 0").drop(
        "ended_at", "observations"
    )


def compute_utilization_by_owner(observations: DataFrame) -> DataFrame:
    """Aggregate flight count, aircraft count and airborne time by owner and flight start date.

    Owner names are normalized by trimming and collapsing spaces and lowercasing ASCII letters.
    """
    single_spaced = F.regexp_replace(F.trim("owner_name"), " +", " ")
    normalized_owner = F.translate(
        single_spaced, string.ascii_uppercase, string.ascii_lowercase
    )
    earliest_owner = M.earliest(
        F.nullif(F.trim("owner_name"), F.lit("")), skip_nulls=True
    )
    return (
        flights(observations, owner_name=earliest_owner)
        .withColumn("owner_name", F.coalesce(normalized_owner, F.lit("unknown")))
        .groupBy("owner_name", activity_date("started_at"))
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("acft_id").alias("aircraft"),
            F.sum(duration_ms()).alias("airborne_ms"),
            F.max(duration_ms()).alias("longest_ms"),
        )
    )


def compute_daily_peak_concurrency(flights_df: DataFrame) -> DataFrame:
    """Compute each day's flight count, peak concurrency and the time the peak is first reached.

    Uses a sweep line: flights are split at midnight and converted to +1/-1 events. The running sum
    is computed within each minute and then across minutes, so no task scans a full day of events.
    """
    midnight = F.col("day") * DAY_MS
    start_ms = F.greatest(F.unix_millis("started_at"), midnight)
    end_exclusive_ms = F.least(F.unix_millis("ended_at") + 1, midnight + DAY_MS)
    days = F.sequence(
        period_index("started_at", DAY_MS), period_index("ended_at", DAY_MS)
    )
    deltas = (
        flights_df.withColumn("day", F.explode(days))
        .select(
            "day",
            F.stack(F.lit(2), start_ms, F.lit(1), end_exclusive_ms, F.lit(-1)).alias(
                "at", "step"
            ),
        )
        .groupBy("day", "at")
        .agg(*alias_columns(step=F.sum("step"), flights=F.count_if(F.col("step") > 0)))
        .withColumn("minute", F.floor(F.col("at") / MINUTE_MS))
    )

    def aggregate_peaks(df: DataFrame, *group_keys: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *alias_columns(
                flights=F.sum("flights"),
                step=F.sum("step"),
                level=F.max("level"),
                at=F.max_by("at", F.struct("level", -F.col("at"))),
            )
        )

    running_sum = F.sum("step").over(Window.partitionBy("day", "minute").orderBy("at"))
    minute_peaks = aggregate_peaks(
        deltas.withColumn("level", running_sum), "day", "minute"
    )
    prior_minutes_sum = F.sum("step").over(
        Window.partitionBy("day").orderBy("minute")
    ) - F.col("step")
    daily_peaks = aggregate_peaks(
        minute_peaks.withColumn("level", F.col("level") + prior_minutes_sum), "day"
    )
    peak_at = F.timestamp_millis("at")
    return daily_peaks.select(
        activity_date(peak_at),
        "flights",
        *alias_columns(peak_flights="level", peak_at=peak_at),
    )


def flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the validated tracks into flights and summarise each flight."""
    return summarise_flights(read_observations(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that circle, such as in holding, refuelling or patrol orbits."""
    return detect_circling_flights(read_observations(spark, data_dir))


def operator_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aircraft count, flight count and airborne time per owner."""
    return compute_utilization_by_owner(read_observations(spark, data_dir))


def peak_concurrent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent flights per day."""
    return compute_daily_peak_concurrency(flights(read_observations(spark, data_dir)))
