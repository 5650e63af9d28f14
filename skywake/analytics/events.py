"""Detect track events: take-offs, landings, flight phases, region visits and distress episodes."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import motion, alias_columns
from skywake.functions.aircraft import distress_signal
from skywake.functions.geo import great_circle_nm
from skywake.functions.regions import region_of
from skywake.functions.time import millis_between, seconds_between
from skywake.operators import measures as M
from skywake.operators.segments import runs, sessionize
from skywake.operators.timeline import (
    Timeline,
    next_values,
    with_neighbours,
    with_previous,
    with_previous_within_gap,
)
from skywake.plans.transform import OBSERVATION_KEY, filter_airborne, read_observations

# Maximum absolute vertical rate classified as level flight, in feet per minute.
LEVEL_FLIGHT_THRESHOLD_FPM = 256


def detect_movements(observations: DataFrame) -> DataFrame:
    """Detect `on_ground` transitions within 15 minutes, with turnaround time for take-offs."""
    movement = F.when(F.col("on_ground"), "landing").otherwise("takeoff")
    transitions = (
        with_previous_within_gap(observations, ["on_ground"], MAX_FLIGHT_GAP_MS)
        .filter("on_ground <> previous_on_ground")
        .select(*OBSERVATION_KEY, movement.alias("movement"), "lat", "lon")
    )
    is_turnaround = (F.col("previous_movement") == "landing") & (
        F.col("movement") == "takeoff"
    )
    return with_previous(transitions, ["observed_at", "movement"]).select(
        *transitions.columns,
        *alias_columns(
            region=region_of(), turnaround_s=F.when(is_turnaround, motion.gap_seconds())
        ),
    )


def segment_flight_phases(observations: DataFrame) -> DataFrame:
    """Segment tracks into ground, climb, level, descent and unknown phases, without smoothing."""
    rate = motion.climb_rate()
    phase = (
        F.when(F.col("on_ground"), "ground")
        .when(rate.isNull(), "unknown")
        .when(rate > LEVEL_FLIGHT_THRESHOLD_FPM, "climb")
        .when(rate < -LEVEL_FLIGHT_THRESHOLD_FPM, "descent")
        .otherwise("level")
    )
    lagged = with_previous_within_gap(
        observations, ["observed_at", "alt_baro"], MAX_FLIGHT_GAP_MS
    )
    measures = {
        "start_altitude": M.earliest("alt_baro"),
        "end_altitude": M.latest("alt_baro"),
    }
    segments = runs(
        lagged.withColumn("phase", phase), "phase", measures, MAX_FLIGHT_GAP_MS
    )
    return segments.select(
        "acft_id", "started_at", "ended_at", "phase", "observations", *measures
    )


def sessionize_region_visits(observations: DataFrame) -> DataFrame:
    """Return each aircraft's contiguous region visits, with the previous and next region."""

    def adjacent_regions(window: WindowSpec) -> dict[str, Column]:
        return {
            "came_from": F.lag("region").over(window),
            "went_to": F.lead("region").over(window),
        }

    visits = runs(observations.withColumn("region", region_of()), "region", {}).select(
        "acft_id",
        *alias_columns(first_at="started_at", last_at="ended_at"),
        "region",
        "observations",
    )
    visit_timeline = Timeline(("acft_id",), "first_at")
    return with_neighbours(
        visits, adjacent_regions, behind=1, ahead=1, timeline=visit_timeline
    )


def detect_distress_episodes(observations: DataFrame) -> DataFrame:
    """Sessionize distress signals with a 15-minute gap, keeping the first signal's attributes."""
    in_distress = observations.filter(distress_signal().isNotNull())
    onset = M.earliest(F.struct("squawk", "emergency", region_of().alias("region")))
    episodes = sessionize(in_distress, MAX_FLIGHT_GAP_MS, {"onset": onset})
    return episodes.select(
        "acft_id", "started_at", "ended_at", "observations", "onset.*"
    )


def detect_signal_gaps(observations: DataFrame) -> DataFrame:
    """Detect gaps over 15 minutes after an airborne observation, with the last known position.

    `ending` is the state at the next observation: `airborne`, `on_ground`, or `unheard` if the gap
    is still open. Open gaps have a null `found_at` and are measured up to the latest observation
    across all aircraft.
    """
    lead_columns = ["observed_at", "lat", "lon", "alt_baro", "on_ground"]
    gap_end = F.coalesce(
        "next_observed_at", observations.agg(F.max("observed_at")).scalar()
    )
    next_on_ground = F.col("next_on_ground")
    distance = great_circle_nm("lat", "lon", "next_lat", "next_lon")
    output_columns = alias_columns(
        lost_at="observed_at",
        found_at="next_observed_at",
        silent_s=seconds_between("observed_at", "until"),
        ending=F.when(next_on_ground, "on_ground")
        .when(~next_on_ground, "airborne")
        .otherwise("unheard"),
        lost_altitude="alt_baro",
        found_altitude="next_alt_baro",
        lat="lat",
        lon="lon",
        region=region_of(),
        distance_nm=F.when(F.isnotnull("next_observed_at"), distance),
    )
    return (
        filter_airborne(
            with_neighbours(
                observations, lambda window: next_values(lead_columns, window), ahead=1
            )
        )
        .withColumn("until", gap_end)
        .filter(millis_between("observed_at", "until") > MAX_FLIGHT_GAP_MS)
        .select("acft_id", *output_columns)
    )


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the take-offs and landings in the validated tracks."""
    return detect_movements(read_observations(spark, data_dir))


def flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the validated tracks into flight phases."""
    return segment_flight_phases(read_observations(spark, data_dir))


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region visits in the validated tracks."""
    return sessionize_region_visits(read_observations(spark, data_dir))


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distress episodes in the validated tracks."""
    return detect_distress_episodes(read_observations(spark, data_dir))


def transponder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-flight signal gaps, caused by missing coverage or a switched-off transponder."""
    return detect_signal_gaps(read_observations(spark, data_dir))
