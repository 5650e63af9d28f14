"""Detect close encounters between aircraft, formation groups and refuelling rendezvous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.aircraft import aircraft_class
from skywake.functions.time import MINUTE_MS, SECOND_MS, activity_date, millis_between
from skywake.operators import measures as M
from skywake.operators.components import connected_components
from skywake.operators.proximity import find_nearby_pairs
from skywake.operators.segments import sessionize
from skywake.operators.timeline import Timeline
from skywake.plans.transform import filter_airborne, read_observations
from skywake.sources.scratch import materialize

# Two observations match if they are within all three thresholds.
MAX_MATCH_DISTANCE_NM = 2
MAX_MATCH_ALTITUDE_DIFF_FT = 1000
MAX_MATCH_TIME_DIFF_MS = 10 * SECOND_MS

# Minimum matches on a single day for two aircraft to share an edge in the formation graph.
MIN_MATCHES_PER_EDGE = 5

# A rendezvous ends when the gap between matches exceeds the maximum. Sessions shorter than the
# minimum duration are treated as incidental crossings.
MAX_RENDEZVOUS_GAP_MS = 5 * MINUTE_MS
MIN_RENDEZVOUS_MS = 2 * MINUTE_MS


def _find_proximity_matches(
    observations: DataFrame, seen_from: DataFrame | None = None
) -> DataFrame:
    exact_positions = filter_airborne(observations).filter(
        "position_source = 'exact' AND alt_baro IS NOT NULL"
    )
    return find_nearby_pairs(
        exact_positions,
        MAX_MATCH_DISTANCE_NM,
        MAX_MATCH_ALTITUDE_DIFF_FT,
        MAX_MATCH_TIME_DIFF_MS,
        seen_from=seen_from,
    )


def detect_encounters(observations: DataFrame) -> DataFrame:
    """Aggregate proximity matches between exact airborne positions by date and aircraft pair."""
    matched_at = F.least("a.observed_at", "b.observed_at")
    return (
        _find_proximity_matches(observations)
        .groupBy(activity_date(matched_at), "acft_a", "acft_b")
        .agg(
            F.count("*").alias("matches"),
            F.min(matched_at).alias("first_at"),
            F.max(F.greatest("a.observed_at", "b.observed_at")).alias("last_at"),
            F.min("distance_nm").alias("min_distance_nm"),
        )
    )


def detect_formations(
    daily_encounters: DataFrame, min_matches: int = MIN_MATCHES_PER_EDGE
) -> DataFrame:
    """Return the connected component, component size and degree of each linked aircraft."""
    frequent_pairs = daily_encounters.filter(F.col("matches") >= min_matches)
    edges = materialize(
        frequent_pairs.select(*alias_columns(src="acft_a", dst="acft_b")).distinct()
    )
    members = connected_components(edges).toDF("acft_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("acft_id"))
        .groupBy("acft_id")
        .agg(F.count("*").alias("partners"))
    )
    member_stats = members.join(group_sizes, "group_id").join(degrees, "acft_id")
    return member_stats.select("acft_id", "group_id", "group_size", "partners")


def detect_tanker_rendezvous(observations: DataFrame) -> DataFrame:
    """Return one row per tanker rendezvous, with its start position and minimum separation.

    Tankers are identified by their latest non-null type code. A rendezvous between two tankers
    produces one row for each.
    """
    latest_code = {"type_code": M.latest("type_code", skip_nulls=True)}
    aircraft_types = M.aggregate_measures(observations, [F.col("acft_id")], latest_code)
    tankers = aircraft_types.filter(aircraft_class() == "tanker").select("acft_id")
    key_columns = alias_columns(
        tanker_id="acft_a", receiver_id="acft_b", observed_at="a.observed_at"
    )
    pair_timeline = Timeline(("tanker_id", "receiver_id"), "observed_at")
    tanker_matches = (
        _find_proximity_matches(observations, seen_from=tankers)
        .groupBy(*key_columns, F.struct("a.lat", "a.lon", "a.alt_baro").alias("place"))
        .agg(F.min("distance_nm").alias("distance_nm"))
    )
    measures = {"place": M.earliest("place"), "min_distance_nm": M.least("distance_nm")}
    return (
        sessionize(tanker_matches, MAX_RENDEZVOUS_GAP_MS, measures, pair_timeline)
        .filter(millis_between("started_at", "ended_at") >= MIN_RENDEZVOUS_MS)
        .select(
            *pair_timeline.keys,
            "started_at",
            "ended_at",
            "observations",
            "place.*",
            "min_distance_nm"
        )
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of aircraft that flew close together on each day."""
    return detect_encounters(read_observations(spark, data_dir))


def formation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of aircraft linked directly or transitively by close encounters."""
    return detect_formations(close_encounters(spark, data_dir))


def refuelling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely air-to-air refuelling events with tanker, receiver, time and position."""
    return detect_tanker_rendezvous(read_observations(spark, data_dir))
