"""Split addresses shared by multiple airframes into one track per airframe.

Observations are matched on the strongest available identifier. A registration identifies an
airframe directly. An observation without one takes the airframe of its callsign's sortie. An
observation with neither is assigned to the track whose motion best matches its position.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import ColumnOrName, alias_columns
from skywake.functions.geo import great_circle_nm
from skywake.functions.time import HOUR_MS, MINUTE_MS, millis_between, period_index
from skywake.operators.components import connected_components
from skywake.operators.keys import first_per_key
from skywake.operators.proximity import (
    BLOCK_SIZE,
    is_first_shared_cell,
    replicate_to_grid_cells,
    space_time_axes,
)
from skywake.operators.segments import with_session_start
from skywake.operators.timeline import Timeline
from skywake.plans.transform import OBSERVATION_KEY, read_observations
from skywake.quality.tracks import find_position_jumps, find_registration_changes
from skywake.sources.scratch import materialize

# A single outlier causes two position jumps. This many per hour indicates interleaved airframes.
SHARED_JUMPS_PER_HOUR = 10

# Two observations can be linked if one airframe could have flown between them, allowing for noise.
MAX_LINK_GAP_MS = 3 * MINUTE_MS
MAX_LINK_SPEED_KNOTS = 700
POSITION_NOISE_NM = 10

# Link cost (`misfit`) is in nautical miles; these convert altitude and code differences to it.
LINK_COST_FEET_PER_NM = 1000
CODE_MISMATCH_COST = 5
CODE_COLUMNS = ("squawk", "type_code", "category")

# An airframe that sends identifiers is unlikely to omit them more than this many times in a row.
SHORT_CHAIN_THRESHOLD = 5

# The link search starts with about this many points per cell, then grows its window by this factor.
QUIET_CELL = 64
WINDOW_GROWTH_FACTOR = 8

_POSITION_COLUMNS = (*OBSERVATION_KEY, "lat", "lon", "alt_baro")


def assign_airframe_ids(observations: DataFrame) -> DataFrame:
    """Assign an `airframe_id` to each observation and record the match method in `assigned_by`.

    An unshared address is treated as a single airframe, even if its registration changes.
    """
    identifiers = {
        name: F.nullif(name, F.lit("")) for name in ("registration", "callsign")
    }
    match_columns = (
        "position_source",
        "gs",
        "source_file",
        *CODE_COLUMNS,
        *alias_columns(**identifiers),
    )
    rows = materialize(observations.select(*_POSITION_COLUMNS, *match_columns))
    shared_addresses = materialize(_find_shared_addresses(rows))

    identified = materialize(
        _identify_airframes(rows.join(shared_addresses, "acft_id", "left_semi"))
    )
    unshared_rows = rows.join(shared_addresses, "acft_id", "left_anti").withColumns(
        {"airframe_id": F.col("acft_id"), "assigned_by": F.lit("address")}
    )
    columns = (*_POSITION_COLUMNS, "airframe_id", "assigned_by")
    return (
        unshared_rows.select(*columns)
        .union(identified.filter(F.col("airframe_id").isNotNull()).select(*columns))
        .union(_assign_airframes_by_motion(identified).select(*columns))
    )


def _find_shared_addresses(rows: DataFrame) -> DataFrame:
    # A single airframe can change registration and revert, so require repeated alternation.
    by_registration = find_registration_changes(rows).filter(
        "switches >= 2 * registrations"
    )
    hourly_jumps = (
        find_position_jumps(rows)
        .groupBy("acft_id", period_index("observed_at", HOUR_MS))
        .count()
    )
    by_position = hourly_jumps.filter(F.col("count") >= SHARED_JUMPS_PER_HOUR)
    return (
        by_registration.select("acft_id")
        .union(by_position.select("acft_id"))
        .distinct()
    )


def _airframe_id(*parts: ColumnOrName) -> Column:
    return F.concat_ws("/", "acft_id", *parts)


def _identify_airframes(rows: DataFrame) -> DataFrame:
    """Derive `airframe_id` from the registration or sortie, or null if neither identifies it."""
    sortie_key = ["acft_id", "callsign", "started_at"]
    callsign_timeline = Timeline(("acft_id", "callsign"), "observed_at")
    sessionized = with_session_start(
        rows.filter(F.col("callsign").isNotNull()), MAX_FLIGHT_GAP_MS, callsign_timeline
    )
    sorties = sessionized.groupBy(sortie_key).agg(
        *alias_columns(lowest=F.min("registration"), highest=F.max("registration"))
    )
    sortie_airframe_id = F.when(
        F.col("lowest") == F.col("highest"), _airframe_id("lowest")
    ).when(F.isnull("lowest"), _airframe_id("callsign", F.unix_millis("started_at")))
    has_registration = F.col("registration").isNotNull()
    return (
        sessionized.join(
            sorties.select(*sortie_key, sortie_airframe_id.alias("of_sortie")),
            sortie_key,
        )
        .unionByName(rows.filter(F.isnull("callsign")), allowMissingColumns=True)
        .withColumn("by_name", F.when(has_registration, _airframe_id("registration")))
        .select(
            *rows.columns,
            F.coalesce("by_name", "of_sortie").alias("airframe_id"),
            F.when(has_registration, "registration")
            .otherwise("callsign")
            .alias("assigned_by"),
        )
    )


def _assign_airframes_by_motion(rows: DataFrame) -> DataFrame:
    """Link unidentified observations into chains and assign each to an existing or new track.

    A chain is merged into an identified track if it links to that airframe both backward and
    forward in time, or if it is short and has any link to it. A long chain linked in only one
    direction, for example at a shared airfield, remains a separate track.
    """
    points = rows.withColumn("node", _airframe_id(F.unix_millis("observed_at")))
    links = materialize(find_best_neighbours(points))
    unidentified_links = links.filter(F.isnull("other.airframe_id"))
    components = connected_components(
        unidentified_links.select(*alias_columns(src="node", dst="other.node"))
    )
    chain_points = materialize(
        points.filter(F.isnull("airframe_id"))
        .join(components, "node", "left")
        .withColumn("chain", F.coalesce("component", "node"))
    )

    has_both_directions = F.min("is_later") != F.max("is_later")
    candidates = (
        links.filter(F.col("other.airframe_id").isNotNull())
        .join(chain_points, "node")
        .groupBy("chain", F.col("other.airframe_id").alias("adopted"))
        .agg(*alias_columns(encloses=has_both_directions, misfit=F.min("misfit")))
        .join(chain_points.groupBy("chain").count(), "chain")
        .filter(F.col("encloses") | (F.col("count") <= SHORT_CHAIN_THRESHOLD))
    )
    best_matches = first_per_key(
        candidates, ["chain"], [F.desc("encloses"), "misfit", "adopted"]
    )
    return chain_points.join(best_matches, "chain", "left").withColumns(
        {"airframe_id": F.coalesce("adopted", "chain"), "assigned_by": F.lit("motion")}
    )


def find_best_neighbours(points: DataFrame) -> DataFrame:
    """Find the lowest-cost earlier and later neighbour (`other`) of each unidentified `node`.

    The search uses expanding time windows. A link's cost is at least its time gap in minutes, so a
    best match costing no more than the window length is final for that node and direction. Dense
    areas are therefore resolved in small windows, with the same result as an all-pairs comparison.
    """
    # An airframe appears once per snapshot, which separates an unidentified wingman from its leader.
    snapshot_airframes = points.select("source_file", "airframe_id").dropna().distinct()
    directions = F.explode(F.array(F.lit(False), F.lit(True)))
    unmatched = points.filter(F.isnull("airframe_id")).withColumn(
        "is_later", directions
    )
    match_key, matches = ["is_later", "node"], None
    for window_ms in _choose_search_windows(points):
        candidates = link_candidates(unmatched, points, window_ms)
        valid_candidates = candidates.withColumn(
            "airframe_id", F.col("other.airframe_id")
        ).join(snapshot_airframes, snapshot_airframes.columns, "left_anti")
        best_matches = first_per_key(
            valid_candidates, match_key, ["misfit", "other.node"]
        ).drop(*snapshot_airframes.columns)
        if window_ms < MAX_LINK_GAP_MS:
            best_matches = materialize(
                best_matches.filter(F.col("misfit") <= window_ms / MINUTE_MS)
            )
            unmatched = unmatched.join(best_matches, match_key, "left_anti")
        matches = best_matches if matches is None else matches.unionByName(best_matches)
    return matches


def _max_link_distance_nm(gap_ms: Column | int) -> Column | float:
    return POSITION_NOISE_NM + MAX_LINK_SPEED_KNOTS * gap_ms / HOUR_MS


def _assign_grid_cells(points: DataFrame, window_ms: int) -> DataFrame:
    return replicate_to_grid_cells(
        points,
        space_time_axes(_max_link_distance_nm(window_ms), window_ms),
        cell_width=2,
    )


def _choose_search_windows(points: DataFrame) -> list[int]:
    """Return increasing windows up to `MAX_LINK_GAP_MS`, sizing the first for the densest cell."""
    cell_counts = (
        _assign_grid_cells(points, MAX_LINK_GAP_MS).groupBy("cell", "acft_id").count()
    )
    max_cell_count = cell_counts.agg(F.max("count")).first()[0] or 0
    windows = [MAX_LINK_GAP_MS]
    while (
        max_cell_count * windows[0] > QUIET_CELL * MAX_LINK_GAP_MS
        and windows[0] >= WINDOW_GROWTH_FACTOR
    ):
        windows.insert(0, windows[0] // WINDOW_GROWTH_FACTOR)
    return windows


def link_candidates(seeking: DataFrame, points: DataFrame, window_ms: int) -> DataFrame:
    """Find points reachable from each `seeking` row within the window, in its `is_later` direction.

    Each cell's `seeking` rows are split into blocks, which are added to the join key to limit skew.
    """
    cell_key = ["cell", "acft_id"]
    row_number = F.row_number().over(
        Window.partitionBy(*cell_key).orderBy("node", "is_later")
    )
    blocks = _assign_grid_cells(seeking, window_ms).withColumn(
        "block", F.floor(row_number / BLOCK_SIZE)
    )
    neighbours = (
        _assign_grid_cells(points, window_ms)
        .select(*cell_key, F.struct(*points.columns, "spilled").alias("other"))
        .join(blocks.select(*cell_key, "block").distinct(), cell_key)
    )

    offset_ms = millis_between("observed_at", "other.observed_at")
    gap_ms = F.abs(offset_ms)
    distance = great_circle_nm("lat", "lon", "other.lat", "other.lon")
    link_cost = (
        F.abs(distance - F.coalesce("gs", "other.gs", F.lit(0)) * gap_ms / HOUR_MS)
        + F.zeroifnull(F.abs(F.col("alt_baro") - F.col("other.alt_baro")))
        / LINK_COST_FEET_PER_NM
        + gap_ms / MINUTE_MS
    )
    for code_column in CODE_COLUMNS:
        link_cost += F.when(
            F.col(code_column) != F.col(f"other.{code_column}"), CODE_MISMATCH_COST
        ).otherwise(0)
    return (
        blocks.join(neighbours, [*cell_key, "block"])
        .filter(is_first_shared_cell("spilled", "other.spilled"))
        .filter(F.col("is_later") == (offset_ms > 0))
        .filter(
            gap_ms.between(1, window_ms) & (distance <= _max_link_distance_nm(gap_ms))
        )
        .filter("source_file <> other.source_file")
        .select(
            "node",
            "source_file",
            F.struct("other.node", "other.airframe_id").alias("other"),
            "is_later",
            link_cost.alias("misfit"),
        )
    )


def split_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each validated observation to a single airframe."""
    return assign_airframe_ids(read_observations(spark, data_dir))
