"""Build a route baseline per aircraft class and rank flights by their deviation from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import FLIGHT_KEY, flights, sessionize_flights
from skywake.functions import alias_columns
from skywake.functions.aircraft import aircraft_class
from skywake.functions.geo import cell_key, grid_cell
from skywake.operators import measures as M
from skywake.operators.running import with_group_position
from skywake.plans.transform import OBSERVATION_KEY, read_observations
from skywake.sources.runs import write_run
from skywake.sources.scratch import materialize, new_scratch_path

# Grid resolutions in cells per degree, fine to coarse. Larger deviations show up at more levels.
ROUTE_LEVELS = (4, 1, 0.25)

# Pseudocount for additive smoothing, so that unvisited cells have a non-zero probability.
PRIOR_AIRCRAFT_COUNT = 0.5

_CLASS_CELL_KEY = ["aircraft_type", "level", "cell"]


def aggregate_route_cells(observations: DataFrame) -> DataFrame:
    """Count each flight's `points` per `level` and `cell`, and add its aircraft class.

    The class is derived from the flight's latest non-null type code.
    """
    required_cols = (*OBSERVATION_KEY, "lat", "lon", "on_ground", "type_code")
    positions = materialize(observations.select(*required_cols))
    flight_classes = flights(
        positions, type_code=M.latest("type_code", skip_nulls=True)
    ).select(*FLIGHT_KEY, aircraft_class().alias("aircraft_type"))
    cells = F.array(*[cell_key(*grid_cell(resolution)) for resolution in ROUTE_LEVELS])
    return (
        sessionize_flights(positions)
        .select(*FLIGHT_KEY, F.posexplode(cells).alias("level", "cell"))
        .groupBy(*FLIGHT_KEY, "level", "cell")
        .agg(F.count("*").alias("points"))
        .join(flight_classes, list(FLIGHT_KEY))
    )


def build_route_baseline(cells: DataFrame) -> DataFrame:
    """Count distinct aircraft per class and cell (`visitors`) and per class (`fleet`).

    Counting aircraft rather than flights stops one aircraft from dominating its class's baseline.
    """
    aircraft_count = F.count_distinct("acft_id")
    fleet_sizes = cells.groupBy("aircraft_type").agg(aircraft_count.alias("fleet"))
    cell_counts = cells.groupBy(_CLASS_CELL_KEY).agg(aircraft_count.alias("visitors"))
    # Safe to broadcast: one row per class, and the lookup has only a few classes.
    return cell_counts.join(F.broadcast(fleet_sizes), "aircraft_type")


def rank_route_deviations(cells: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score the flights used to build `baseline` and rank them within their class.

    `score` is the mean surprisal, in bits, of a flight's positions given those of other aircraft
    in its class. `off_route_share` is the fraction of its observations in finest-level cells that
    none of those aircraft visited. `class_rank` is 1 for the most anomalous flight.
    """
    peer_count = F.col("visitors") - 1
    surprisal = -F.log2(
        (peer_count + PRIOR_AIRCRAFT_COUNT)
        / (F.col("fleet") - 1 + 2 * PRIOR_AIRCRAFT_COUNT)
    )
    fine_points = F.when(F.col("level") == 0, F.col("points"))
    aggregates = {
        "observations": F.sum(fine_points),
        "off_route_share": F.sum(fine_points * (peer_count == 0).cast("int"))
        / F.sum(fine_points),
        # Round so that floating-point summation order cannot break ties between flights.
        "score": F.round(F.sum(F.col("points") * surprisal) / F.sum("points"), 6),
    }
    scored = (
        cells.join(baseline, _CLASS_CELL_KEY)
        .groupBy(*FLIGHT_KEY, "aircraft_type")
        .agg(*alias_columns(**aggregates))
    )
    ranked = with_group_position(
        scored, ["aircraft_type"], [F.desc("score"), *FLIGHT_KEY]
    )
    return ranked.select(*scored.columns, (F.col("position") + 1).alias("class_rank"))


def find_unusual_routes(observations: DataFrame, model_dir: str) -> DataFrame:
    """Build the route baseline, write it as a run in `model_dir`, and rank every flight."""
    cells = materialize(aggregate_route_cells(observations))
    return rank_route_deviations(
        cells, write_run(build_route_baseline(cells), model_dir)
    )


def unusual_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the validated flights by deviation from their class's route baseline."""
    return find_unusual_routes(
        read_observations(spark, data_dir), new_scratch_path(spark, "routes")
    )
