"""Route similarity search based on the grid cells that flights visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import FLIGHT_KEY, sessionize_flights
from skywake.functions import alias_columns
from skywake.functions.geo import cell_key, grid_cell
from skywake.operators.similarity import find_best_matches
from skywake.plans.transform import read_observations
from skywake.sources.scratch import materialize

ROUTE_CELLS_PER_DEGREE = 4
MIN_ROUTE_CELLS = 5

MIN_SIMILARITY = 0.5


def build_routes(observations: DataFrame) -> DataFrame:
    """Build each flight's route as a sorted `cells` array, bounded by the grid size (~1M cells)."""
    cell = cell_key(*grid_cell(ROUTE_CELLS_PER_DEGREE)).alias("cell")
    # Sessionization reads its input twice; materialize to avoid deduplicating contacts twice.
    points = materialize(
        observations.select("acft_id", "observed_at", "on_ground", cell)
    )
    by_flight = sessionize_flights(points).groupBy(*FLIGHT_KEY)
    return by_flight.agg(F.sort_array(F.collect_set("cell")).alias("cells"))


def find_similar_flights(flight_routes: DataFrame) -> DataFrame:
    """Match each flight covering at least five cells to a similar flight by another aircraft.

    Uses the Jaccard similarity of the cell sets. The search is approximate: if the best possible
    match scores at least 0.6, the returned match is almost always within 0.1 of it. Match columns
    are null if no match of at least 0.5 is found. Identical routes are deduplicated before the
    search.
    """
    route_id = F.unhex(F.sha2(F.col("cells").cast("string"), 224))
    eligible_flights = materialize(
        flight_routes.filter(F.size("cells") >= MIN_ROUTE_CELLS).withColumn(
            "id", route_id
        )
    )
    flight_key = F.struct(*FLIGHT_KEY)
    sole_aircraft_id = F.when(
        F.col("low.acft_id") == F.col("high.acft_id"), F.col("low.acft_id")
    )
    distinct_routes = materialize(
        eligible_flights.groupBy("id")
        .agg(
            *alias_columns(
                tokens=F.first("cells"), low=F.min(flight_key), high=F.max(flight_key)
            )
        )
        .withColumn("owner", sole_aircraft_id)
    )
    matches = find_best_matches(distinct_routes, MIN_SIMILARITY).join(
        distinct_routes.select(F.col("id").alias("match_id"), "low", "high"), "match_id"
    )
    matched_flight = F.when(
        F.col("low.acft_id") != F.col("acft_id"), F.col("low")
    ).otherwise(F.col("high"))
    return eligible_flights.join(matches, "id", "left").select(
        *FLIGHT_KEY,
        *alias_columns(
            match_acft_id=matched_flight["acft_id"],
            match_started_at=matched_flight["started_at"],
        ),
        "similarity",
    )


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each validated flight to another aircraft's flight with a similar route."""
    return find_similar_flights(build_routes(read_observations(spark, data_dir)))
