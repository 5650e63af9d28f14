"""Traffic aggregations by region, grid cell and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import motion, alias_columns
from skywake.functions.geo import grid_cell
from skywake.functions.means import partial_mean_aggregates, merged_mean
from skywake.functions.regions import region_of
from skywake.functions.time import activity_date
from skywake.operators.timeline import with_previous_within_gap
from skywake.plans.transform import (
    filter_airborne,
    read_observations,
    with_aircraft_type_and_region,
)
from skywake.sources.scratch import materialize

# Grid cells per degree at each zoom level.
ZOOM_LEVELS = (1, 4, 16)

# The baseline is the mean daily count over the preceding BASELINE_DAYS. A surge is a count of at
# least SURGE_FACTOR times the baseline and at least SURGE_MARGIN above it.
BASELINE_DAYS = 7
SURGE_FACTOR = 2
SURGE_MARGIN = 3


def summarise_presence_by_region(observations: DataFrame) -> DataFrame:
    """Return the observation count and first and last timestamps per aircraft and region."""
    return observations.groupBy("acft_id", region_of().alias("region")).agg(
        F.count("*").alias("observations"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def build_density_grid(
    observations: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate airborne observations, distinct aircraft and mean altitude per cell and zoom."""
    cells = [
        F.struct(F.lit(zoom).alias("cells_per_degree"), *grid_cell(zoom))
        for zoom in levels
    ]
    per_aircraft = (
        filter_airborne(observations)
        .select("acft_id", "alt_baro", F.inline(F.array(*cells)))
        .groupBy("cells_per_degree", "cell_lat", "cell_lon", "acft_id")
        .agg(
            *alias_columns(
                observations=F.count("*"), **partial_mean_aggregates("alt_baro")
            )
        )
    )
    return per_aircraft.groupBy("cells_per_degree", "cell_lat", "cell_lon").agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("aircraft"),
        merged_mean("alt_baro").alias("avg_altitude"),
    )


def rank_aircraft_by_flight_time(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top aircraft by flight time per region, breaking ties by lowest `acft_id`.

    Spark keeps only `top_n` rows per region in each partition before the ranking shuffle.
    """
    rank_window = Window.partitionBy("region").orderBy(F.desc("airborne_ms"), "acft_id")
    return (
        with_previous_within_gap(
            observations, ["observed_at", "on_ground"], MAX_FLIGHT_GAP_MS
        )
        .filter("NOT on_ground AND NOT previous_on_ground")
        .groupBy(region_of().alias("region"), "acft_id")
        .agg(F.sum(motion.gap_ms()).alias("airborne_ms"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("region", "place", "acft_id", "airborne_ms")
    )


def detect_traffic_surges(observations: DataFrame) -> DataFrame:
    """Compare daily airborne aircraft counts per region and class with the prior week's mean."""
    group_keys = ["region", "aircraft_type"]
    daily_counts = materialize(
        with_aircraft_type_and_region(filter_airborne(observations))
        .groupBy(*group_keys, activity_date())
        .agg(F.count_distinct("acft_id").alias("aircraft"))
    )
    all_dates = daily_counts.agg(
        F.sequence(F.min("activity_date"), F.max("activity_date"))
    ).scalar()
    date_spine = (
        daily_counts.select(group_keys)
        .distinct()
        .withColumn("activity_date", F.explode(all_dates))
    )

    date_window = Window.partitionBy(group_keys).orderBy("activity_date")
    baseline_window = date_window.rowsBetween(-BASELINE_DAYS, -1)
    has_baseline = F.count("*").over(baseline_window) == BASELINE_DAYS
    aircraft_count = F.col("aircraft")
    baseline = F.col("baseline")
    is_surge = (aircraft_count >= SURGE_FACTOR * baseline) & (
        aircraft_count >= baseline + SURGE_MARGIN
    )
    return (
        date_spine.join(daily_counts, date_spine.columns, "left")
        .fillna({"aircraft": 0})
        .withColumn(
            "baseline", F.when(has_baseline, F.avg("aircraft").over(baseline_window))
        )
        .withColumn("is_surge", is_surge.eqNullSafe(True))
    )


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation to a world region and summarise aircraft presence per region."""
    return summarise_presence_by_region(read_observations(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of validated traffic at three zoom levels."""
    return build_density_grid(read_observations(spark, data_dir))


def top_aircraft_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aircraft by flight time in each region."""
    return rank_aircraft_by_flight_time(read_observations(spark, data_dir))


def activity_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually high airborne aircraft counts per region and class."""
    return detect_traffic_surges(read_observations(spark, data_dir))
