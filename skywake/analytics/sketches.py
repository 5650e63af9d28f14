"""Approximate aggregations using sketches, for queries that do not need exact results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.geo import cell_key, decode_cell_key, grid_cell
from skywake.functions.regions import region_of
from skywake.functions.time import activity_date, epoch_ms_to_timestamp
from skywake.plans.transform import (
    filter_airborne,
    read_observations,
    with_aircraft_type_and_region,
)
from skywake.sources.dataset import read_contacts
from skywake.sources.runs import write_run
from skywake.sources.scratch import new_scratch_path

# A sketch keeps 2^14 hashes: exact up to that many aircraft, with a 0.8% standard error beyond.
SKETCH_LOG_SIZE = 14

ALTITUDE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HOTSPOT_CELLS_PER_DEGREE = 4
MIN_HOTSPOT_SHARE = 0.005


def build_daily_sketches(contacts: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of aircraft IDs for each region and date.

    Unlike a HyperLogLog estimate, a theta sketch estimate does not depend on row order.
    """
    grouped = contacts.groupBy(
        region_of().alias("region"), activity_date(epoch_ms_to_timestamp("observed_ms"))
    )
    return grouped.agg(F.theta_sketch_agg("acft_id", SKETCH_LOG_SIZE).alias("sketch"))


def estimate_rolling_distinct_aircraft(
    sketches: DataFrame, **window_days: int
) -> DataFrame:
    """Estimate distinct aircraft per region and date over trailing windows, sized in days."""
    date_window = Window.partitionBy("region").orderBy(F.unix_date("activity_date"))
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    estimates = {
        name: F.theta_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(1 - days, 0))
        )
        for name, days in window_days.items()
    }
    return sketches.select("region", "activity_date", *alias_columns(**estimates))


def estimate_altitude_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate airborne altitude percentiles per region and aircraft class."""
    probabilities = list(ALTITUDE_QUANTILES.values())
    quantiles = F.percentile_approx(
        F.col("alt_baro").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    quantile_columns = {
        name: quantiles[index] for index, name in enumerate(ALTITUDE_QUANTILES)
    }
    return (
        with_aircraft_type_and_region(filter_airborne(observations))
        .filter(F.col("alt_baro").isNotNull())
        .groupBy("region", "aircraft_type")
        .agg(*alias_columns(observations=F.count("*"), **quantile_columns))
    )


def find_hotspot_cells(
    contacts: DataFrame, min_share: float = MIN_HOTSPOT_SHARE
) -> DataFrame:
    """Return the grid cells containing at least `min_share` of all contacts, with their counts.

    A frequent-items pass finds at most 2 / `min_share` candidates, with no false negatives. A
    second pass counts only those candidates, so neither pass needs a counter for every cell.
    """
    cells = contacts.select(
        cell_key(*grid_cell(HOTSPOT_CELLS_PER_DEGREE)).alias("cell")
    )
    frequent_items = cells.freqItems(["cell"], min_share / 2)
    candidates = frequent_items.select(F.explode("cell_freqItems").alias("cell"))
    return (
        cells.join(F.broadcast(candidates), "cell", "left_semi")
        .groupBy("cell")
        .agg(F.count("*").alias("contacts"))
        .filter(F.col("contacts") / contacts.agg(F.count("*")).scalar() >= min_share)
        .select(*decode_cell_key("cell"), "contacts")
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate daily and trailing-week distinct aircraft per region."""
    sketches = build_daily_sketches(read_contacts(spark, data_dir))
    stored_sketches = write_run(sketches, new_scratch_path(spark, "aircraft-sketches"))
    return estimate_rolling_distinct_aircraft(
        stored_sketches, aircraft_day=1, aircraft_week=7
    )


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a dataset's altitude percentiles per region and aircraft class."""
    return estimate_altitude_quantiles(read_observations(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells with the most contacts, including duplicates and on-ground rows."""
    return find_hotspot_cells(read_contacts(spark, data_dir))
