"""The three standard warehouse reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import ColumnOrName, alias_columns
from skywake.functions.means import partial_mean_aggregates, merged_mean
from skywake.session import run_concurrently
from skywake.sources.runs import write_run
from skywake.warehouse.load import read_loaded_star
from skywake.warehouse.star import StarSchema


def aggregate_with_aircraft_class(
    facts: DataFrame,
    aircraft: DataFrame,
    group_keys: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate facts by aircraft and `group_keys`, then join the class from the dimension.

    Aggregating before the join shuffles only a few rows per aircraft, regardless of its fact count.
    Facts with no matching aircraft in the dimension are dropped.
    """
    subtotals = facts.groupBy("aircraft_id", *group_keys).agg(
        *alias_columns(**aggregates)
    )
    return subtotals.join(
        aircraft.select("aircraft_id", "aircraft_type"), "aircraft_id"
    )


def aircraft_by_class(star: StarSchema) -> DataFrame:
    """Count the aircraft in each class, including those with no facts."""
    return star.aircraft.groupBy("aircraft_type").agg(
        F.count("*").alias("aircraft_count")
    )


def altitude_by_region(star: StarSchema) -> DataFrame:
    """Return the mean altitude in feet per region. On-ground observations count as 0."""
    return star.facts.groupBy("region").agg(F.avg("altitude").alias("avg_altitude"))


def speed_by_class(star: StarSchema) -> DataFrame:
    """Return the minimum, maximum and mean speed in mph per class in the aircraft dimension."""
    min_max = {"min_speed": F.min("speed"), "max_speed": F.max("speed")}
    speeds = aggregate_with_aircraft_class(
        star.facts, star.aircraft, [], **min_max, **partial_mean_aggregates("speed")
    )
    return speeds.groupBy("aircraft_type").agg(
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
        merged_mean("speed").alias("avg_speed"),
    )


REPORTS = {
    "aircraft_by_class": aircraft_by_class,
    "altitude_by_region": altitude_by_region,
    "speed_by_class": speed_by_class,
}


def write_reports(star: StarSchema, reports_dir: str) -> dict[str, DataFrame]:
    """Write each report as a new run under `<reports_dir>/<name>` and return them keyed by name."""
    write_tasks = [
        partial(write_run, build_report(star), f"{reports_dir}/{name}")
        for name, build_report in REPORTS.items()
    ]
    return dict(zip(REPORTS, run_concurrently(star.facts.sparkSession, *write_tasks)))


def report_aircraft_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per class across the stored warehouse and validated contacts."""
    return aircraft_by_class(read_loaded_star(spark, data_dir))


def report_altitude_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean altitude per region across the stored warehouse and validated contacts."""
    return altitude_by_region(read_loaded_star(spark, data_dir))


def report_speed_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed range and mean per class across the stored warehouse and validated contacts."""
    return speed_by_class(read_loaded_star(spark, data_dir))
