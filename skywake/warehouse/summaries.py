"""Analytical views of the stored warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.means import partial_mean_aggregates, merged_mean
from skywake.functions.time import activity_date
from skywake.operators.percentiles import exact_percentiles
from skywake.warehouse.load import read_star
from skywake.warehouse.reports import aggregate_with_aircraft_class
from skywake.warehouse.star import StarSchema

SPEED_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_daily_cube(star: StarSchema) -> DataFrame:
    """Build an activity cube by day, region and aircraft class. Rolled-up dimensions show "ALL"."""
    partial_aggregates = aggregate_with_aircraft_class(
        star.facts,
        star.aircraft,
        [activity_date(), "region"],
        facts=F.count("*"),
        max_speed=F.max("speed"),
        **partial_mean_aggregates("altitude"),
    )
    dimensions = ["activity_day", "region", "aircraft_type"]
    measures = {
        "facts": F.sum("facts"),
        "aircraft": F.count_distinct("aircraft_id"),
        "avg_altitude": merged_mean("altitude"),
        "max_speed": F.max("max_speed"),
    }
    return (
        partial_aggregates.withColumn(
            "activity_day", F.col("activity_date").cast("string")
        )
        .cube(*dimensions)
        .agg(*alias_columns(rolled_up=F.grouping_id().cast("int"), **measures))
        .fillna("ALL", dimensions)
        .select("rolled_up", *dimensions, *measures)
    )


def summarise_conus_vs_overseas(star: StarSchema) -> DataFrame:
    """Count facts and aircraft inside and outside CONUS, by day and aircraft class."""
    is_conus = F.col("region") == "CONUS"
    aircraft_days = aggregate_with_aircraft_class(
        star.facts,
        star.aircraft,
        [activity_date()],
        home=F.count_if(is_conus),
        away=F.count_if(~is_conus),
    )
    seen_in_conus = F.col("home") > 0
    seen_overseas = F.col("away") > 0
    return aircraft_days.groupBy("activity_date", "aircraft_type").agg(
        *alias_columns(
            conus_facts=F.sum("home"),
            overseas_facts=F.sum("away"),
            conus_aircraft=F.count_if(seen_in_conus),
            overseas_aircraft=F.count_if(seen_overseas),
            both_aircraft=F.count_if(seen_in_conus & seen_overseas),
            overseas_share=F.sum("away") / (F.sum("home") + F.sum("away")),
        )
    )


def compute_speed_percentiles(
    star: StarSchema, percentiles: Mapping[str, float] = SPEED_PERCENTILES
) -> DataFrame:
    """Compute exact airborne speed percentiles and the underlying fact count per aircraft class."""
    airborne_facts = star.facts_with_aircraft().filter(~F.col("on_ground"))
    speed_stats = exact_percentiles(
        airborne_facts, ["aircraft_type"], "speed", percentiles
    )
    return speed_stats.withColumnRenamed("group_size", "facts")


def activity_with_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored warehouse's temp views and query the denormalized activity view."""
    read_star(spark, data_dir).register_views()
    return spark.sql("""
        SELECT aircraft_id, observed_at, lat, lon, altitude, speed, climb_rate, region,
               registration, type_code, aircraft_type
        FROM activity_with_aircraft
        """)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored warehouse by day, region and aircraft class, with all subtotals."""
    return build_daily_cube(read_star(spark, data_dir))


def conus_vs_overseas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily CONUS and overseas activity in the stored warehouse."""
    return summarise_conus_vs_overseas(read_star(spark, data_dir))


def speed_distribution_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airborne speed percentiles per aircraft class from the stored warehouse."""
    return compute_speed_percentiles(read_star(spark, data_dir))
