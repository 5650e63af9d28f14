"""Traffic analytics based on spatial joins between observations and airspace polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.regions import region_of
from skywake.functions.time import activity_date
from skywake.operators.polygons import with_containing_polygons
from skywake.operators.timeline import with_previous
from skywake.plans.transform import OBSERVATION_KEY, read_observations
from skywake.sources.dataset import read_table


def compute_zone_occupancy(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Count daily observations, aircraft and entries in each zone's polygon and altitude range."""
    altitude = F.col("alt_baro")
    zones_at_altitude = F.filter(
        "containing",
        lambda zone: (zone.floor_ft.isNull() | (altitude >= zone.floor_ft))
        & (zone.ceiling_ft.isNull() | (altitude <= zone.ceiling_ft)),
    )
    zone_bounds = zones.select("zone_id", "floor_ft", "ceiling_ft", "vertices")
    with_zones = with_containing_polygons(observations, zone_bounds).select(
        *OBSERVATION_KEY, zones_at_altitude["zone_id"].alias("zones")
    )
    was_in_zone = F.array_contains("previous_zones", F.col("zone_id")).eqNullSafe(True)
    return (
        with_previous(with_zones, ["zones"])
        .withColumn("zone_id", F.explode("zones"))
        .groupBy("zone_id", activity_date())
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("acft_id").alias("aircraft"),
            F.count_if(~was_in_zone).alias("entries"),
        )
    )


def compare_region_assignments(observations: DataFrame, zones: DataFrame) -> DataFrame:
    """Count observations by bounding-box region and by the region of their lowest-id zone."""
    zones_with_region = zones.filter(F.col("filed_region").isNotNull())
    zone_region = F.coalesce(
        F.array_min("containing")["filed_region"], F.lit("unzoned")
    )
    return (
        with_containing_polygons(
            observations,
            zones_with_region.select("zone_id", "filed_region", "vertices"),
        )
        .groupBy(*alias_columns(box_region=region_of(), zone_region=zone_region))
        .agg(
            *alias_columns(
                observations=F.count("*"), aircraft=F.count_distinct("acft_id")
            )
        )
        .withColumn("agrees", F.col("box_region") == F.col("zone_region"))
    )


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and entry counts for each airspace zone."""
    zones = read_table(spark, data_dir, "boundary_zones")
    return compute_zone_occupancy(read_observations(spark, data_dir), zones)


def region_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between bounding-box and polygon region assignments."""
    zones = read_table(spark, data_dir, "boundary_zones")
    return compare_region_assignments(read_observations(spark, data_dir), zones)
