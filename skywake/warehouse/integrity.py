"""Pre-load integrity checks for duplicate fact keys and orphaned foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.operators import measures as M
from skywake.plans.transform import with_observed_at
from skywake.sources.dataset import read_contacts
from skywake.warehouse.load import read_loaded_star, read_star
from skywake.warehouse.star import FACT_KEY, StarSchema


def find_key_conflicts(contacts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the fact keys that would have duplicates if validated contacts were appended as is.

    `variants` counts the distinct value combinations among a key's contacts. If it is 1, the fact
    is the same whichever duplicate is kept.
    """
    values = F.struct("lat", "lon", "alt_baro", "gs", "heading", "on_ground")
    incoming = with_observed_at(contacts).select(
        "observed_at", *alias_columns(aircraft_id="acft_id", variant=values)
    )
    is_stored = F.isnull("variant")
    return (
        incoming.unionByName(stored_facts.select(*FACT_KEY), allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            F.count_if(is_stored).alias("stored_rows"),
            F.count_if(~is_stored).alias("incoming_rows"),
            F.count_distinct("variant").alias("variants"),
        )
        .filter("stored_rows + incoming_rows > 1")
    )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return aircraft and region keys referenced by facts but missing from their dimensions."""
    measures = {
        "facts": M.count(),
        "first_at": M.least("observed_at"),
        "last_at": M.greatest("observed_at"),
    }
    foreign_keys = M.aggregate_measures(
        star.facts, ["aircraft_id", "region"], measures
    ).unpivot(
        list(measures),
        alias_columns(aircraft="aircraft_id", location="region"),
        "dimension",
        "missing_value",
    )
    dimension_keys = star.aircraft.select(
        *alias_columns(dimension=F.lit("aircraft"), missing_value="aircraft_id")
    )
    dimension_keys = dimension_keys.union(
        star.locations.select(F.lit("location"), "region")
    )
    totals = foreign_keys.groupBy(dimension_keys.columns).agg(
        *M.aggregate_columns(measures)
    )
    return totals.join(dimension_keys, dimension_keys.columns, "left_anti")


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the union of the validated contacts and stored facts."""
    return find_key_conflicts(
        read_contacts(spark, data_dir), read_star(spark, data_dir).facts
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the post-load facts that are missing from the stored dimensions."""
    stored = read_star(spark, data_dir)
    loaded = read_loaded_star(spark, data_dir)
    return find_orphan_keys(StarSchema(stored.aircraft, stored.locations, loaded.facts))
