"""Update values left stale by insert-only loads: rates after late rows, and aircraft attributes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions.aircraft import aircraft_class
from skywake.operators import measures as M
from skywake.operators.running import with_preceding_aggregates
from skywake.operators.timeline import (
    SLICE_COLUMN,
    TRACK_TIMELINE,
    next_values,
    with_neighbours,
)
from skywake.plans.transform import OBSERVATION_KEY, read_observations, to_clean
from skywake.sources.dataset import read_contacts, read_table
from skywake.sources.runs import write_run
from skywake.sources.scratch import materialize, new_scratch_path
from skywake.sources.table import fits_broadcast
from skywake.warehouse.deliveries import build_warehouse_from_runs
from skywake.warehouse.star import FACT_KEY, Warehouse, to_facts

RATE_COLUMNS = ("climb_rate", "acceleration", "heading_change")
RATE_TOLERANCE = 1e-6

AIRCRAFT_ATTRIBUTES = ("registration", "type_code")


def repair_rates(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Update stale fact rates from `clean`, which holds the clean rows for the full history.

    Only keys and rates are compared, and only date partitions containing stale facts are
    rewritten. Returns the old and new rates of the updated facts.
    """
    old_names = {rate: f"old_{rate}" for rate in RATE_COLUMNS}

    def has_changed(rate: str) -> Column:
        exceeds_tolerance = F.abs(F.col(rate) - F.col(old_names[rate])) > RATE_TOLERANCE
        return (F.isnull(rate) != F.isnull(old_names[rate])) | exceeds_tolerance

    stored_facts = warehouse.facts.read()
    stale_facts = materialize(
        stored_facts.select(*FACT_KEY, *RATE_COLUMNS)
        .withColumnsRenamed(old_names)
        .join(to_facts(clean).select(*FACT_KEY, *RATE_COLUMNS), list(FACT_KEY))
        .filter(reduce(operator.or_, map(has_changed, RATE_COLUMNS)))
    )
    corrections = stale_facts.select(*FACT_KEY, *RATE_COLUMNS).distinct()
    if fits_broadcast(stale_facts):
        corrections = F.broadcast(corrections)
    warehouse.facts.upsert(
        stored_facts.drop(*RATE_COLUMNS).join(corrections, list(FACT_KEY))
    )
    warehouse.read().register_views()
    return stale_facts.select(*FACT_KEY, *old_names.values(), *RATE_COLUMNS)


def upsert_aircraft(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Upsert each aircraft's latest non-null registration and type, and reclassify all aircraft.

    Nulls never overwrite existing values. Returns the full dimension with each row's `outcome`.
    """
    latest_values = {
        name: M.latest(name, skip_nulls=True) for name in AIRCRAFT_ATTRIBUTES
    }
    incoming = M.aggregate_measures(
        observations, [F.col("acft_id").alias("aircraft_id")], latest_values
    )

    old_names = {
        name: f"old_{name}" for name in (*AIRCRAFT_ATTRIBUTES, "aircraft_type")
    }
    stored = (
        warehouse.aircraft.read()
        .withColumnsRenamed(old_names)
        .withColumn("stored", F.lit(True))
    )
    is_unchanged = reduce(
        operator.and_,
        [F.equal_null(name, old_name) for name, old_name in old_names.items()],
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        incoming.join(stored, "aircraft_id", "full")
        .withColumns(
            {name: F.coalesce(name, old_names[name]) for name in AIRCRAFT_ATTRIBUTES}
        )
        .withColumn("aircraft_type", aircraft_class())
        .select(*schemas.AIRCRAFT.names, "load_id", outcome.alias("outcome"))
    )
    warehouse.aircraft.replace(merged)
    warehouse.read().register_views()
    return merged.drop("load_id")


def build_attribute_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's registration and type.

    Nulls are forward-filled from the last non-null value. The current version has a null `valid_to`.
    """
    track = TRACK_TIMELINE.sliced(
        observations.select(*OBSERVATION_KEY, *AIRCRAFT_ATTRIBUTES)
    )
    previous_values = {
        f"earlier_{name}": M.latest(name, skip_nulls=True)
        for name in AIRCRAFT_ATTRIBUTES
    }

    def aggregate_preceding(df: DataFrame, measures: M.Measures) -> DataFrame:
        return with_preceding_aggregates(
            df, ["acft_id"], SLICE_COLUMN, ["observed_at"], measures
        )

    is_unchanged = reduce(
        operator.and_,
        [F.equal_null(name, f"earlier_{name}") for name in AIRCRAFT_ATTRIBUTES],
    )
    version_starts = materialize(
        aggregate_preceding(track, {**previous_values, "earlier_rows": M.count()})
        .withColumns(
            {name: F.coalesce(name, f"earlier_{name}") for name in AIRCRAFT_ATTRIBUTES}
        )
        .filter(F.isnull("earlier_rows") | ~is_unchanged)
        .select(track.columns)
    )
    versions = aggregate_preceding(version_starts, {"earlier_versions": M.count()})
    return with_neighbours(
        versions, lambda w: next_values(["observed_at"], w), ahead=1
    ).select(
        "acft_id",
        (F.zeroifnull("earlier_versions") + 1).alias("version_no"),
        *AIRCRAFT_ATTRIBUTES,
        F.col("observed_at").alias("valid_from"),
        F.col("next_observed_at").alias("valid_to"),
    )


def repair_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated runs in order, then repair rates invalidated by late-arriving rows."""
    warehouse = build_warehouse_from_runs(spark, data_dir)
    return repair_rates(warehouse, to_clean(read_contacts(spark, data_dir)))


def refresh_aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the stored aircraft dimension from the validated contacts."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(aircraft=read_table(spark, data_dir, "stored_aircraft"))
    return upsert_aircraft(warehouse, read_observations(spark, data_dir))


def aircraft_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of aircraft registrations and types."""
    versions = build_attribute_history(read_observations(spark, data_dir))
    return write_run(versions, new_scratch_path(spark, "aircraft-history"))
