"""Deduplicate validated contacts by aircraft and millisecond, and add motion metrics and labels."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import motion, alias_columns
from skywake.functions.aircraft import aircraft_class
from skywake.functions.regions import region_of
from skywake.functions.time import epoch_ms_to_timestamp
from skywake.operators.keys import (
    first_per_key,
    first_per_key_with_aggregates,
    without_crowds,
)
from skywake.operators.timeline import (
    SLICE_COLUMN,
    TRACK_TIMELINE,
    Timeline,
    with_previous,
)
from skywake.sources.dataset import read_contacts
from skywake.sources.runs import Run, RunStore
from skywake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

OBSERVATION_KEY = ("acft_id", "observed_at")

# Deduplication keeps the first contact per key in this sort order as the observation.
DEDUP_ORDER = ("snapshot_ms", "source_file", "contact_idx", "run_id")


class TransformReport(NamedTuple):
    """The clean run written by a transform and the number of validated rows read."""

    run: Run
    rows_read: int


def with_observed_at(contacts: DataFrame) -> DataFrame:
    """Replace `observed_ms` with `observed_at`, a timestamp with millisecond precision."""
    return contacts.withColumn(
        "observed_at", epoch_ms_to_timestamp("observed_ms")
    ).drop("observed_ms")


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Keep the earliest polled contact per aircraft and millisecond, with all its values."""
    return first_per_key(with_observed_at(contacts), OBSERVATION_KEY, DEDUP_ORDER)


def deduplicate_contacts_by_slice(contacts: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_contacts`, in one shuffle reused by later track windows."""
    return deduplicate_slices_with_aggregates(
        without_crowds(with_observed_at(contacts), OBSERVATION_KEY, DEDUP_ORDER)
    )


def deduplicate_slices_with_aggregates(
    contacts: DataFrame, **aggregates: Column
) -> DataFrame:
    """Deduplicate timestamped contacts by time slice, adding aggregates over each key's rows.

    There is no sort before the shuffle, so callers should reduce heavily duplicated keys first.
    """
    key_window = Window.partitionBy("acft_id", SLICE_COLUMN, "observed_at")
    columns = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    columns["_place"] = F.row_number().over(key_window.orderBy(*DEDUP_ORDER))
    return (
        TRACK_TIMELINE.partitioned(contacts)
        .withColumns(columns)
        .filter("_place = 1")
        .drop("_place")
    )


def filter_airborne(observations: DataFrame) -> DataFrame:
    """Keep rows where `on_ground` is false. An altitude of 0 alone does not exclude a row."""
    return observations.filter(~F.col("on_ground"))


def with_aircraft_type_and_region(observations: DataFrame) -> DataFrame:
    """Add `aircraft_type` and `region`, derived independently for each row."""
    return observations.withColumns(
        {"aircraft_type": aircraft_class(), "region": region_of()}
    )


def with_motion(
    observations: DataFrame, timeline: Timeline = TRACK_TIMELINE
) -> DataFrame:
    """Add `speed_mph`, plus the time delta and rates since the previous observation of any age."""
    lagged = with_previous(observations, motion.MOTION_INPUTS, timeline)
    return lagged.select(
        *observations.columns,
        *alias_columns(
            time_delta_s=motion.gap_seconds(),
            computed_climb_rate_fpm=motion.climb_rate(),
            acceleration_kts_per_s=motion.acceleration(),
            heading_change_deg=motion.heading_change(),
            speed_mph=motion.mph("gs"),
        ),
    )


def to_clean(contacts: DataFrame) -> DataFrame:
    """Clean validated contacts. Duplicates and input order do not affect the result."""
    return with_aircraft_type_and_region(
        with_motion(deduplicate_contacts_by_slice(contacts))
    ).select(schemas.CLEAN.names)


def transform(contacts: DataFrame, clean_runs: RunStore) -> TransformReport:
    """Write the clean rows as a new run, with each file sorted by aircraft and time."""
    run = clean_runs.write(to_clean(contacts).sortWithinPartitions(*OBSERVATION_KEY))
    report = TransformReport(run, contacts.count())
    log.info("transformed: %s", report)
    return report


def transform_folder(
    spark: SparkSession, validated_dir: str, clean_dir: str
) -> TransformReport:
    """Transform all validated runs into one new clean run."""
    contacts = RunStore(spark, validated_dir, schemas.CONTACT).read()
    return transform(contacts, RunStore(spark, clean_dir, schemas.CLEAN))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's validated contacts and deduplicate them into observations."""
    return deduplicate_contacts(read_contacts(spark, data_dir))


def transform_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the validated contacts and return the written run."""
    clean_runs = RunStore(spark, new_scratch_path(spark, "clean"), schemas.CLEAN)
    return clean_runs.read_run(
        transform(read_contacts(spark, data_dir), clean_runs).run
    )


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its lineage columns and contact count before deduplication."""
    contacts = with_observed_at(read_contacts(spark, data_dir))
    deduplicated = first_per_key_with_aggregates(
        contacts, OBSERVATION_KEY, DEDUP_ORDER, copies=F.count("*")
    )
    return deduplicated.select(*schemas.OBSERVATION.names, *DEDUP_ORDER, "copies")
