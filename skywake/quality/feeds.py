"""Feed health and coverage metrics."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.json_values import json_type
from skywake.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    epoch_ms,
    epoch_ms_to_timestamp,
    millis_between,
    period_index,
    period_start,
)
from skywake.operators.timeline import Timeline, with_previous
from skywake.plans.snapshots import audit_files, is_contact, parse_snapshots
from skywake.plans.validate import apply_validation_rules, is_rejected
from skywake.sources.dataset import DATASET_AS_OF, read_contacts, read_landed

# Captures the feed ID in a file name.
FEED_PATTERN = r"_(f[0-9]{4})"

MAX_POLL_GAP_MS = 150 * SECOND_MS


def extract_feed(file_name_column: str) -> Column:
    """Extract the feed ID from a file name column, defaulting to "unknown"."""
    feed = F.regexp_extract(file_name_column, FEED_PATTERN, 1)
    return F.coalesce(F.nullif(feed, F.lit("")), F.lit("unknown"))


def compute_hourly_reject_rates(
    landed_files: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the count and share of rejected contacts per landing hour and validation rule."""
    outcome_counts = (
        apply_validation_rules(landed_files, as_of)
        .filter(is_contact())
        .groupBy(period_start("landed_at", HOUR_MS).alias("hour_start"), "reasons")
        .count()
    )
    return (
        outcome_counts.withColumn(
            "contacts", F.sum("count").over(Window.partitionBy("hour_start"))
        )
        .filter(is_rejected())
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy("hour_start", "reason")
        .agg(*alias_columns(rejected=F.sum("count"), contacts=F.max("contacts")))
        .withColumn("share", F.col("rejected") / F.col("contacts"))
    )


def profile_json_keys(landed_files: DataFrame) -> DataFrame:
    """Count contacts and files per JSON key and type, with first and last landing times."""
    per_file_counts = (
        parse_snapshots(landed_files, "MAP<STRING, VARIANT>")
        .select("file_name", "landed_at", F.explode("ac").alias("contact"))
        .select(
            "file_name", "landed_at", F.explode("contact").alias("json_key", "value")
        )
        .groupBy(
            "json_key",
            json_type(F.col("value")).alias("json_type"),
            "file_name",
            "landed_at",
        )
        .count()
    )
    return per_file_counts.groupBy("json_key", "json_type").agg(
        *alias_columns(
            contacts=F.sum("count"),
            files=F.count("*"),
            first_landed_at=F.min("landed_at"),
            last_landed_at=F.max("landed_at"),
        )
    )


def find_feed_outages(
    file_audit: DataFrame,
    as_of: datetime | None = None,
    max_gap_ms: int = MAX_POLL_GAP_MS,
) -> DataFrame:
    """Find gaps over `max_gap_ms` between each feed's usable polls, ignoring future-dated polls."""
    poll_ms = F.col("snapshot_ms").try_cast("long")
    now_ms = epoch_ms(as_of or datetime.now(timezone.utc))
    polls = (
        file_audit.filter(poll_ms.between(epoch_ms(datetime.min), now_ms))
        .select(
            *alias_columns(
                feed=extract_feed("file_name"), polled_at=epoch_ms_to_timestamp(poll_ms)
            )
        )
        .distinct()
    )
    gaps = with_previous(polls, ["polled_at"], Timeline(("feed",), "polled_at")).select(
        "feed", *alias_columns(gap_start="previous_polled_at", gap_end="polled_at")
    )
    gaps_with_duration = gaps.withColumn(
        "gap_ms", millis_between("gap_start", "gap_end")
    )
    return gaps_with_duration.filter(F.col("gap_ms") > max_gap_ms)


def compute_feed_coverage(contacts: DataFrame) -> DataFrame:
    """Count each feed's distinct aircraft and its total and exclusive aircraft-minutes."""
    coverage = contacts.groupBy(
        period_index(epoch_ms_to_timestamp("observed_ms"), MINUTE_MS), "acft_id"
    ).agg(F.collect_set(extract_feed("source_file")).alias("feeds"))
    return (
        coverage.withColumn("is_sole", F.size("feeds") == 1)
        .withColumn("feed", F.explode("feeds"))
        .groupBy("feed")
        .agg(
            F.count_distinct("acft_id").alias("aircraft"),
            F.count("*").alias("covered_minutes"),
            F.count_if("is_sole").alias("sole_minutes"),
        )
        .withColumn("sole_share", F.col("sole_minutes") / F.col("covered_minutes"))
    )


def reject_rates_by_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Report hourly failure rates per validation rule to detect feed degradation."""
    return compute_hourly_reject_rates(read_landed(spark, data_dir), as_of)


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in landed contacts to detect schema drift."""
    return profile_json_keys(read_landed(spark, data_dir))


def feed_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Report the intervals in which a feed delivered no usable snapshot."""
    return find_feed_outages(audit_files(read_landed(spark, data_dir)), as_of)


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage that would be lost without each feed, to help decide which to keep."""
    return compute_feed_coverage(read_contacts(spark, data_dir))
