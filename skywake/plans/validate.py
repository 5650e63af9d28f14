"""Validate contacts, writing accepted rows as a run and quarantining the rest with reasons."""

import logging
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import alias_columns
from skywake.functions.time import epoch_ms
from skywake.plans.snapshots import is_contact, is_first_row_of_file, unnest_snapshots
from skywake.session import run_concurrently
from skywake.sources.dataset import DATASET_AS_OF, read_landed
from skywake.sources.landing import deduplicate_files, read_landing_folder
from skywake.sources.runs import Run, RunStore
from skywake.sources.scratch import cached, new_scratch_path
from skywake.sources.table import Table, partition_by_run

log = logging.getLogger(__name__)

# A 24-bit aircraft address. Unlike $, \z rejects a trailing newline.
ADDRESS_PATTERN = r"\A[0-9a-f]{6}\z"


class ValidationStore:
    """Validation outputs in one folder: accepted runs, rejected contacts and a file audit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.validated = RunStore(spark, f"{path}/validated", schemas.CONTACT)
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            schemas.schema(schemas.CONTACT, reasons=schemas.STRING),
            ("source_file", "contact_idx"),
            partition_by_run(),
        )
        self.files = Table(
            spark,
            f"{path}/files",
            schemas.FILE_AUDIT,
            ("file_name",),
            partition_by_run(),
        )


class ValidationReport(NamedTuple):
    """The run written by a validation, with its file and contact counts."""

    run: Run
    files_ignored: int
    files_read: int
    files_failed: int
    contacts: int
    rejected: int
    accepted: int


def apply_validation_rules(
    landed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows of `unnest_snapshots` with `reasons`, a comma-separated list of failed rules.

    `reasons` is empty for a valid contact, and null on the placeholder for a file without contacts.
    Times after `as_of` are invalid; it defaults to the time of the query or micro-batch.
    """
    now_ms = F.lit(epoch_ms(as_of)) if as_of else F.unix_millis(F.current_timestamp())
    has_position = F.col("position_source").isNotNull()

    def fails(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    rules = {
        "null_id": F.col("acft_id").isNull(),
        "bad_id": ~F.col("acft_id").rlike(ADDRESS_PATTERN),
        "no_position": ~has_position,
        "bad_lat": has_position & fails(F.abs("lat") <= 90),
        "bad_lon": has_position & fails(F.abs("lon") <= 180),
        "bad_altitude": F.col("altitude_given") & F.col("alt_baro").isNull(),
        "bad_speed": F.col("speed_given") & fails(F.col("gs") >= 0),
        "bad_time": fails((F.col("observed_ms") > 0) & ~F.isnan("observed_ms")),
        "future_time": F.col("observed_ms") > now_ms,
    }
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, code) for code, is_violated in rules.items()]
    )
    return unnest_snapshots(landed).withColumn("reasons", F.when(is_contact(), reasons))


def is_accepted() -> Column:
    """Whether a row of `apply_validation_rules` is a valid contact."""
    return F.col("reasons") == ""


def is_rejected() -> Column:
    """Whether a row of `apply_validation_rules` is a contact that fails a rule."""
    return F.col("reasons") != ""


def compute_validation_counts(checked: DataFrame) -> DataFrame:
    """Return one row with the file and contact counts for a `ValidationReport`."""
    status = F.col("status")
    count_columns = ("contacts", "rejected", "accepted")
    file_stats = checked.groupBy("file_name").agg(
        *alias_columns(
            is_ignored=F.bool_or(status == "ignored"),
            is_read=F.bool_or(status == "read"),
            contacts=F.count("contact_idx"),
            rejected=F.count_if(is_rejected()),
            accepted=F.count_if(is_accepted()),
        )
    )
    return file_stats.agg(
        *alias_columns(
            files_ignored=F.count_if("is_ignored"),
            files_read=F.count_if("is_read"),
            files_failed=F.count_if(~F.col("is_ignored") & ~F.col("is_read")),
            **{name: F.zeroifnull(F.sum(name)) for name in count_columns},
        )
    )


def write_validation_run(
    checked: DataFrame, store: ValidationStore, label: str | None = None
) -> ValidationReport:
    """Write the output of `apply_validation_rules` as one run. The caller should cache it first.

    Retrying with the same `label` completes the existing run instead of creating another.
    """
    run = store.validated.write(checked.filter(is_accepted()), label)
    with_run_id = checked.withColumn("run_id", F.lit(run.run_id))
    counts, *_ = run_concurrently(
        checked.sparkSession,
        lambda: compute_validation_counts(checked).first(),
        lambda: store.quarantine.add_partition(
            run.run_id, with_run_id.filter(is_rejected())
        ),
        lambda: store.files.add_partition(
            run.run_id, deduplicate_files(with_run_id.filter(is_first_row_of_file()))
        ),
    )
    report = ValidationReport(run, **counts.asDict())
    log.info("validated: %s", report)
    return report


def validate(
    landed: DataFrame, store: ValidationStore, as_of: datetime | None = None
) -> ValidationReport:
    """Validate landed files against a fixed `as_of` time (default: now), parsing each file once."""
    with cached(
        apply_validation_rules(landed, as_of or datetime.now(timezone.utc))
    ) as checked:
        return write_validation_run(checked, store)


def validate_folder(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
) -> ValidationReport:
    """Validate a landing folder into `validated/`, `quarantine/` and `files/` in `output_dir`."""
    landed = read_landing_folder(spark, landing_dir)
    return validate(landed, ValidationStore(spark, output_dir), as_of)


def reprocess_future_contacts(
    store: ValidationStore, as_of: datetime | None = None
) -> Run:
    """Move contacts rejected only for a future timestamp, now past, into a new validated run.

    The run is written before the quarantine is updated, so a failure in between loses no data: a
    retry writes the same contacts again, and cleaning deduplicates them.
    """
    now_ms = epoch_ms(as_of or datetime.now(timezone.utc))
    is_eligible = (F.col("reasons") == "future_time") & (F.col("observed_ms") <= now_ms)
    eligible_contacts = store.quarantine.read().filter(is_eligible)
    run = store.validated.write(eligible_contacts)
    if run.rows:
        affected_partitions = store.quarantine.partitions_of(eligible_contacts)
        store.quarantine.replace(
            store.quarantine.read(affected_partitions).filter(~is_eligible),
            affected_partitions,
        )
    log.info("readmitted: %s", run)
    return run


def _validate_dataset(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[ValidationStore, ValidationReport]:
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    return store, validate(read_landed(spark, data_dir), store, as_of)


def validate_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Validate the landed files and return the run of accepted contacts."""
    store, report = _validate_dataset(spark, data_dir, as_of)
    return store.validated.read_run(report.run)


def rejected_contacts(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Validate the landed files and return the quarantined contacts with all rejection reasons."""
    store, _ = _validate_dataset(spark, data_dir, as_of)
    return store.quarantine.read().select(
        "source_file", "contact_idx", "acft_id", "reasons"
    )


def readmit_future_contacts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DATASET_AS_OF,
    wait: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Validate the landed files and return quarantined contacts that become valid after `wait`."""
    store, _ = _validate_dataset(spark, data_dir, as_of)
    return store.validated.read_run(reprocess_future_contacts(store, as_of + wait))
