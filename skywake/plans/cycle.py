"""End-to-end batch pipeline: validate, clean, load and report."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions.regions import region_of
from skywake.plans.transform import (
    TransformReport,
    deduplicate_contacts,
    transform,
    with_observed_at,
)
from skywake.plans.validate import (
    ValidationReport,
    ValidationStore,
    apply_validation_rules,
    is_accepted,
    validate,
    compute_validation_counts,
)
from skywake.sources.dataset import DATASET_AS_OF, read_contacts, read_landed
from skywake.sources.landing import read_landing_folder
from skywake.sources.runs import RunStore
from skywake.sources.scratch import materialize, new_scratch_path
from skywake.warehouse.load import copy_stored_warehouse, read_star
from skywake.warehouse.reports import write_reports
from skywake.warehouse.star import FACT_KEY, LoadReport, StarSchema, Warehouse


class CycleReport(NamedTuple):
    """Per-stage reports for one batch cycle."""

    validation: ValidationReport
    transform: TransformReport
    load: LoadReport


class BatchCycle:
    """Recurring warehouse batch job. Runs and reports are stored alongside the three tables.

    A failed stage raises, so downstream stages do not start. Reruns are always safe: runs are
    written atomically, cleaning deduplicates contacts, and loading skips existing keys.
    """

    def __init__(self, warehouse: Warehouse, archive: DataFrame | None = None):
        """`archive` holds earlier validated runs stored elsewhere, such as compacted runs."""
        self.warehouse = warehouse
        self.archive = archive
        self.store = ValidationStore(warehouse.spark, warehouse.path)
        self.clean_runs = RunStore(
            warehouse.spark, f"{warehouse.path}/clean", schemas.CLEAN
        )

    def run(self, landed: DataFrame, as_of: datetime | None = None) -> CycleReport:
        """Validate landed files, clean them with all history, load new rows, and write reports."""
        validation_report = validate(landed, self.store, as_of)
        history = self.store.validated.read()
        if self.archive is not None:
            history = history.unionByName(self.archive.select(history.columns))
        is_withdrawn = F.col("run_id").isin(list(self.warehouse.withdrawals()))
        transform_report = transform(history.filter(~is_withdrawn), self.clean_runs)
        load_report = self.warehouse.load(
            self.clean_runs.read([transform_report.run.run_id])
        )
        star = self.warehouse.read()
        star.register_views()
        write_reports(star, f"{self.warehouse.path}/reports")
        return CycleReport(validation_report, transform_report, load_report)


def run_cycle(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    as_of: datetime | None = None,
) -> CycleReport:
    """Run the batch cycle on a landing folder, updating the warehouse and its reports."""
    cycle = BatchCycle(Warehouse(spark, warehouse_dir))
    return cycle.run(read_landing_folder(spark, landing_dir), as_of)


def preview_cycle(
    landed: DataFrame, star: StarSchema, as_of: datetime | None = None
) -> DataFrame:
    """Dry-run the cycle and return one row of input, dropped and added counts for all stages."""
    required_columns = "file_name status reasons source_file contact_idx snapshot_ms acft_id observed_ms"
    checked = apply_validation_rules(landed, as_of).select(
        *required_columns.split(), region_of().alias("region")
    )
    checked = materialize(checked)
    accepted = checked.filter(is_accepted()).withColumn("run_id", F.lit("preview"))
    clean = deduplicate_contacts(accepted).withColumnRenamed("acft_id", "aircraft_id")

    def find_new_keys(table: DataFrame, *key_columns: str) -> DataFrame:
        return (
            clean.select(*key_columns)
            .distinct()
            .join(table, list(key_columns), "left_anti")
        )

    stage_outputs = {
        "clean_rows": clean,
        "facts_added": find_new_keys(star.facts, *FACT_KEY),
        "aircraft_added": find_new_keys(star.aircraft, "aircraft_id"),
        "regions_added": find_new_keys(star.locations, "region"),
    }
    row_counts = {
        name: df.agg(F.count("*")).scalar() for name, df in stage_outputs.items()
    }
    return compute_validation_counts(checked).withColumns(row_counts)


def raw_to_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Run the cycle on an empty warehouse and return its facts joined to the aircraft dimension."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    BatchCycle(warehouse).run(read_landed(spark, data_dir), as_of)
    return warehouse.read().facts_with_aircraft()


def refresh_from_new_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Run the cycle on a copy of the stored warehouse and return the facts added by new files."""
    cycle = BatchCycle(
        copy_stored_warehouse(spark, data_dir), read_contacts(spark, data_dir)
    )
    report = cycle.run(read_landed(spark, data_dir), as_of)

    new_contacts = with_observed_at(
        cycle.store.validated.read_run(report.validation.run)
    )
    new_keys = new_contacts.withColumnRenamed("acft_id", "aircraft_id").select(
        *FACT_KEY
    )
    added_facts = cycle.warehouse.facts.read().filter(
        F.col("load_id") == report.transform.run.run_id
    )
    return added_facts.join(new_keys, list(FACT_KEY), "left_semi").select(
        schemas.FACT.names
    )


def stage_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Reconcile the landed files with the rows that they would add to the stored warehouse."""
    return preview_cycle(
        read_landed(spark, data_dir), read_star(spark, data_dir), as_of
    )
