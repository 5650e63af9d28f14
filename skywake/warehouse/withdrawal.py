"""Roll back a faulty validated run from a warehouse."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.plans.transform import DEDUP_ORDER, to_clean, transform, with_observed_at
from skywake.sources.dataset import read_contacts
from skywake.sources.runs import RunStore
from skywake.sources.scratch import materialize, new_scratch_path
from skywake.warehouse.deliveries import track_history
from skywake.warehouse.maintenance import RATE_TOLERANCE
from skywake.warehouse.star import FACT_KEY, Warehouse, to_aircraft_dimension, to_facts

# Default run ID for the `withdraw_run` dataset job.
DATASET_FAULTY_RUN = "20240123T001021Z"

_FACT_VALUE_FIELDS = [field for field in schemas.FACT if field.name not in FACT_KEY]


def withdraw(warehouse: Warehouse, contacts: DataFrame, run_id: str) -> DataFrame:
    """Roll back `run_id`, leaving the tables as if only the other runs in `contacts` were loaded.

    Returns the changed facts with an `outcome` column: old values for deletes, new values for
    updates. Only the run's aircraft are reprocessed, and only changed date partitions are
    rewritten. Seed rows are preserved. Every step diffs before writing, so the operation is
    idempotent and safe to retry after an interruption.
    """
    faulty_contacts = with_observed_at(contacts.filter(F.col("run_id") == run_id))
    affected_ids = materialize(faulty_contacts.select("acft_id").distinct())
    if not affected_ids.isEmpty():
        warehouse.record_withdrawal(run_id)
    already_withdrawn = list(warehouse.withdrawals().keys() - {run_id})
    tracks = contacts.filter(~F.col("run_id").isin(already_withdrawn)).join(
        affected_ids, "acft_id", "left_semi"
    )
    remaining_contacts = tracks.filter(F.col("run_id") != run_id)

    changes = materialize(
        _find_changed_facts(
            warehouse, faulty_contacts, remaining_contacts, affected_ids
        )
    )
    updated_facts = changes.filter("outcome = 'updated'")
    warehouse.insert_regions(updated_facts)
    warehouse.facts.upsert(updated_facts, remove=changes.filter("outcome = 'deleted'"))
    _repair_aircraft_dimension(warehouse, with_observed_at(tracks), run_id)
    loaded_regions = warehouse.locations.read().filter(F.isnotnull("load_id"))
    unreferenced_regions = loaded_regions.join(
        _distinct_fact_values(warehouse, "region"), "region", "left_anti"
    )
    warehouse.locations.upsert(
        unreferenced_regions.limit(0), remove=unreferenced_regions
    )
    history = track_history(warehouse)
    history.forget(run_id, history.dates_of(faulty_contacts))

    warehouse.verify()
    warehouse.register_views()
    return changes.drop("load_id")


def _distinct_fact_values(warehouse: Warehouse, col_name: str) -> DataFrame:
    return warehouse.facts.read().select(col_name).distinct()


def _find_changed_facts(
    warehouse: Warehouse,
    faulty_contacts: DataFrame,
    remaining_contacts: DataFrame,
    affected_ids: DataFrame,
) -> DataFrame:
    def field_differs(name: str, is_double: bool) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        is_close = F.abs(old - new) <= RATE_TOLERANCE if is_double else F.lit(False)
        return ~(old.eqNullSafe(new) | is_close.eqNullSafe(True))

    key_cols = list(FACT_KEY)
    value_struct = F.struct(*(field.name for field in _FACT_VALUE_FIELDS))
    stored_facts = (
        warehouse.facts.read()
        .filter(F.isnotnull("load_id"))
        .join(affected_ids.toDF("aircraft_id"), "aircraft_id", "left_semi")
    )
    faulty_keys = (
        faulty_contacts.select("acft_id", "observed_at", F.lit(True))
        .toDF(*key_cols, "held")
        .distinct()
    )
    is_changed = reduce(
        operator.or_,
        (
            field_differs(f.name, f.dataType == schemas.DOUBLE)
            for f in _FACT_VALUE_FIELDS
        ),
    )
    is_unmatched = F.isnull("new")
    return (
        stored_facts.select(*key_cols, "load_id", value_struct.alias("old"))
        .join(
            to_facts(to_clean(remaining_contacts)).select(
                *key_cols, value_struct.alias("new")
            ),
            key_cols,
            "left",
        )
        .join(faulty_keys, key_cols, "left")
        .filter(F.when(is_unmatched, F.col("held")).otherwise(is_changed))
        .withColumn("outcome", F.when(is_unmatched, "deleted").otherwise("updated"))
        .withColumns(
            {
                field.name: F.coalesce("new", "old")[field.name]
                for field in _FACT_VALUE_FIELDS
            }
        )
        .select(*schemas.FACT.names, "load_id", "outcome")
    )


def _repair_aircraft_dimension(
    warehouse: Warehouse, tracks: DataFrame, run_id: str
) -> None:
    """Rebuild the rows of aircraft first seen in the run, and delete aircraft with no facts left."""
    order_by = ("observed_at", *DEDUP_ORDER)
    first_runs = to_aircraft_dimension(tracks, order_by, "run_id").select(
        "aircraft_id", "run_id"
    )
    stored_aircraft = (
        warehouse.aircraft.read()
        .filter(F.isnotnull("load_id"))
        .join(first_runs, "aircraft_id")
    )
    referenced_ids = _distinct_fact_values(warehouse, "aircraft_id")
    to_rebuild = stored_aircraft.filter(F.col("run_id") == run_id).join(
        referenced_ids, "aircraft_id", "left_semi"
    )
    corrected = to_aircraft_dimension(
        tracks.filter(F.col("run_id") != run_id), order_by
    ).join(to_rebuild.select("aircraft_id", "load_id"), "aircraft_id")
    warehouse.aircraft.upsert(
        corrected.subtract(warehouse.aircraft.read()),
        remove=stored_aircraft.join(referenced_ids, "aircraft_id", "left_anti"),
    )


def withdraw_from_folder(
    spark: SparkSession, validated_dir: str, warehouse_dir: str, run_id: str
) -> DataFrame:
    """Withdraw a validated run from a warehouse and exclude it from later transforms."""
    run_store = RunStore(spark, validated_dir, schemas.CONTACT)
    faulty_run_ids = [run_id] if run_store.holds(run_id) else []
    if faulty_run_ids:
        run_store.withdraw(run_id)
    return withdraw(
        Warehouse(spark, warehouse_dir),
        run_store.read(run_store.run_ids() + faulty_run_ids),
        run_id,
    )


def withdraw_run(
    spark: SparkSession, data_dir: str, run_id: str = DATASET_FAULTY_RUN
) -> DataFrame:
    """Load all validated runs, withdraw `run_id`, and return the deleted and updated facts."""
    contacts = read_contacts(spark, data_dir)
    clean_runs = RunStore(spark, new_scratch_path(spark, "clean"), schemas.CLEAN)
    transform(contacts, clean_runs)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(clean_runs.read())
    return withdraw(warehouse, contacts, run_id)
