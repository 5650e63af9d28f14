"""Load clean runs into the star schema, or preview the result of a load without writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import alias_columns
from skywake.functions.motion import mph
from skywake.functions.regions import region_of
from skywake.plans.transform import (
    DEDUP_ORDER,
    read_observations,
    deduplicate_contacts,
    transform,
    with_aircraft_type_and_region,
    with_observed_at,
)
from skywake.sources.dataset import read_contacts, read_table
from skywake.sources.runs import RunStore, next_run_id
from skywake.sources.scratch import new_scratch_path
from skywake.warehouse.star import (
    FACT_KEY,
    LoadReport,
    StarSchema,
    Warehouse,
    to_aircraft_dimension,
)

# An aircraft's first contact in this order is its first observation, so no deduplication is needed.
_FIRST_CONTACT_ORDER = ("observed_at", *DEDUP_ORDER)


def load_folder(spark: SparkSession, clean_dir: str, warehouse_dir: str) -> LoadReport:
    """Load all clean runs into a warehouse, creating it if needed. The load is idempotent.

    Skips clean runs that predate the latest withdrawal, as they may contain withdrawn rows.
    Registers the three tables as session views.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    runs = RunStore(spark, clean_dir, schemas.CLEAN)
    cutoff_id = max(warehouse.withdrawals().values(), default="")
    report = warehouse.load(
        runs.read([run_id for run_id in runs.run_ids() if run_id > cutoff_id])
    )
    warehouse.read().register_views()
    return report


def resume_load(warehouse: Warehouse, clean_runs: RunStore) -> DataFrame:
    """Resume a possibly interrupted load, verify the tables and return a summary.

    The summary has one row per date and region. `facts_added` counts facts inserted by any load,
    before or after the interruption, and excludes those the warehouse was created with.
    """
    warehouse.load(clean_runs.read())
    warehouse.verify()
    aggregates = alias_columns(
        facts=F.count("*"),
        aircraft=F.count_distinct("aircraft_id"),
        facts_added=F.count("load_id"),
        max_climb_rate=F.max("climb_rate"),
    )
    return warehouse.facts.read().groupBy("activity_date", "region").agg(*aggregates)


def preview_load(stored: StarSchema, contacts: DataFrame) -> StarSchema:
    """Return the tables that would result from loading validated contacts, as lazy DataFrames.

    Facts include only the key, region, altitude and speed, which is all the reports and checks
    need. Omitting rates avoids sorting the tracks, so a single shuffle is enough.
    """

    def union_new_rows(
        existing: DataFrame, incoming: DataFrame, *join_keys: str
    ) -> DataFrame:
        new_rows = incoming.join(existing, list(join_keys), "left_anti")
        return existing.select(incoming.columns).unionByName(new_rows)

    facts = deduplicate_contacts(contacts).select(
        *alias_columns(
            aircraft_id="acft_id",
            observed_at="observed_at",
            region=region_of(),
            altitude=F.col("alt_baro").cast("double"),
            speed=mph("gs"),
        )
    )
    aircraft = to_aircraft_dimension(with_observed_at(contacts), _FIRST_CONTACT_ORDER)
    return StarSchema(
        union_new_rows(stored.aircraft, aircraft, "aircraft_id"),
        union_new_rows(stored.locations, facts.select("region").distinct(), "region"),
        union_new_rows(stored.facts, facts, *FACT_KEY),
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read a dataset's stored warehouse tables."""
    table_names = ("stored_aircraft", "stored_locations", "stored_activity")
    return StarSchema(*[read_table(spark, data_dir, name) for name in table_names])


def read_loaded_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Preview the result of loading a dataset's validated contacts into its stored tables."""
    return preview_load(read_star(spark, data_dir), read_contacts(spark, data_dir))


def copy_stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a writable warehouse seeded with a dataset's stored tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(*read_star(spark, data_dir))
    return warehouse


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load validated contacts into a copy of the stored warehouse; return its facts."""
    warehouse = copy_stored_warehouse(spark, data_dir)
    clean_dir = new_scratch_path(spark, "clean")
    transform(read_contacts(spark, data_dir), RunStore(spark, clean_dir, schemas.CLEAN))
    load_folder(spark, clean_dir, warehouse.path)
    return warehouse.facts.read().select(schemas.FACT.names)


def _with_load_id(df: DataFrame) -> DataFrame:
    return df.withColumn("load_id", F.lit(next_run_id([])))


def _with_is_new_flag(dimension: DataFrame) -> DataFrame:
    return dimension.withColumn("is_new", F.col("load_id").isNotNull()).drop("load_id")


def load_aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new aircraft into a copy of the stored dimension, leaving existing rows unchanged."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(aircraft=read_table(spark, data_dir, "stored_aircraft"))
    contacts = with_observed_at(read_contacts(spark, data_dir))
    warehouse.insert_aircraft(_with_load_id(contacts), _FIRST_CONTACT_ORDER)
    return _with_is_new_flag(warehouse.aircraft.read())


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly observed regions into a copy of the stored location dimension."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(locations=read_table(spark, data_dir, "stored_locations"))
    warehouse.insert_regions(
        _with_load_id(with_aircraft_type_and_region(read_observations(spark, data_dir)))
    )
    return _with_is_new_flag(warehouse.locations.read())
