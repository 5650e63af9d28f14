"""Star schema with an aircraft dimension, a location dimension and an activity fact table."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skywake import schemas
from skywake.functions.aircraft import aircraft_class
from skywake.functions.time import utc_date
from skywake.operators.keys import first_per_key
from skywake.session import run_concurrently
from skywake.sources.folder import Folder
from skywake.sources.runs import next_run_id
from skywake.sources.scratch import cached
from skywake.sources.table import Partitioning, Table, partition_by_date

log = logging.getLogger(__name__)

FACT_KEY = ("aircraft_id", "observed_at")


class IntegrityError(Exception):
    """Raised when a primary key is null or duplicated, or a fact references a missing dimension row."""


class LoadReport(NamedTuple):
    """Number of rows a load inserted into each table."""

    aircraft_added: int = 0
    regions_added: int = 0
    facts_added: int = 0


class StarSchema(NamedTuple):
    """DataFrames for the two dimension tables and the fact table."""

    aircraft: DataFrame
    locations: DataFrame
    facts: DataFrame

    def facts_with_aircraft(self) -> DataFrame:
        """Join facts to the aircraft dimension, dropping facts with no matching aircraft.

        There is no broadcast hint because the dimension grows with the data. Spark broadcasts it
        while its runtime size allows, and otherwise handles hot aircraft keys with a skew join.
        """
        facts = self.facts.select(schemas.FACT.names)
        return facts.join(self.aircraft.select(schemas.AIRCRAFT.names), "aircraft_id")

    def register_views(self) -> None:
        """Name these contents, and the flat `activity_with_aircraft`, for SQL in this session."""
        self.aircraft.createOrReplaceTempView("dim_aircraft")
        self.locations.createOrReplaceTempView("dim_location")
        self.facts.createOrReplaceTempView("fact_aircraft_activity")
        self.facts_with_aircraft().createOrReplaceTempView("activity_with_aircraft")


def to_facts(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Map clean rows to the fact schema. `climb_rate` is the computed rate, not the reported one."""
    fact_columns = {
        "aircraft_id": F.col("acft_id"),
        "altitude": F.col("alt_baro").cast("double"),
        "speed": F.col("speed_mph"),
        "climb_rate": F.col("computed_climb_rate_fpm"),
        "acceleration": F.col("acceleration_kts_per_s"),
        "heading_change": F.col("heading_change_deg"),
    }
    return clean_df.withColumns(fact_columns).select(*schemas.FACT.names, *extra_cols)


def to_aircraft_dimension(
    df: DataFrame, order_by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Build one dimension row per aircraft, taking all attributes from its first row by `order_by`."""
    first_rows = first_per_key(
        df.withColumnRenamed("acft_id", "aircraft_id"), ["aircraft_id"], order_by
    )
    classified = first_rows.withColumn("aircraft_type", aircraft_class())
    return classified.select(*schemas.AIRCRAFT.names, *extra_cols)


class Warehouse:
    """The three star schema tables under one directory, with first-write-wins semantics per key.

    Parquet has no key constraints, so every load validates keys and inserts through an anti-join.
    `load_id` records the run that loaded each row, and is null for seed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables: dict[str, Table] = {}
        self._views: dict[str, str] = {}
        self._withdrawn = Folder(spark, path) / "withdrawn_runs"
        self.aircraft = self._table("dim_aircraft", schemas.AIRCRAFT, ["aircraft_id"])
        self.locations = self._table("dim_location", schemas.LOCATION, ["region"])
        self.facts = self._table(
            "fact_aircraft_activity",
            schemas.FACT,
            FACT_KEY,
            partition_by_date("observed_at"),
        )

    def _table(
        self,
        name: str,
        base_schema: StructType,
        key_cols: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> Table:
        schema = schemas.schema(base_schema, load_id=schemas.STRING)
        self.tables[name] = Table(
            self.spark, f"{self.path}/{name}", schema, key_cols, partitioning
        )
        return self.tables[name]

    def create(
        self,
        aircraft: DataFrame | None = None,
        locations: DataFrame | None = None,
        facts: DataFrame | None = None,
    ) -> None:
        """Seed tables that do not exist yet from the given rows. The rest are created on load."""
        seed_data = {
            self.aircraft: aircraft,
            self.locations: locations,
            self.facts: facts,
        }
        writes = [
            partial(table.replace, df.withColumn("load_id", F.lit(None)))
            for table, df in seed_data.items()
            if df is not None and not table.exists()
        ]
        run_concurrently(self.spark, *writes)

    def read(self) -> StarSchema:
        """Read the current contents of the tables."""
        return StarSchema(
            self.aircraft.read(), self.locations.read(), self.facts.read()
        )

    def register_views(self, only_changed: bool = False) -> None:
        """Name the tables, and the flat `activity_with_aircraft`, for SQL in this session.

        The views find their files when they are queried, and so follow later inserts. A stream can
        therefore ask for `only_changed` ones, and need not list the tables' files in every batch.
        """
        for name, table in self.tables.items():
            query = table.as_sql() if table.exists() else None
            if only_changed and query and query == self._views.get(name):
                continue
            df = table.read()
            if df.inputFiles():
                self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
                self._views[name] = query
            else:
                df.createOrReplaceTempView(name)
            only_changed = False
        if not only_changed:
            columns = ", ".join(
                dict.fromkeys([*schemas.FACT.names, *schemas.AIRCRAFT.names])
            )
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW activity_with_aircraft AS SELECT {columns} "
                "FROM fact_aircraft_activity JOIN dim_aircraft USING (aircraft_id)"
            )

    def withdrawals(self) -> dict[str, str]:
        """Map the ID of each withdrawn validated run to its withdrawal timestamp."""
        return dict(marker.split("/") for marker in self._withdrawn.find("*/*"))

    def record_withdrawal(self, run_id: str) -> None:
        """Mark a validated run as withdrawn so that later loads exclude it."""
        if run_id not in self.withdrawals():
            (self._withdrawn / run_id / next_run_id([])).create()

    def load(self, clean_df: DataFrame, disjoint: bool = False) -> LoadReport:
        """Insert new aircraft, regions and facts from clean rows that include a `run_id` column.

        When runs share a key, the earliest wins, as if they were loaded sequentially. Dimensions
        are written first, so an interrupted load leaves no orphaned facts and is safe to retry.
        Set `disjoint` when the runs are known to share no keys to skip the deduplication shuffle.
        """
        df = clean_df.withColumnRenamed("run_id", "load_id")
        facts = to_facts(df, "load_id")
        with cached(_count_fact_references(facts)) as references:
            dim_counts = self.insert_dimensions(df, references)
            report = LoadReport(
                *dim_counts, self.insert_facts(facts, references, disjoint)
            )
        log.info("loaded: %s", report)
        return report

    def insert_dimensions(
        self, df: DataFrame, references: DataFrame | None = None
    ) -> list[int]:
        """Insert new aircraft and regions and return both counts. Pass `references` to avoid a scan."""
        return run_concurrently(
            self.spark,
            partial(self.insert_aircraft, df),
            partial(self.insert_regions, df if references is None else references),
        )

    def insert_aircraft(
        self, df: DataFrame, order_by: Sequence[str] = ("observed_at",)
    ) -> int:
        """Insert each new aircraft from its first row by `load_id` and `order_by`, keeping nulls."""
        identified = df.filter(F.col("acft_id").isNotNull())
        first_seen = to_aircraft_dimension(
            identified, ["load_id", *order_by], "load_id"
        )
        return self.aircraft.insert_missing(first_seen)

    def insert_regions(self, observations: DataFrame) -> int:
        """Insert the observed regions that are missing from the location dimension."""
        regions = observations.groupBy("region").agg(F.min("load_id").alias("load_id"))
        return self.locations.insert_missing(
            regions.filter(F.col("region").isNotNull())
        )

    def insert_facts(
        self,
        facts: DataFrame,
        references: DataFrame | None = None,
        disjoint: bool = False,
    ) -> int:
        """Insert facts with new keys. Raise before writing if any has a null key or is orphaned.

        Keys must be unique within each `load_id`, as in a clean run, and across loads if `disjoint`.
        """
        dates, load_count = self._check(
            _count_fact_references(facts) if references is None else references
        )
        if load_count > 1 and not disjoint:
            return self.facts.insert_missing(
                first_per_key(facts, FACT_KEY, ["load_id"]), dates
            )
        return self.facts.insert_missing(
            facts, dates, self.facts.partitioning.fills_files(facts)
        )

    def verify(self) -> None:
        """Raise unless primary keys are unique and non-null and loaded facts have valid foreign keys.

        Seed rows were not written by a load, so they are exempt from the foreign key check.
        """
        loaded_facts = self.facts.read().filter(F.col("load_id").isNotNull())
        key_checks = [partial(self._check_key, name) for name in self.tables]
        run_concurrently(
            self.spark,
            *key_checks,
            lambda: self._check(_count_fact_references(loaded_facts)),
        )

    def _check_key(self, name: str) -> None:
        table = self.tables[name]
        violation_count = find_primary_key_violations(table.read(), table.key).count()
        if violation_count:
            raise IntegrityError(f"{name} has {violation_count} null or repeated keys")

    def _check(self, references: DataFrame) -> tuple[list[str], int]:
        """Return the facts' distinct dates and load count, raising on null keys or orphaned facts."""
        aircraft = self.aircraft.read().select(
            "aircraft_id", F.lit(True).alias("has_aircraft")
        )
        regions = self.locations.read().select(
            "region", F.lit(True).alias("has_region")
        )
        violations = {
            "a null key": F.col("aircraft_id").isNull() | F.col("date").isNull(),
            "no aircraft": F.col("has_aircraft").isNull(),
            "no region": F.col("has_region").isNull(),
        }
        dates, load_count, *counts = (
            references.join(regions, "region", "left")
            .join(aircraft, "aircraft_id", "left")
            .agg(
                F.collect_set(F.col("date").cast("string")),
                F.size(F.collect_set("load_id")),
                *[
                    F.sum(F.when(condition, F.col("count")))
                    for condition in violations.values()
                ],
            )
            .first()
        )
        errors = [
            f"{count} facts with {name}"
            for name, count in zip(violations, counts)
            if count
        ]
        if errors:
            raise IntegrityError(", ".join(errors))
        return dates, load_count


def _count_fact_references(facts: DataFrame) -> DataFrame:
    """Count facts grouped by the columns that the region insert and integrity checks need."""
    date = utc_date("observed_at").alias("date")
    return facts.groupBy("aircraft_id", "region", date, "load_id").count()


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their `count`."""
    has_null = F.array_contains(F.array(*[F.isnull(name) for name in key_cols]), True)
    return df.groupBy(*key_cols).count().filter((F.col("count") > 1) | has_null)
