"""Track history, partitioned and indexed to look up adjacent contacts without a full scan."""

from collections.abc import Callable, Collection
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from skywake import schemas
from skywake.functions.time import utc_date
from skywake.operators.keys import first_per_key
from skywake.plans.transform import OBSERVATION_KEY, DEDUP_ORDER
from skywake.session import run_concurrently
from skywake.sources.changes import ChangeLog
from skywake.sources.scratch import cached, staged
from skywake.sources.table import Partitioning, partition_by_date

# The columns needed from earlier contacts to compute rates and features.
HISTORY_SCHEMA = schemas.select_fields(
    schemas.schema(schemas.VALIDATED_CONTACT, observed_at=schemas.TIMESTAMP),
    [
        *OBSERVATION_KEY,
        "lat",
        "lon",
        "alt_baro",
        "gs",
        "heading",
        "type_code",
        *DEDUP_ORDER,
    ],
)

_AIRCRAFT_DAY_KEY = ["acft_id", "day"]
_DAY_BOUNDARIES_SCHEMA = schemas.schema(
    acft_id=schemas.STRING, day=DateType(), edges=ArrayType(HISTORY_SCHEMA)
)
_CALENDAR_SCHEMA = schemas.schema(acft_id=schemas.STRING, days=ArrayType(DateType()))


class TrackHistory:
    """Date-partitioned contacts, with each aircraft's daily boundary rows and activity calendar.

    Adjacent contacts in a track can be arbitrarily far apart in time, but a contact's neighbours
    are either on the same date or among the boundary rows (the first and last `reach` observations)
    of the aircraft's nearest active days. The calendar indexes those days, so a batch reads only
    its own date partitions and a few partitions of boundary rows.

    Adding a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, reach: int):
        self.reach = reach
        contact_key = (*OBSERVATION_KEY, *DEDUP_ORDER)
        boundary_partitioning = Partitioning("activity_date", DateType(), F.col("day"))
        contact_partitioning = partition_by_date("observed_at")
        self.contacts = ChangeLog(
            spark, f"{path}/contacts", HISTORY_SCHEMA, contact_key, contact_partitioning
        )
        self.day_edges = ChangeLog(
            spark,
            f"{path}/day_edges",
            _DAY_BOUNDARIES_SCHEMA,
            _AIRCRAFT_DAY_KEY,
            boundary_partitioning,
        )
        self.calendar = ChangeLog(
            spark, f"{path}/calendar", _CALENDAR_SCHEMA, ["acft_id"]
        )

    def dates_of(self, batch: DataFrame) -> list[str]:
        """Return the date partitions affected by a batch."""
        return self.contacts.partitioning.names_in(batch)

    def around(self, batch: DataFrame, dates: Collection[str]) -> DataFrame:
        """Return stored contacts on `dates` and adjacent boundary rows for the batch's aircraft.

        The result may contain duplicates of contacts that were added more than once.
        """
        adjacent_dates = self._neighbouring_dates(batch, dates) - set(dates)
        boundaries = self.day_edges.read(adjacent_dates).select(F.inline("edges"))
        aircraft_ids = batch.select("acft_id").distinct()
        stored = self.contacts.read_with_repeats(dates).unionByName(boundaries)
        return stored.join(aircraft_ids, "acft_id", "left_semi")

    def add(
        self,
        batch: DataFrame,
        dates: Collection[str],
        after: Callable[[], object] | None = None,
    ) -> None:
        """Upsert a batch and update the boundary rows and calendars for the affected days only.

        The `after` callback runs concurrently while the updates are computed. Nothing is written
        until it succeeds.
        """
        affected_days = _distinct_aircraft_days(batch)
        existing_boundaries = self.day_edges.read(dates).join(
            affected_days, _AIRCRAFT_DAY_KEY, "left_semi"
        )
        candidates = existing_boundaries.select(F.inline("edges")).unionByName(
            batch.select(HISTORY_SCHEMA.names)
        )
        existing_days = F.coalesce("days", F.array())
        calendar_updates = (
            affected_days.groupBy("acft_id")
            .agg(F.collect_set("day").alias("touched"))
            .join(self.calendar.read(), "acft_id", "left")
            .filter(F.size(F.array_except("touched", existing_days)) > 0)
            .withColumn("days", F.sort_array(F.array_union("touched", existing_days)))
        )
        boundaries = self._edges(candidates)
        contact_partitioning = self.contacts.partitioning
        with ExitStack() as stack:
            if after:
                cache_actions = [
                    stack.enter_context(cached(df)).count
                    for df in (boundaries, calendar_updates)
                ]
                run_concurrently(batch.sparkSession, after, *cache_actions)
            run_concurrently(
                batch.sparkSession,
                lambda: self.contacts.put(
                    batch, dates, contact_partitioning.fills_files(batch)
                ),
                lambda: self.day_edges.put(boundaries, dates),
                lambda: self.calendar.put(calendar_updates),
            )

    def forget(self, run_id: str, dates: Collection[str]) -> None:
        """Delete a run's contacts on `dates`. Contacts are deleted last, so retries are safe."""
        stored = self.contacts.read(dates)
        to_delete = stored.filter(F.col("run_id") == run_id)
        if to_delete.isEmpty():
            return
        with staged(_distinct_aircraft_days(to_delete)) as affected_days:
            other_run_contacts = stored.filter(F.col("run_id") != run_id).withColumn(
                "day", _observation_day()
            )
            remaining = other_run_contacts.join(
                affected_days, _AIRCRAFT_DAY_KEY, "left_semi"
            )
            empty_days = affected_days.join(remaining, _AIRCRAFT_DAY_KEY, "left_anti")
            self.day_edges.put(self._edges(remaining), dates)
            self.day_edges.remove(empty_days.withColumn("edges", F.lit(None)), dates)
            days_to_remove = empty_days.groupBy("acft_id").agg(
                F.collect_set("day").alias("closed")
            )
            calendars = self.calendar.read().join(days_to_remove, "acft_id")
            self.calendar.put(
                calendars.withColumn("days", F.array_except("days", "closed"))
            )
        self.contacts.remove(to_delete, dates)

    def _neighbouring_dates(self, batch: DataFrame, dates: Collection[str]) -> set[str]:
        """Return each aircraft's next active dates, plus earlier ones needed for the lookback."""
        if not self.calendar.folder.exists():
            return set()
        preceding_times = F.filter(
            "edges.observed_at", lambda time: time < F.col("since")
        )
        num_missing = F.greatest(
            self.reach - F.zeroifnull(F.array_size(preceding_times)), F.lit(0)
        )
        previous_days = F.slice(
            F.reverse(F.filter("days", lambda day: day < F.col("day"))), 1, num_missing
        )
        next_days = F.slice(
            F.filter("days", lambda day: day > F.col("day")), 1, self.reach
        )
        required_days = (
            batch.groupBy("acft_id", _observation_day())
            .agg(F.min("observed_at").alias("since"))
            .join(self.calendar.read(), "acft_id")
            .join(self.day_edges.read(dates), _AIRCRAFT_DAY_KEY, "left")
            .select(F.explode(F.concat(previous_days, next_days)).alias("day"))
        )
        return set(self.day_edges.partitioning.names_in(required_days))

    def _edges(self, contacts: DataFrame) -> DataFrame:
        day_window = Window.partitionBy("acft_id", utc_date("observed_at"))

        def select_boundary_rows(sort_order: Column) -> DataFrame:
            # Spark applies the rank limit before the shuffle, so no task gets all of a skewed day.
            ranked = contacts.withColumn(
                "place", F.dense_rank().over(day_window.orderBy(sort_order))
            )
            return ranked.filter(F.col("place") <= self.reach)

        boundaries = select_boundary_rows(F.asc("observed_at")).unionByName(
            select_boundary_rows(F.desc("observed_at"))
        )
        by_day = first_per_key(boundaries, OBSERVATION_KEY, DEDUP_ORDER).groupBy(
            "acft_id", _observation_day()
        )
        return by_day.agg(
            F.collect_list(F.struct(*HISTORY_SCHEMA.names)).alias("edges")
        )


def _observation_day() -> Column:
    return utc_date("observed_at").alias("day")


def _distinct_aircraft_days(contacts: DataFrame) -> DataFrame:
    return contacts.select("acft_id", _observation_day()).distinct()
