"""Sessionize flights incrementally, extending and merging them as new and late rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.analytics.flights import MAX_FLIGHT_GAP_MS
from skywake.functions import alias_columns
from skywake.functions.time import period_index, utc_date, period_range_filter
from skywake.operators import measures as M
from skywake.operators.segments import (
    SLOT_COLUMN,
    merge_slots_into_sessions,
    aggregate_session_slots,
)
from skywake.plans.transform import OBSERVATION_KEY, filter_airborne, with_observed_at
from skywake.schemas import LONG, STRING, TIMESTAMP, schema
from skywake.sources.changes import ChangeLog
from skywake.sources.dataset import stream_contacts
from skywake.sources.scratch import new_scratch_path, staged
from skywake.sources.table import partition_by_date
from skywake.streaming.runner import LiveTable

POINT_SCHEMA = schema(observed_at=TIMESTAMP, acft_id=STRING, alt_baro=LONG)
FLIGHT_SCHEMA = schema(
    acft_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    observations=LONG,
    max_altitude=LONG,
)


class LiveFlights(LiveTable):
    """Maintain flights for all validated contacts so far, including flights still in progress.

    Airborne points are logged and aggregated per aircraft and 15-minute slot. Each batch recomputes
    the slots it touches, then rebuilds the flights it can affect from their slots. A flight's older
    points are never reread, however long the flight is. Flights are partitioned by end date, so a
    batch can skip those that ended before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        by_end_date = partition_by_date("ended_at")
        slot_schema = schema(FLIGHT_SCHEMA, **{SLOT_COLUMN: LONG})
        self.points = ChangeLog(
            spark,
            f"{path}/points",
            POINT_SCHEMA,
            POINT_SCHEMA.names,
            partition_by_date("observed_at"),
        )
        self.slots = ChangeLog(
            spark, f"{path}/slots", slot_schema, ("acft_id", SLOT_COLUMN), by_end_date
        )
        self.flights = ChangeLog(
            spark,
            f"{path}/flights",
            FLIGHT_SCHEMA,
            ("acft_id", "ended_at"),
            by_end_date,
        )
        self._measures = {"max_altitude": M.greatest("alt_baro")}

    def update(self, batch_df: DataFrame, label: str) -> None:
        with staged(
            _deduplicate_points(filter_airborne(with_observed_at(batch_df)))
        ) as incoming_df:
            dates = self.points.partitioning.names_in(incoming_df)
            if dates:
                self.points.put(incoming_df, dates)
                self._recount_slots(incoming_df, dates)
                self._rejoin_flights(incoming_df)

    def read(self) -> DataFrame:
        return self.flights.read()

    def _recount_slots(self, incoming_df: DataFrame, dates: list[str]) -> None:
        slot_col = period_index("observed_at", MAX_FLIGHT_GAP_MS).alias(SLOT_COLUMN)
        affected_slots_df = incoming_df.select("acft_id", slot_col).distinct()
        in_time_range = period_range_filter(
            incoming_df, "observed_at", MAX_FLIGHT_GAP_MS
        )
        stored_df = self.points.read(dates).filter(in_time_range).select("*", slot_col)
        points_df = _deduplicate_points(
            stored_df.join(affected_slots_df, affected_slots_df.columns, "left_semi")
        )
        self.slots.put(
            aggregate_session_slots(points_df, MAX_FLIGHT_GAP_MS, self._measures), dates
        )

    def _rejoin_flights(self, incoming_df: DataFrame) -> None:
        observed_ms = F.unix_millis("observed_at")
        batch_ranges_df = incoming_df.groupBy("acft_id").agg(
            F.timestamp_millis(F.min(observed_ms) - MAX_FLIGHT_GAP_MS).alias("since"),
            F.timestamp_millis(F.max(observed_ms) + MAX_FLIGHT_GAP_MS).alias("until"),
        )
        with staged(_filter_overlapping(self.flights, batch_ranges_df)) as existing_df:
            ranges_df = (
                batch_ranges_df.union(
                    existing_df.select("acft_id", "started_at", "ended_at")
                )
                .groupBy("acft_id")
                .agg(*alias_columns(since=F.min("since"), until=F.max("until")))
            )
            slots_df = _filter_overlapping(self.slots, ranges_df)
            with staged(
                merge_slots_into_sessions(slots_df, MAX_FLIGHT_GAP_MS, self._measures)
            ) as rebuilt_df:
                dates = self.flights.partitioning.names_in(
                    rebuilt_df.unionByName(existing_df)
                )
                # Upsert before deleting so that a replay can still find each flight's start time.
                self.flights.put(rebuilt_df.subtract(existing_df), dates)
                self.flights.remove(
                    existing_df.join(rebuilt_df, self.flights.key, "left_anti"), dates
                )


def _filter_overlapping(table: ChangeLog, ranges_df: DataFrame) -> DataFrame:
    """Return the stored flights or slots that overlap their aircraft's `since` to `until` range."""
    min_date = ranges_df.agg(utc_date(F.min("since")).cast("string")).first()[0]
    stored_df = table.read([date for date in table.partitions() if date >= min_date])
    overlapping_df = stored_df.join(ranges_df, "acft_id").filter(
        "ended_at >= since AND started_at <= until"
    )
    return overlapping_df.select(stored_df.columns)


def _deduplicate_points(df: DataFrame) -> DataFrame:
    return df.groupBy(*OBSERVATION_KEY).agg(F.max("alt_baro").alias("alt_baro"))


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validated contacts and return the resulting flights table."""
    live_table = LiveFlights(spark, new_scratch_path(spark, "live-flights"))
    return live_table.catch_up(
        stream_contacts(spark, data_dir), new_scratch_path(spark, "progress")
    )
