"""Maintain traffic counts per region over sliding one-hour windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.regions import region_of
from skywake.functions.time import HOUR_MS, MINUTE_MS, period_start, period_range_filter
from skywake.plans.transform import OBSERVATION_KEY, with_observed_at
from skywake.schemas import LONG, STRING, TIMESTAMP, schema
from skywake.sources.changes import ChangeLog
from skywake.sources.dataset import stream_contacts
from skywake.sources.scratch import new_scratch_path, staged
from skywake.sources.table import partition_by_date
from skywake.streaming.runner import LiveTable

WINDOW_MS = HOUR_MS
SLIDE_MS = 15 * MINUTE_MS

SIGHTING_SCHEMA = schema(
    quarter=TIMESTAMP,
    region=STRING,
    acft_id=STRING,
    observed_at=TIMESTAMP,
    alt_baro=LONG,
)
TRAFFIC_SCHEMA = schema(
    window_start=TIMESTAMP,
    region=STRING,
    observations=LONG,
    aircraft=LONG,
    max_altitude=LONG,
)


class LiveTraffic(LiveTable):
    """Exact observation and aircraft counts per region and one-hour window (15-minute slide).

    Distinct counts are not additive across batches, so sightings are logged and the windows
    affected by each batch of validated contacts are recomputed from the matching log entries.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.sightings = ChangeLog(
            spark,
            f"{path}/sightings",
            SIGHTING_SCHEMA,
            SIGHTING_SCHEMA.names,
            partition_by_date("quarter"),
        )
        self.windows = ChangeLog(
            spark,
            f"{path}/windows",
            TRAFFIC_SCHEMA,
            ("window_start", "region"),
            partition_by_date("window_start"),
        )

    def update(self, batch: DataFrame, batch_label: str) -> None:
        group_keys = alias_columns(
            quarter=period_start("observed_at", SLIDE_MS), region=region_of()
        )
        grouped = with_observed_at(batch).groupBy(*group_keys, *OBSERVATION_KEY)
        with staged(
            grouped.agg(F.max("alt_baro").alias("alt_baro"))
        ) as batch_sightings:
            self.sightings.put(
                batch_sightings, self.sightings.partitioning.names_in(batch_sightings)
            )
            quarter_hours = batch_sightings.select("quarter", "region").distinct()
            with staged(
                quarter_hours.select(_window_start(), "region").distinct()
            ) as affected_windows:
                self.windows.put(
                    self._count(affected_windows),
                    self.windows.partitioning.names_in(affected_windows),
                )

    def read(self) -> DataFrame:
        return self.windows.read()

    def _count(self, windows: DataFrame) -> DataFrame:
        """Aggregate the given windows. They are safe to broadcast: at most 96 per region per day."""
        start_ms = F.unix_millis("window_start")
        quarter_starts = F.sequence(
            start_ms, start_ms + WINDOW_MS - SLIDE_MS, F.lit(SLIDE_MS)
        )
        quarter_hours = windows.select(
            "region", F.explode(quarter_starts).alias("quarter")
        ).withColumn("quarter", F.timestamp_millis("quarter"))
        return (
            self.sightings.read(self.sightings.partitioning.names_in(quarter_hours))
            .filter(period_range_filter(quarter_hours, "quarter", SLIDE_MS))
            .join(F.broadcast(quarter_hours), quarter_hours.columns, "left_semi")
            .groupBy("quarter", "region", "acft_id")
            .agg(
                *alias_columns(
                    times=F.count_distinct("observed_at"), alt_baro=F.max("alt_baro")
                )
            )
            .select("*", _window_start())
            .join(F.broadcast(windows), windows.columns, "left_semi")
            .groupBy(windows.columns)
            .agg(
                F.sum("times").alias("observations"),
                F.count_distinct("acft_id").alias("aircraft"),
                F.max("alt_baro").alias("max_altitude"),
            )
        )


def _window_start() -> Column:
    sliding_window = F.window(
        "quarter", f"{WINDOW_MS} milliseconds", f"{SLIDE_MS} milliseconds"
    )
    return sliding_window["start"].alias("window_start")


def stream_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validated contacts and return the traffic counts per window and region."""
    table = LiveTraffic(spark, new_scratch_path(spark, "live-traffic"))
    return table.catch_up(
        stream_contacts(spark, data_dir), new_scratch_path(spark, "progress")
    )
