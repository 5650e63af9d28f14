"""Raise distress alerts from snapshots as they arrive."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skywake.functions import alias_columns
from skywake.functions.aircraft import distress_signal
from skywake.functions.time import HOUR_MS, epoch_ms_to_timestamp, period_start
from skywake.plans.validate import apply_validation_rules, is_accepted
from skywake.schemas import STRING, TIMESTAMP, schema
from skywake.sources.dataset import DATASET_AS_OF, read_table, stream_landed
from skywake.sources.scratch import new_scratch_path, staged
from skywake.sources.table import Table, partition_by_date
from skywake.streaming.runner import LiveTable

ALERT_KEY_SCHEMA = schema(acft_id=STRING, distress=STRING, hour_start=TIMESTAMP)
ALERT_SCHEMA = schema(ALERT_KEY_SCHEMA, registration=STRING, aircraft_type=STRING)


class LiveAlerts(LiveTable):
    """Maintain one alert per aircraft, distress signal and hour from a stream of landed files.

    An alert is appended when its first contact arrives, enriched from the `aircraft` dimension.
    Pass a callable to reload the dimension for each batch. Aircraft missing from the dimension
    still raise alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aircraft: DataFrame | Callable[[], DataFrame],
        as_of: datetime | None = None,
    ):
        self.alerts = Table(
            spark,
            path,
            ALERT_SCHEMA,
            ALERT_KEY_SCHEMA.names,
            partition_by_date("hour_start"),
        )
        self.read_aircraft = aircraft if callable(aircraft) else lambda: aircraft
        self.as_of = as_of

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour = period_start(epoch_ms_to_timestamp("observed_ms"), HOUR_MS)
        return (
            apply_validation_rules(stream_df, self.as_of)
            .filter(distress_signal().isNotNull())
            .select(
                "acft_id",
                "reasons",
                *alias_columns(distress=distress_signal(), hour_start=hour)
            )
        )

    def update(self, batch_df: DataFrame, label: str) -> None:
        signals_df = batch_df.filter(is_accepted()).distinct()
        aircraft_df = self.read_aircraft().withColumnRenamed("aircraft_id", "acft_id")
        with staged(signals_df.join(aircraft_df, "acft_id", "left")) as alerts_df:
            self.alerts.insert_missing(alerts_df)

    def read(self) -> DataFrame:
        return self.alerts.read().select(ALERT_SCHEMA.names)


def stream_emergency_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Stream the landed files and return the resulting alerts."""
    aircraft_df = read_table(spark, data_dir, "stored_aircraft")
    live_table = LiveAlerts(
        spark, new_scratch_path(spark, "alerts"), aircraft_df, as_of
    )
    return live_table.catch_up(
        stream_landed(spark, data_dir), new_scratch_path(spark, "progress")
    )
