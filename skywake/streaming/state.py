"""Maintain each aircraft's last known position and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions.regions import region_of
from skywake.plans.transform import DEDUP_ORDER, with_observed_at
from skywake.schemas import STRING, TELEMETRY, TIMESTAMP, schema, select_fields
from skywake.sources.changes import ChangeLog
from skywake.sources.dataset import stream_contacts
from skywake.sources.scratch import new_scratch_path
from skywake.streaming.runner import LiveTable

REPORTED_COLUMNS = ("lat", "lon", "alt_baro", "gs", "heading", "on_ground", "callsign")
STATE_SCHEMA = schema(
    schema(acft_id=STRING, observed_at=TIMESTAMP, first_at=TIMESTAMP),
    select_fields(TELEMETRY, REPORTED_COLUMNS),
    region=STRING,
)


class LiveState(LiveTable):
    """The latest validated contact and first-seen timestamp for each aircraft.

    Uses a streaming aggregation whose state is bounded at one row per aircraft.
    Only aircraft present in a micro-batch are passed to `update`.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        self.states = ChangeLog(spark, path, STATE_SCHEMA, ["acft_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_first = F.struct(
            (-F.unix_millis("observed_at")).alias("age"), *DEDUP_ORDER
        )
        latest_contact = F.min_by(
            F.struct("observed_at", *REPORTED_COLUMNS), latest_first
        )
        return (
            with_observed_at(stream)
            .groupBy("acft_id")
            .agg(latest_contact.alias("newest"), F.min("observed_at").alias("first_at"))
            .select("acft_id", "first_at", "newest.*")
            .withColumn("region", region_of())
        )

    def update(self, batch: DataFrame, batch_label: str) -> None:
        self.states.put(batch)

    def read(self) -> DataFrame:
        return self.states.read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validated contacts and return each aircraft's last known state."""
    table = LiveState(spark, new_scratch_path(spark, "live-state"))
    return table.catch_up(
        stream_contacts(spark, data_dir), new_scratch_path(spark, "progress")
    )
