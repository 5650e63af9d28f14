"""Update the feature table incrementally, correcting existing rows when late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywake import schemas
from skywake.operators.keys import first_per_key_with_aggregates
from skywake.operators.timeline import SLICE_COLUMN, TRACK_TIMELINE, with_neighbours
from skywake.plans.features import (
    FEATURE_KEY,
    FEATURE_LOOKBACK_ROWS,
    feature_inputs,
    with_features,
)
from skywake.plans.history import HISTORY_SCHEMA, TrackHistory
from skywake.plans.transform import OBSERVATION_KEY, DEDUP_ORDER, deduplicate_contacts
from skywake.sources.changes import ChangeLog
from skywake.sources.dataset import stream_contacts
from skywake.sources.scratch import new_scratch_path, staged
from skywake.sources.table import partition_by_date
from skywake.streaming.runner import LiveTable


class LiveFeatures(LiveTable):
    """Maintain features for all validated contacts so far, regardless of arrival order.

    A contact can change the features of its own key and of the next four observations. Only
    those rows are recomputed, using the history around the batch, and upserted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.history = TrackHistory(
            spark, f"{path}/track_history", FEATURE_LOOKBACK_ROWS
        )
        self.features = ChangeLog(
            spark,
            f"{path}/features",
            schemas.FEATURES,
            FEATURE_KEY,
            partition_by_date("observed_at"),
        )

    def update(self, batch_df: DataFrame, label: str) -> None:
        with staged(
            deduplicate_contacts(batch_df).select(HISTORY_SCHEMA.names)
        ) as incoming_df:
            dates = self.history.dates_of(incoming_df)
            self.features.put(
                _recompute_affected_features(
                    incoming_df, self.history.around(incoming_df, dates)
                )
            )
            self.history.add(incoming_df, dates)

    def read(self) -> DataFrame:
        return self.features.read()


def _recompute_affected_features(
    incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_affected = F.bool_or("touched").over(
            window.rowsBetween(-FEATURE_LOOKBACK_ROWS, 0)
        )
        return {**feature_inputs(window), "affected": is_affected}

    contacts_df = incoming_df.withColumn("new", F.lit(True)).unionByName(
        history_df, allowMissingColumns=True
    )
    merged_df = first_per_key_with_aggregates(
        TRACK_TIMELINE.partitioned(contacts_df),
        [SLICE_COLUMN, *OBSERVATION_KEY],
        DEDUP_ORDER,
        touched=F.bool_or("new"),
    )
    return with_features(
        with_neighbours(
            merged_df, build_window_columns, behind=FEATURE_LOOKBACK_ROWS
        ).filter("affected")
    )


def stream_feature_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validated contacts and return the resulting feature table."""
    live_table = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    return live_table.catch_up(
        stream_contacts(spark, data_dir), new_scratch_path(spark, "progress")
    )
