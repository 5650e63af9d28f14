"""Run streaming queries that process each micro-batch with `foreachBatch`."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skywake.session import tuned


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(batch, batch_label)` per micro-batch. Labels are stable across replays.

    With an `interval` such as "1 minute", the query runs until it is stopped. Otherwise it
    processes all available data and terminates; a restart resumes from the checkpoint.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    # A query captures its config at startup, so this also covers externally created sessions.
    with tuned(stream.sparkSession, "spark.sql.codegen.hugeMethodLimit"):
        return writer.start()


def parse_batch_id(batch_label: str) -> int:
    """Extract the micro-batch ID from a batch label."""
    return int(batch_label.rpartition("-")[2])


class LiveTable(ABC):
    """A table maintained incrementally by a streaming query."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `update`."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_label: str) -> None:
        """Apply a micro-batch. Replaying the last one must be idempotent, even after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def follow(
        self, stream: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that maintains the table; see `start`."""
        return start(
            self.prepare(stream),
            self.update,
            checkpoint_dir,
            interval,
            self.output_mode,
        )

    def catch_up(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Process all available data and return the table."""
        self.follow(stream, checkpoint_dir).awaitTermination()
        return self.read()
