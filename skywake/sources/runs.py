"""Folders of immutable Parquet runs, each identified by its UTC write time to the second."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skywake import schemas
from skywake.sources.files import append_rows, create_file_stream_reader, read_folders
from skywake.sources.folder import Folder

# Timestamp format for run IDs. Lexicographic order matches chronological order.
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"

_WITHDRAWN = "_withdrawn"


class Run(NamedTuple):
    """The ID, path and row count of a written run."""

    run_id: str
    path: str
    rows: int


class RunStore:
    """Runs stored in `<path>/run_id=<timestamp>/`, readable as one partitioned dataset.

    Each run is written to a hidden staging path and then renamed, so readers never see a partial
    run. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._stored_schema = schemas.schema(schema, run_id=schemas.STRING)
        self._by_label: dict[str, str] | None = None
        self._newest: list[str] = []

    def run_ids(self) -> list[str]:
        """Return the IDs of all completed runs that have not been withdrawn, oldest first."""
        withdrawn_ids = set((self.folder / _WITHDRAWN).find("*"))
        return [run_id for run_id in self._stored_ids() if run_id not in withdrawn_ids]

    def withdraw(self, run_id: str) -> None:
        """Soft-delete a run. Its files are kept and it can still be read by ID."""
        (self.folder / _WITHDRAWN / run_id).create()

    def holds(self, run_id: str) -> bool:
        """Return whether a run exists, even if it has been withdrawn."""
        return self._run_folder(run_id).exists()

    def read(self, run_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given runs, by default all that are not withdrawn, including `run_id`."""
        selected_ids = self.run_ids() if run_ids is None else run_ids
        folders = [self._run_folder(run_id).path for run_id in selected_ids]
        return read_folders(self.spark, self.folder.path, folders, self._stored_schema)

    def read_run(self, run: Run) -> DataFrame:
        """Read a single run, without the `run_id` column."""
        return self.read([run.run_id]).drop("run_id")

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and new runs, with at most `max_files` files per micro-batch."""
        self.folder.create()
        return create_file_stream_reader(
            self.spark, self._stored_schema, max_files
        ).parquet(self.folder.path)

    def write(self, rows: DataFrame, label: str | None = None) -> Run:
        """Write a run whose ID sorts after all existing ones.

        A `label` is appended to the timestamp and makes the write idempotent: if a run with this
        label exists, it is returned and nothing is written. Consecutive labelled writes, such as
        those from a stream, list the existing runs only once.
        """
        if self._by_label is None or not label:
            run_ids = self._stored_ids()
            self._by_label = {run_id.partition("-")[2]: run_id for run_id in run_ids}
            self._newest = run_ids[-1:]
        if label and (run_id := self._by_label.get(label)):
            return Run(
                run_id, self._run_folder(run_id).path, self.read([run_id]).count()
            )

        run_id = next_run_id(self._newest) + (f"-{label}" if label else "")
        with self._run_folder(run_id).draft() as path:
            row_count = append_rows(rows.select(self.schema.names), path)
        self._by_label[label or ""], self._newest = run_id, [run_id]
        return Run(run_id, self._run_folder(run_id).path, row_count)

    def _stored_ids(self) -> list[str]:
        return [name.removeprefix("run_id=") for name in self.folder.find("run_id=*")]

    def _run_folder(self, run_id: str) -> Folder:
        return self.folder / f"run_id={run_id}"


def write_run(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a new run under `path` and read them back."""
    store = RunStore(rows.sparkSession, path, rows.schema)
    return store.read_run(store.write(rows))


def next_run_id(run_ids: Sequence[str]) -> str:
    """Return an ID for the current UTC time, or one second after the latest run if that is later."""
    run_time = datetime.now(timezone.utc).replace(tzinfo=None)
    if run_ids:
        latest_time = datetime.strptime(max(run_ids).partition("-")[0], RUN_ID_FORMAT)
        run_time = max(run_time, latest_time + timedelta(seconds=1))
    return run_time.strftime(RUN_ID_FORMAT)
