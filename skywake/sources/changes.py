"""Merge-on-read keyed tables for streaming jobs, stored as append-only change logs."""

import re
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skywake import schemas
from skywake.operators.keys import first_per_key
from skywake.session import run_concurrently
from skywake.sources.files import append_rows, read_folders, rebalance_for_write
from skywake.sources.folder import Folder
from skywake.sources.scratch import staged
from skywake.sources.table import Partitioning

COMPACTION_THRESHOLD = 50

_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class ChangeLog:
    """A single-writer Parquet change log in `<path>/<partition>=<value>/generation=<n>/`.

    Each write appends only its own rows, using the partition's next version, and reads return the
    latest version per key. After `compact_after` writes, a partition is compacted into a new
    generation. A batch's file listing and I/O are therefore independent of other partitions and of
    the number of earlier batches. To recover from a partially failed write, retry it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        """Initialize the change log. Each key must always map to the same partition."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self._fixed_partitions = None if partitioning else ["all"]
        self.partitioning = partitioning or Partitioning(
            "part", schemas.STRING, F.lit("all")
        )

    def partitions(self) -> list[str]:
        """Return all partition names in sorted order."""
        return [
            name.partition("=")[2]
            for name in self.folder.find(f"{self.partitioning.name}=*")
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of `partitions` (all by default). Key filters are pushed down."""
        return self._resolved(self._changes(partitions))

    def read_with_repeats(self, partitions: Collection[str]) -> DataFrame:
        """Read a log whose values never change per key. Rows written twice may be duplicated.

        Unlike `read`, this avoids a shuffle unless the partitions contain tombstones.
        """
        changes = self._changes(partitions)
        if changes.filter("removed").count():
            return self._resolved(changes)
        return changes.select(self.schema.names)

    def _changes(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            partitions = self._fixed_partitions or self.partitions()
        generations = {name: self._generation(name) for name in partitions}
        folders = [
            self._location(name, generation).path
            for name, generation in generations.items()
            if generation
        ]
        storage_schema = schemas.schema(
            self.schema, version=schemas.INT, removed=schemas.BOOLEAN
        )
        return read_folders(self.spark, self.folder.path, folders, storage_schema)

    def _resolved(self, changes: DataFrame) -> DataFrame:
        latest_changes = first_per_key(changes, self.key, [F.desc("version")])
        return latest_changes.filter("NOT removed").select(self.schema.names)

    def put(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        in_place: bool = False,
    ) -> None:
        """Upsert rows, which must be unique by key. Passing all their `partitions` avoids a scan.

        With known partitions, `in_place` skips the rebalance. Use it when each task already holds
        enough rows to write well-sized files.
        """
        self._append(
            rows, partitions or self._fixed_partitions, removed=False, in_place=in_place
        )

    def remove(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Delete stored rows by appending tombstones."""
        self._append(rows, partitions or self._fixed_partitions, removed=True)

    def _append(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None,
        removed: bool,
        in_place: bool = False,
    ) -> None:
        if partitions is None:
            with staged(rows.select(self.schema.names)) as staged_rows:
                self._append(
                    staged_rows, self.partitioning.names_in(staged_rows), removed
                )
            return
        if not partitions:
            return
        partition_names = list(partitions)
        write_targets = run_concurrently(
            self.spark, *(partial(self._next_place, name) for name in partition_names)
        )
        partition_column = self.partitioning.name
        partition_expr = self.partitioning.value
        generation, version = (
            F.map_from_arrays(F.lit(partition_names), F.lit(list(values)))[
                partition_expr.cast("string")
            ]
            for values in zip(*write_targets)
        )
        changes = self._conform(rows).withColumns(
            {
                partition_column: partition_expr,
                "generation": generation,
                "version": version,
                "removed": F.lit(removed),
            }
        )
        partition_by = [partition_column, "generation"]
        output_rows = (
            changes
            if in_place
            else rebalance_for_write(
                changes, [partition_column], partition_names, self.key[0]
            )
        )
        append_rows(
            output_rows.sortWithinPartitions(*partition_by, *self.key),
            self.folder.path,
            partition_by,
        )

    def _next_place(self, partition: str) -> tuple[int, int]:
        """Return the generation and version for a partition's next write, compacting if due."""
        generation = self._generation(partition) or 1
        files = self._location(partition, generation).find("part-*")
        write_count = len({_WRITE_ID_PATTERN.match(name)[1] for name in files})
        if write_count < self.compact_after:
            return generation, write_count
        rows = self.read([partition]).withColumns(
            {"version": F.lit(0), "removed": F.lit(False)}
        )
        with self._location(partition, generation + 1).draft() as path:
            append_rows(rows.hint("rebalance").sortWithinPartitions(self.key), path)
        return generation + 1, 1

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names).to(self.schema)

    def _generation(self, partition: str) -> int:
        """Return a partition's latest generation (1-based), or 0 if it has none."""
        generation_dirs = (self.folder / f"{self.partitioning.name}={partition}").find(
            "generation=*"
        )
        return max(
            (int(name.removeprefix("generation=")) for name in generation_dirs),
            default=0,
        )

    def _location(self, partition: str, generation: int) -> Folder:
        return (
            self.folder
            / f"{self.partitioning.name}={partition}/generation={generation}"
        )
