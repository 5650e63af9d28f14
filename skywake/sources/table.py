"""Keyed inserts and upserts on plain Parquet folders."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from skywake import schemas
from skywake.functions.time import utc_date
from skywake.sources.files import append_rows, read_folders, rebalance_for_write
from skywake.sources.folder import Folder
from skywake.sources.scratch import staged

_UNPARTITIONED = ""

# Minimum average number of rows per output file for writing without a shuffle.
MIN_FILE_ROWS = 25_000
# Broadcast up to this many changed rows (about 100 MB). Larger change sets use a shuffle.
MAX_BROADCAST_CHANGES = 1_000_000


class Partitioning(NamedTuple):
    """A partition column and the expression that derives it."""

    name: str
    kind: DataType
    value: Column

    def names_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values. There is one per date or run, so the list is small."""
        return sorted(df.agg(F.collect_set(self.value.cast("string"))).first()[0])

    def fills_files(self, df: DataFrame) -> bool:
        """Return whether writing stored or cached rows without a shuffle would avoid small files."""
        file_counts_df = df.groupBy(F.spark_partition_id(), self.value).count()
        return (
            file_counts_df.agg(F.zeroifnull(F.avg("count"))).first()[0] >= MIN_FILE_ROWS
        )


def partition_by_date(timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("activity_date", DateType(), utc_date(timestamp_col))


def partition_by_run() -> Partitioning:
    """Partition by `run_id`."""
    return Partitioning("run_id", schemas.STRING, F.col("run_id"))


def fits_broadcast(changes_df: DataFrame) -> bool:
    """Return whether a stored change set is small enough to broadcast its keys and a few values."""
    return changes_df.count() <= MAX_BROADCAST_CHANGES


class Table:
    """A single-writer Parquet table stored in `<path>/revision=<n>/<partition>=<value>/`.

    Inserts append files. Updates are copy-on-write: affected partitions are written to a new
    revision, which is committed once Spark writes its `_SUCCESS` marker. Each partition is read
    from the latest revision that contains it. Nothing is overwritten, so a failed update loses no
    rows and concurrent readers are unaffected. Partition names are their values cast to strings.

    Updates should be infrequent. Use `ChangeLog` for a table updated in every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.partitioning = partitioning
        self._partition_columns = [partitioning.name] if partitioning else []
        partition_fields = (
            {partitioning.name: partitioning.kind} if partitioning else {}
        )
        self.schema = schemas.schema(schema, **partition_fields)

    def exists(self) -> bool:
        """Return whether the table has a committed revision, even an empty one."""
        return bool(self._revisions())

    def locations(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map each partition to its current folder. An unpartitioned table has one, named ""."""
        return {
            name: self._location(rev, name).path
            for name, rev in self._current(partitions).items()
        }

    def superseded(self) -> list[str]:
        """List folders replaced by updates, which can be deleted once no running job reads them."""
        current = self._current()
        revisions = self._revisions()
        in_use = {*current.values(), *revisions[-1:]}
        stale_revisions = [
            (rev, _UNPARTITIONED) for rev in revisions if rev not in in_use
        ]
        stale_partitions = [
            (rev, name)
            for rev, name in self._written(sorted(in_use))
            if rev < current[name]
        ]
        return [
            self._location(rev, name).path
            for rev, name in sorted(stale_revisions + stale_partitions)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all), with the partition column."""
        folders = list(self.locations(partitions).values())
        return read_folders(self.spark, self.folder.path, folders, self.schema)

    def as_sql(self) -> str:
        """Build a SQL query for a non-empty table. It reflects later inserts, but not updates."""
        latest, older_partitions = self._newest_and_older()
        cases = "".join(
            f"WHEN '{name}' THEN {revision} "
            for name, revision in older_partitions.items()
        )
        revision_expr = (
            f"CASE {self.partitioning.name} {cases}ELSE {latest} END"
            if older_partitions
            else latest
        )
        escaped_path = self.folder.path.replace("`", "``")
        columns = ", ".join(self.schema.names)
        return f"SELECT {columns} FROM parquet.`{escaped_path}` WHERE revision = {revision_expr}"

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        return self.partitioning.names_in(df) if self.partitioning else [_UNPARTITIONED]

    def append(
        self, df: DataFrame, partitions: Collection[str] = (), in_place: bool = False
    ) -> int:
        """Append rows without checking for existing keys, and return the row count.

        Passing `partitions` speeds up the write. Set `in_place` to skip rebalancing when the rows
        would already produce large enough files.
        """
        if not self.exists():
            return self._write_revision(self._arrange(df, partitions, in_place), [])
        latest, older_partitions = self._newest_and_older()
        revision = F.lit(latest)
        if older_partitions:
            lookup = F.map_from_arrays(
                F.lit(list(older_partitions)), F.lit(list(older_partitions.values()))
            )
            revision = F.coalesce(
                lookup[self.partitioning.value.cast("string")], revision
            )
        output_df = self._arrange(df, partitions, in_place, revision=revision)
        return append_rows(
            output_df, self.folder.path, ["revision", *self._partition_columns]
        )

    def add_partition(self, name: str, df: DataFrame) -> None:
        """Write a new partition atomically. Do nothing if it already exists."""
        if not self.exists():
            self.replace(df, [name])
        elif not self.locations([name]):
            with self._location(self._revisions()[-1], name).draft() as path:
                append_rows(self._arrange(df).drop(*self._partition_columns), path)

    def insert_missing(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        in_place: bool = False,
    ) -> int:
        """Insert the rows whose keys are not in the table, and return the number inserted.

        `df` must have one row per key. Only its partitions are scanned; pass them if they are
        known. Retrying an interrupted insert adds only the remaining rows. With `in_place` (see
        `append`), rows in new partitions are not shuffled at all.
        """
        if self.exists():
            partitions = self.partitions_of(df) if partitions is None else partitions
            df = self._missing(df, partitions, in_place)
        return self.append(df, partitions or (), in_place)

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Delete the rows given in `remove`, then insert or replace the rows of `df` by key.

        A key must always map to the same partition; only the affected partitions are rewritten.
        """
        if not self.exists():
            self.replace(df)
            return
        changes_df = self._conform(df).withColumn("_stays", F.lit(True))
        if remove is not None:
            changes_df = changes_df.unionByName(
                self._conform(remove).withColumn("_stays", F.lit(False))
            )
        with staged(changes_df) as staged_df:
            partitions = self.partitions_of(staged_df)
            if partitions:
                existing_df = self.read(partitions)
                in_place = self.partitioning and self.partitioning.fills_files(
                    existing_df
                )
                merge_fn = (
                    self._patched
                    if in_place and fits_broadcast(staged_df)
                    else self._merged
                )
                self._write_revision(merge_fn(existing_df, staged_df), partitions)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> int:
        """Replace the contents of the partitions present in `df`, and return the row count.

        Any of `partitions` with no rows in `df` is left empty.
        """
        return self._write_revision(self._arrange(df), partitions)

    def merge_files(self, partitions: Collection[str]) -> int:
        """Compact partitions fragmented by many small inserts, and return their row count."""
        return self.replace(self.read(partitions)) if self.locations(partitions) else 0

    def _write_revision(self, output_df: DataFrame, partitions: Collection[str]) -> int:
        attempted_revisions = [
            _parse_revision_number(name) for name in self.folder.find("revision=*")
        ]
        revision = max(attempted_revisions, default=0) + 1
        for name in partitions:
            self._location(revision, name).create()
        path = self._location(revision, _UNPARTITIONED).path
        return append_rows(output_df, path, self._partition_columns)

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into existing rows and sort for writing. As in a join, null keys never match.

        A single range shuffle both co-locates each change with its existing row and sizes the files.
        """
        sort_cols = [*self._partition_columns, *self.key]
        has_null_key = F.array_contains(
            F.array(*[F.isnull(name) for name in self.key]), True
        )
        is_unchanged = (
            F.count("_stays").over(Window.partitionBy(*sort_cols)) == 0
        ) | has_null_key
        return (
            existing_df.unionByName(changes_df, allowMissingColumns=True)
            .repartitionByRange(*sort_cols)
            .withColumn("_stays", F.coalesce("_stays", is_unchanged))
            .filter("_stays")
            .select(self.schema.names)
            .sortWithinPartitions(sort_cols)
        )

    def _patched(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Like `_merged`, but broadcast a small change set to avoid shuffling existing rows."""
        unchanged_df = existing_df.join(
            F.broadcast(changes_df.select(self.key)), self.key, "left_anti"
        )
        upserts_df = self._balanced(changes_df.filter("_stays"))
        return self._arrange(unchanged_df.unionByName(upserts_df), in_place=True)

    def _missing(
        self, df: DataFrame, partitions: Collection[str], in_place: bool
    ) -> DataFrame:
        """Return the rows with new keys. Rows in new partitions skip the anti-join's shuffle."""
        existing_partitions = list(self._current(partitions))

        def drop_existing_keys(candidates_df: DataFrame) -> DataFrame:
            new_df = candidates_df.join(
                self.read(existing_partitions), self.key, "left_anti"
            )
            # The join filters and redistributes rows, so rebalance them to avoid small files.
            return (
                self._balanced(new_df, existing_partitions)
                if in_place and existing_partitions
                else self._conform(new_df)
            )

        if len(existing_partitions) in (0, len(partitions)):
            return drop_existing_keys(df)
        may_exist = (
            self.partitioning.value.cast("string")
            .isin(existing_partitions)
            .eqNullSafe(True)
        )
        return drop_existing_keys(df.filter(may_exist)).unionByName(
            self._conform(df.filter(~may_exist))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.partitioning:
            df = df.withColumn(self.partitioning.name, self.partitioning.value)
        return df.select(self.schema.names).to(self.schema)

    def _balanced(self, df: DataFrame, partitions: Collection[str] = ()) -> DataFrame:
        """Rebalance rows to control output file size, splitting large partitions."""
        return rebalance_for_write(
            self._conform(df), self._partition_columns, partitions, self.key[0]
        )

    def _arrange(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        in_place: bool = False,
        **outer_partitions: Column,
    ) -> DataFrame:
        """Rebalance rows unless `in_place` is set, then sort them by key within partitions."""
        output_df = self._conform(df) if in_place else self._balanced(df, partitions)
        sort_cols = [*outer_partitions, *self._partition_columns, *self.key]
        return output_df.withColumns(outer_partitions).sortWithinPartitions(sort_cols)

    def _revisions(self) -> list[int]:
        return sorted(
            _parse_revision_number(name)
            for name in self.folder.find("revision=*/_SUCCESS")
        )

    def _written(self, revisions: Sequence[int]) -> list[tuple[int, str]]:
        """List the (revision, partition) pairs in the given revisions."""
        if not self.partitioning:
            return [(revision, _UNPARTITIONED) for revision in revisions]
        return [
            (revision, match.partition("=")[2])
            for revision in revisions
            for match in self._location(revision, _UNPARTITIONED).find(
                f"{self.partitioning.name}=*"
            )
        ]

    def _current(self, partitions: Collection[str] | None = None) -> dict[str, int]:
        """Map each partition to its latest revision. Passing `partitions` avoids a full listing."""
        revisions = self._revisions()
        if partitions is None or not self.partitioning:
            current = {name: revision for revision, name in self._written(revisions)}
            return current if partitions is None or _UNPARTITIONED in partitions else {}
        candidates = ((revision, name) for revision in revisions for name in partitions)
        return {
            name: rev for rev, name in candidates if self._location(rev, name).exists()
        }

    def _newest_and_older(self) -> tuple[int, dict[str, int]]:
        """Return the latest revision and the partitions that are still read from earlier ones."""
        *earlier, latest = self._revisions()
        current = self._current() if earlier else {}
        return latest, {
            name: revision for name, revision in current.items() if revision != latest
        }

    def _location(self, revision: int, partition: str) -> Folder:
        folder = self.folder / f"revision={revision}"
        return (
            folder
            if partition == _UNPARTITIONED
            else folder / f"{self.partitioning.name}={partition}"
        )


def _parse_revision_number(relative_path: str) -> int:
    return int(relative_path.partition("/")[0].removeprefix("revision="))
