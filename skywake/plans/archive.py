"""Compact small snapshot files into a versioned archive from which raw input can be restored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from skywake.functions import alias_columns
from skywake.functions.time import utc_date
from skywake.operators.keys import first_per_key
from skywake.schemas import INT, LANDED_FILE, LONG, STRING, TIMESTAMP, schema
from skywake.sources.dataset import read_table
from skywake.sources.landing import (
    SNAPSHOT_MARKER,
    deduplicate_files,
    read_empty_snapshots,
    read_landing_folder,
)
from skywake.sources.runs import RunStore
from skywake.sources.scratch import new_scratch_path, staged

CONTENT_SCHEMA = schema(sha256=STRING, payload=BinaryType())
ENTRY_SCHEMA = schema(
    file_name=STRING,
    landed_at=TIMESTAMP,
    sha256=STRING,
    size_bytes=LONG,
    version=INT,
    added_on=DateType(),
)


class SnapshotArchive:
    """A content-addressed store of deduplicated payloads, with entries mapping files to hashes.

    Version n consists of the entries of versions 1 to n. The archive is append-only and payloads
    are written before their entries, so an interrupted call is safe to retry. An entry with a null
    hash marks an unreadable file, which is retried on the next call.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.contents = RunStore(spark, f"{path}/contents", CONTENT_SCHEMA)
        self.entries = RunStore(spark, f"{path}/entries", ENTRY_SCHEMA)

    def add(self, landed_files: DataFrame) -> None:
        """Archive snapshots with new file names, creating one version per UTC landing date."""
        unarchived = landed_files.filter(
            F.col("file_name").contains(SNAPSHOT_MARKER)
        ).join(self._files(), "file_name", "left_anti")
        metadata_cols = alias_columns(
            sha256=F.sha2("payload", 256), size_bytes=F.length("payload").cast(LONG)
        )
        with staged(unarchived.select("*", *metadata_cols)) as new_files:
            landing_date = utc_date("landed_at")
            dates = sorted(new_files.agg(F.collect_set(landing_date)).first()[0])
            if not dates:
                return
            payloads = first_per_key(
                new_files.filter(F.isnotnull("sha256")), ["sha256"], ["file_name"]
            )
            new_payloads = payloads.join(self.contents.read(), "sha256", "left_anti")
            self.contents.write(new_payloads.hint("rebalance"))

            last_version, last_date = (
                self.entries.read().agg(F.max("version"), F.max("added_on")).first()
            )
            version_cols = {
                "version": (
                    F.array_position(F.lit(dates), landing_date) + (last_version or 0)
                ).cast(INT),
                "added_on": F.greatest(landing_date, F.lit(last_date)),
            }
            self.entries.write(deduplicate_files(new_files).withColumns(version_cols))

    def restore(self, version: int | None = None) -> DataFrame:
        """Return the landed files as of `version` (default: latest), with their archive metadata.

        `first_file` is the earliest file with an identical payload. Reading a payload that is
        missing or fails checksum verification raises an error.
        """
        files = self._files()
        if version is not None:
            files = files.filter(F.col("version") <= version)
        first_file = F.min(F.struct("landed_at", "file_name"))["file_name"].alias(
            "first_file"
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("the archive has lost the bytes of "), "file_name")
        )
        verified_payload = F.when(
            F.sha2("payload", 256) == F.col("sha256"), F.col("payload")
        )
        payloads = (
            files.groupBy("sha256")
            .agg(first_file)
            .join(self.contents.read(), "sha256", "left")
        )
        return (
            files.join(payloads, "sha256")
            .withColumn("payload", verified_payload.otherwise(integrity_error))
            .select(*LANDED_FILE.names, "version", "added_on", "first_file")
        )

    def versions(self) -> DataFrame:
        """Return each version's date, added and failed file counts, and new payload bytes stored."""
        counts = (
            self.entries.read()
            .groupBy("version", "added_on")
            .agg(
                *alias_columns(
                    files_added=F.count("sha256"),
                    files_failed=F.count_if(F.isnull("sha256")),
                )
            )
        )
        payloads_by_version = first_per_key(
            self._files(), ["sha256"], ["version"]
        ).groupBy("version")
        sizes = payloads_by_version.agg(F.sum("size_bytes").alias("bytes_stored"))
        return counts.join(sizes, "version", "left").fillna(0).orderBy("version")

    def _files(self) -> DataFrame:
        return self.entries.read().filter(F.isnotnull("sha256"))


def archive_folder(
    spark: SparkSession, landing_dir: str, archive_dir: str
) -> DataFrame:
    """Archive new snapshots from a landing folder and return per-version statistics."""
    archive = SnapshotArchive(spark, archive_dir)
    empty_snapshots = read_empty_snapshots(spark, landing_dir)
    archive.add(read_landing_folder(spark, landing_dir).unionByName(empty_snapshots))
    return archive.versions()


def version_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed snapshots and return metadata for each file restored from the latest version."""
    archive = SnapshotArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "raw_snapshots"))
    metadata_cols = alias_columns(
        size_bytes=F.length("payload").cast(LONG), sha256=F.sha2("payload", 256)
    )
    return archive.restore().select(
        "file_name", "added_on", *metadata_cols, "first_file"
    )
