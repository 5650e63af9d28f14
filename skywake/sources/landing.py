"""Read landed snapshot files as rows of `file_name`, `landed_at` and `payload`.

Files come either from a landing folder, where a poller writes one per poll, or from an archive: a
Parquet table with one row per file, which avoids storing millions of small files.

Reading a folder produces a row with a null payload for each listed file, and a second row for each
readable snapshot. `deduplicate_files` deduplicates these after parsing, when the rows are small.
This way unreadable snapshots are counted without shuffling any payload or reading it twice.
"""

from datetime import UTC, datetime
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import alias_columns
from skywake.operators.keys import first_per_key
from skywake.sources.files import create_file_stream_reader
from skywake.sources.folder import Folder
from skywake.sources.scratch import materialize

# File name substring that distinguishes snapshots from other files in the landing folder.
SNAPSHOT_MARKER = "aircraft_"

# Larger files do not fit in a single value during parsing and are treated as unreadable.
MAX_SNAPSHOT_BYTES = 1 << 30

# Below this size per core, an archive has too few row groups to keep every core busy.
_ROW_GROUP_BYTES = 128 << 20

_BINARY_FILE_DDL = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_FOLDER_READ_OPTIONS = {
    # Disable partition discovery, or a `key=value` subfolder would hide all its sibling files.
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the top-level files of a landing folder. Spark skips empty and hidden files."""
    files_df = spark.read.load(path, "binaryFile", **_FOLDER_READ_OPTIONS)
    listing_df, payloads_df = _split_listing_and_payloads(files_df, path)
    # Materialize the listing now so it includes files that are deleted before they are read.
    return materialize(listing_df).union(payloads_df)


def stream_landing_folder(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream each file in a landing folder once, with at most `max_files` per micro-batch."""
    reader = create_file_stream_reader(spark, _BINARY_FILE_DDL, max_files)
    listing_df, payloads_df = _split_listing_and_payloads(
        reader.load(path, "binaryFile", **_FOLDER_READ_OPTIONS), path
    )
    return listing_df.union(payloads_df)


def find_missing_snapshots(
    batch_df: DataFrame, checkpoint_dir: str, batch_id: int
) -> DataFrame | None:
    """Return landed-file rows for snapshots assigned to a batch but deleted before being read.

    These files are recorded only in the checkpoint's source log. Returns None if there are none.
    """
    spark = batch_df.sparkSession
    logs = (
        Folder(spark, f"{checkpoint_dir}/sources/0/{batch_id}{suffix}")
        for suffix in ("", ".compact")
    )
    log_paths = [log.path for log in logs if log.exists()]
    missing_files = (
        spark.read.json(log_paths, "path STRING, timestamp LONG, batchId LONG")
        .withColumn("file_name", F.substring_index("path", "/", -1))
        .filter(
            (F.col("batchId") == batch_id)
            & F.col("file_name").contains(SNAPSHOT_MARKER)
        )
        .join(batch_df.select("file_name").distinct(), "file_name", "left_anti")
        .toArrow()
    )
    rows = [
        (
            unquote(file["file_name"]),
            datetime.fromtimestamp(file["timestamp"] / 1000, UTC),
            None,
        )
        for file in missing_files.to_pylist()
        if not Folder(spark, unquote(file["path"])).exists()
    ]
    return spark.createDataFrame(rows, schemas.LANDED_FILE) if rows else None


def read_empty_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Return a folder's top-level zero-byte snapshots, which Spark lists but never scans."""
    files_df = spark.read.load(path, "binaryFile", **_FOLDER_READ_OPTIONS)
    folder = Folder(spark, path)
    listing_df = spark.createDataFrame(
        [(uri,) for uri in files_df.inputFiles()], "uri string"
    )
    unscanned_df = (
        listing_df.filter(
            _is_direct_child(folder, "uri") & F.col("uri").contains(SNAPSHOT_MARKER)
        )
        .select(F.substring_index("uri", "/", -1))
        .subtract(
            files_df.filter(_is_direct_child(folder)).select("_metadata.file_name")
        )
    )
    file_names = [unquote(name) for (name,) in unscanned_df.toLocalIterator()]
    rows = [(name, (folder / name).modified_at(), b"") for name in file_names]
    return spark.createDataFrame(rows, schemas.LANDED_FILE).filter(
        F.isnotnull("landed_at")
    )


def read_landing_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read landed files from a Parquet archive."""
    return repartition_small_archive(
        spark.read.schema(schemas.LANDED_FILE).parquet(path), path
    )


def repartition_small_archive(landed_df: DataFrame, archive_path: str) -> DataFrame:
    """Repartition a small archive across all cores, since parsing costs far more than reading."""
    num_cores = landed_df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        Folder(landed_df.sparkSession, archive_path).size()
        < num_cores * _ROW_GROUP_BYTES
    )
    return landed_df.repartition(num_cores, "file_name") if is_small else landed_df


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Keep one row per file, preferring the row with a non-null `size_bytes`."""
    return first_per_key(files_df, ["file_name"], [F.desc_nulls_last("size_bytes")])


def _is_direct_child(folder: Folder, uri: str = "_metadata.file_path") -> Column:
    """Build a filter for a folder's top-level files. Spark applies it before opening a file."""
    depth = urlsplit(folder.uri()).path.rstrip("/").count("/") + 1
    return F.col(uri).rlike(rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}\z")


def _split_listing_and_payloads(
    files_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    top_level_df = files_df.filter(
        _is_direct_child(Folder(files_df.sparkSession, path))
    )
    is_snapshot = F.col("_metadata.file_name").contains(SNAPSHOT_MARKER)
    snapshots_df = top_level_df.filter(
        is_snapshot & (F.col("length") <= MAX_SNAPSHOT_BYTES)
    )
    metadata_cols = alias_columns(
        file_name=F.substring_index("path", "/", -1), landed_at="modificationTime"
    )
    listing_df = top_level_df.select(
        *metadata_cols, F.lit(None).cast("binary").alias("payload")
    )
    return listing_df, snapshots_df.select(
        *metadata_cols, F.col("content").alias("payload")
    )
