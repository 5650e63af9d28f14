"""Readers for a dataset: a folder with one `<table>.parquet` file or folder per input table.

Every job has an entry point that takes `(spark, data_dir)` and runs on such a folder. The dataset
is read-only; jobs write their output to a new location in scratch storage.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skywake import schemas
from skywake.sources.files import create_file_stream_reader
from skywake.sources.landing import read_landing_archive, repartition_small_archive

TABLE_SCHEMAS = {
    "raw_snapshots": schemas.LANDED_FILE,
    "validated_contacts": schemas.VALIDATED_CONTACT,
    "stored_aircraft": schemas.AIRCRAFT,
    "stored_locations": schemas.LOCATION,
    "stored_activity": schemas.FACT,
    "anomaly_reviews": schemas.REVIEW,
    "boundary_zones": schemas.ZONE,
}

# Default reference time for detecting future timestamps, fixed to keep dataset runs reproducible.
DATASET_AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return create_file_stream_reader(spark, TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's validated contacts from all runs."""
    return read_table(spark, data_dir, "validated_contacts")


def stream_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's validated contacts as a stream."""
    return stream_table(spark, data_dir, "validated_contacts")


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's landed files, ready for parsing."""
    return read_landing_archive(spark, f"{data_dir}/raw_snapshots.parquet")


def stream_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's landed files as a stream, ready for parsing."""
    landed_files = stream_table(spark, data_dir, "raw_snapshots")
    return repartition_small_archive(landed_files, f"{data_dir}/raw_snapshots.parquet")
