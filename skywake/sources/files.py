"""Helpers for Spark's file readers and Parquet writer."""

import math
import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folders(
    spark: SparkSession, base: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders under `base`, deriving partition columns from the paths."""
    if not folders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base)
    return reader.parquet(*folders).select(schema.names)


def rebalance_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    partitions: Collection[str],
    salt_by: str,
) -> DataFrame:
    """Rebalance rows for writing to `partitions`. Pass an empty collection if they are unknown.

    Spark coalesces small shuffle partitions and splits large ones, but can still assign a million
    rows of one partition to a single task. When there are fewer partitions than cores, each is
    therefore salted with a hash of the `salt_by` column.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not partition_by or not 0 < len(partitions) < num_cores:
        return df.hint("rebalance", *partition_by)
    salt = F.pmod(
        F.xxhash64(salt_by), F.lit(math.ceil(2 * num_cores / len(partitions)))
    )
    salted = df.withColumn("_share", salt)
    return salted.hint("rebalance", *partition_by, "_share").drop("_share")


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd, which compresses better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append rows to `path` and return the count observed on write. `_SUCCESS` is written last."""
    committer_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # With a shared attempt ID, this job would also commit leftover output from a failed job.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30)),
    }
    write_metrics = Observation()
    writer = df.observe(write_metrics, F.count("*").alias("rows")).write.options(
        **committer_options
    )
    codec = get_parquet_codec(df.sparkSession)
    writer.parquet(
        path, mode="append", partitionBy=list(partition_by) or None, compression=codec
    )
    return write_metrics.get["rows"]


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
