"""Export all tracks in a global sort order for consumers that read sequentially."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.operators.running import with_group_position
from skywake.operators.timeline import SLICE_COLUMN, TRACK_TIMELINE
from skywake.plans.transform import OBSERVATION_KEY, read_observations
from skywake.sources.folder import Folder
from skywake.sources.scratch import new_scratch_path, staged

# Spark pads part numbers to five digits, so file names would sort incorrectly beyond this limit.
MAX_FILES = 100_000


def number_observations(observations: DataFrame) -> DataFrame:
    """Add row numbers ordered by aircraft and time: `row_no` globally and `point_no` per track.

    Offsets are a running sum of row counts per aircraft and hour. Rows are then numbered within
    each hour, so neither the whole table nor a long track is processed by a single task.
    """
    sliced = TRACK_TIMELINE.sliced(observations)
    hourly_counts = sliced.groupBy("acft_id", SLICE_COLUMN).count()
    offsets = with_group_position(
        hourly_counts, [], ["acft_id", SLICE_COLUMN], F.col("count")
    ).withColumn(
        "track_position", F.min("position").over(Window.partitionBy("acft_id"))
    )
    row_no = F.col("position") + F.row_number().over(TRACK_TIMELINE.within_slice())
    return (
        sliced.join(offsets, ["acft_id", SLICE_COLUMN])
        .withColumn("row_no", row_no)
        .withColumn("point_no", F.col("row_no") - F.col("track_position"))
        .select(*observations.columns, "row_no", "point_no")
    )


def export_tracks(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered positions to a new folder, sorted by `row_no` across files in name order."""
    spark = observations.sparkSession
    position_columns = ("lat", "lon", "alt_baro")
    num_files = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_FILES)
    with staged(observations.select(*OBSERVATION_KEY, *position_columns)) as points:
        numbered = number_observations(points).select(
            "row_no", *OBSERVATION_KEY, "point_no", *position_columns
        )
        ordered = numbered.repartitionByRange(num_files, "row_no").sortWithinPartitions(
            "row_no"
        )
        with Folder(spark, output_dir).draft() as path:
            ordered.write.parquet(path)
    return spark.read.schema(numbered.schema).parquet(output_dir)


def sorted_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations sorted by aircraft and time, and return the exported rows."""
    return export_tracks(
        read_observations(spark, data_dir), new_scratch_path(spark, "export")
    )
