"""Compact overlapping validated runs into one date-partitioned dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.functions import alias_columns
from skywake.functions.time import epoch_ms_to_timestamp, utc_date
from skywake.operators.keys import first_per_key_with_aggregates
from skywake.sources.dataset import read_contacts
from skywake.sources.files import append_rows
from skywake.sources.folder import Folder
from skywake.sources.scratch import new_scratch_path


def compact_contacts(contacts: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate contacts and write them to a new folder partitioned by `poll_date`.

    Runs overlap because each validation reprocesses the files still in the landing folder. The row
    from the earliest run is kept, and `copies` records how many input rows it represents. The sum
    of `copies` must equal the input row count. The source runs are not modified.
    Returns the number of rows kept and removed per date.
    """
    deduplicated = (
        first_per_key_with_aggregates(
            contacts, ("source_file", "contact_idx"), ["run_id"], copies=F.count("*")
        )
        .select(*schemas.VALIDATED_CONTACT.names, "copies")
        .withColumn("poll_date", utc_date(epoch_ms_to_timestamp("snapshot_ms")))
    )
    reader = contacts.sparkSession.read.schema(deduplicated.schema)

    with Folder(contacts.sparkSession, output_dir).draft() as staging_path:
        rows_written = append_rows(
            deduplicated.hint("rebalance", "poll_date"), staging_path, ["poll_date"]
        )
        actual_counts = tuple(
            reader.parquet(staging_path)
            .agg(F.count("*"), F.zeroifnull(F.sum("copies")))
            .first()
        )
        expected_counts = (rows_written, contacts.count())
        if actual_counts != expected_counts:
            raise OSError(
                f"{staging_path} holds (rows, copies) {actual_counts} instead of {expected_counts}"
            )

    by_date = reader.parquet(output_dir).groupBy("poll_date")
    return by_date.agg(
        *alias_columns(
            rows_kept=F.count("*"),
            rows_removed=F.sum(F.col("copies") - 1),
            source_files=F.count_distinct("source_file"),
        )
    )


def compact_validated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the validated runs and return the number of rows kept and removed per poll date."""
    return compact_contacts(
        read_contacts(spark, data_dir), new_scratch_path(spark, "compacted")
    )
