"""Update the altitude and speed reports incrementally, without rescanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.means import partial_mean_aggregates
from skywake.schemas import DOUBLE, LONG, STRING, schema
from skywake.sources.changes import ChangeLog
from skywake.sources.dataset import read_table, stream_table
from skywake.sources.scratch import new_scratch_path
from skywake.streaming.runner import LiveTable
from skywake.warehouse.reports import aggregate_with_aircraft_class

GROUP_KEY_SCHEMA = schema(region=STRING, aircraft_type=STRING)
SUMS_SCHEMA = schema(
    facts=LONG,
    altitude_sum=DOUBLE,
    altitude_count=LONG,
    speed_sum=DOUBLE,
    speed_count=LONG,
)
TOTALS_SCHEMA = schema(
    GROUP_KEY_SCHEMA, SUMS_SCHEMA, min_speed=DOUBLE, max_speed=DOUBLE, last_batch=STRING
)


class LiveTotals(LiveTable):
    """Altitude and speed metrics per region and aircraft class, from an append-only fact stream.

    Each batch is merged into the stored totals. Updated groups record the batch label, so a
    replayed batch is not double-counted. Classes come from the `aircraft` dimension.
    """

    def __init__(self, spark: SparkSession, path: str, aircraft: DataFrame):
        self.totals = ChangeLog(spark, path, TOTALS_SCHEMA, GROUP_KEY_SCHEMA.names)
        self.aircraft = aircraft

    def update(self, batch: DataFrame, batch_label: str) -> None:
        stored_totals = self.totals.read()
        batch_totals = aggregate_with_aircraft_class(
            batch,
            self.aircraft,
            ["region"],
            facts=F.count("*"),
            min_speed=F.min("speed"),
            max_speed=F.max("speed"),
            **partial_mean_aggregates("altitude"),
            **partial_mean_aggregates("speed"),
        )
        aggregates = alias_columns(
            **{name: F.sum(name) for name in SUMS_SCHEMA.names},
            min_speed=F.min("min_speed"),
            max_speed=F.max("max_speed"),
            is_counted=F.bool_or(F.col("last_batch").eqNullSafe(batch_label)),
            is_touched=F.bool_or(F.isnull("last_batch")),
        )
        combined = stored_totals.unionByName(batch_totals, allowMissingColumns=True)
        updates = (
            combined.groupBy(GROUP_KEY_SCHEMA.names)
            .agg(*aggregates)
            .filter("is_touched AND NOT is_counted")
        )
        self.totals.put(updates.withColumn("last_batch", F.lit(batch_label)))

    def read(self) -> DataFrame:
        return self.totals.read().select(
            *GROUP_KEY_SCHEMA.names,
            "facts",
            F.try_divide("altitude_sum", "altitude_count").alias("avg_altitude"),
            "min_speed",
            "max_speed",
            F.try_divide("speed_sum", "speed_count").alias("avg_speed"),
        )


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored facts and return the aggregated altitude and speed report."""
    aircraft = read_table(spark, data_dir, "stored_aircraft")
    table = LiveTotals(spark, new_scratch_path(spark, "live-totals"), aircraft)
    facts = stream_table(spark, data_dir, "stored_activity")
    return table.catch_up(facts, new_scratch_path(spark, "progress"))
