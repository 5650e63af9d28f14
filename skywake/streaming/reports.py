"""Record a snapshot of the standard warehouse reports after each delivery."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from skywake.operators.keys import first_per_key
from skywake.schemas import DOUBLE, STRING, schema
from skywake.sources.dataset import DATASET_AS_OF, stream_landed
from skywake.sources.runs import RunStore
from skywake.sources.scratch import new_scratch_path
from skywake.streaming.ingest import start_warehouse_load
from skywake.warehouse.reports import REPORTS
from skywake.warehouse.star import StarSchema, Warehouse

METRIC_KEY_SCHEMA = schema(loaded_on=DateType(), measure=STRING, group_name=STRING)
METRIC_SCHEMA = schema(METRIC_KEY_SCHEMA, value=DOUBLE)


class ReportHistory:
    """Report metrics stored alongside the warehouse tables, with one run per delivery."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.runs = RunStore(
            warehouse.spark, f"{warehouse.path}/report_history", METRIC_SCHEMA
        )

    def follow(
        self,
        landed: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        as_of: datetime | None = None,
    ) -> StreamingQuery:
        """Stream landed files into the warehouse and record the reports after each delivery."""
        return start_warehouse_load(
            landed,
            self.warehouse,
            checkpoint_dir,
            interval,
            as_of,
            after_delivery=self.record,
        )

    def record(self, load_date: str, batch_label: str) -> None:
        """Snapshot the reports from the registered views. A replay keeps the original snapshot."""
        star = StarSchema(*map(self.warehouse.spark.table, self.warehouse.tables))
        reports = (build_report(star) for build_report in REPORTS.values())
        metrics = reduce(DataFrame.union, map(_unpivot_report, reports))
        self.runs.write(
            metrics.withColumn("loaded_on", F.lit(load_date).cast("date")), batch_label
        )

    def read(self) -> DataFrame:
        """Return the metrics per load date, keeping the latest if a date spans several batches."""
        latest = first_per_key(
            self.runs.read(), METRIC_KEY_SCHEMA.names, [F.desc("run_id")]
        )
        return latest.select(METRIC_SCHEMA.names)


def _unpivot_report(report: DataFrame) -> DataFrame:
    group_column, *measures = report.columns
    value_columns = [F.col(name).cast("double").alias(name) for name in measures]
    wide_report = report.select(F.col(group_column).alias("group_name"), *value_columns)
    return wide_report.unpivot("group_name", measures, "measure", "value")


def reports_after_each_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Stream the landed files into an empty warehouse and return the report history."""
    history = ReportHistory(Warehouse(spark, new_scratch_path(spark, "warehouse")))
    landed = stream_landed(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "progress")
    history.follow(landed, checkpoint_dir, as_of=as_of).awaitTermination()
    return history.read()
