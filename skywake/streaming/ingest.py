"""Validate snapshots as they arrive and load them incrementally into a warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skywake import schemas
from skywake.functions.time import utc_date
from skywake.plans.validate import (
    ValidationStore,
    apply_validation_rules,
    is_accepted,
    write_validation_run,
)
from skywake.sources.dataset import DATASET_AS_OF, stream_landed
from skywake.sources.landing import find_missing_snapshots
from skywake.sources.runs import Run
from skywake.sources.scratch import cached, new_scratch_path, staged
from skywake.streaming.runner import parse_batch_id, start
from skywake.warehouse.deliveries import DELIVERY_COLUMNS, load_deliveries
from skywake.warehouse.star import Warehouse


def start_validation(
    landed_df: DataFrame,
    store: ValidationStore,
    checkpoint_dir: str,
    interval: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Write each micro-batch of landed files as a validated run, with its quarantine and file log.

    Without `as_of`, each batch is validated against its start time, which is preserved on replay.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            _write_validation_batch(batch_df, label, store, checkpoint_dir)

    return start(
        apply_validation_rules(landed_df, as_of),
        process_batch,
        checkpoint_dir,
        interval,
    )


def start_warehouse_load(
    landed_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    interval: str | None = None,
    as_of: datetime | None = None,
    after_delivery: Callable[[str, str], object] | None = None,
) -> StreamingQuery:
    """Validate landed files as in `start_validation`, and insert their new rows into a warehouse.

    Files with the same landing date in a micro-batch form one delivery. A multi-day backfill
    therefore produces the same facts as running at the end of each day, provided `landed_df` has
    no per-batch limit. Views are registered up front, so the tables can be queried by name at once.

    `after_delivery(date, label)` is called after each delivery, and again if it is replayed.
    """
    store = ValidationStore(warehouse.spark, warehouse.path)
    landing_date = utc_date("landed_at").cast("string")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            run = _write_validation_batch(batch_df, label, store, checkpoint_dir)
            accepted_df = batch_df.filter(is_accepted()).withColumns(
                {"run_id": F.lit(run.run_id), "delivery": landing_date}
            )
            dates = sorted(batch_df.agg(F.collect_set(landing_date)).first()[0])
            # Partition by delivery so each load reads only its own rows, not the whole backlog.
            with staged(
                accepted_df.select(*DELIVERY_COLUMNS), partition_by="delivery"
            ) as deliveries_df:
                batch_df.unpersist()
                for load_dates in (
                    [[date] for date in dates] if after_delivery else [dates]
                ):
                    load_deliveries(deliveries_df, load_dates, warehouse)
                    warehouse.register_views(only_changed=True)
                    if after_delivery:
                        after_delivery(load_dates[0], f"{label}-{load_dates[0]}")

    warehouse.register_views()
    return start(
        apply_validation_rules(landed_df, as_of),
        process_batch,
        checkpoint_dir,
        interval,
    )


def _write_validation_batch(
    batch_df: DataFrame, label: str, store: ValidationStore, checkpoint_dir: str
) -> Run:
    missing_df = find_missing_snapshots(batch_df, checkpoint_dir, parse_batch_id(label))
    if missing_df is not None:
        batch_df = batch_df.unionByName(apply_validation_rules(missing_df))
    return write_validation_run(batch_df, store, label).run


def stream_validate_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Stream the landed files through validation and return all accepted contacts."""
    store = ValidationStore(spark, new_scratch_path(spark, "validation"))
    landed_df = stream_landed(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "progress")
    start_validation(landed_df, store, checkpoint_dir, as_of=as_of).awaitTermination()
    return store.validated.read().drop("run_id")


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Stream the landed files into an empty warehouse; return each fact with its delivery date."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    landed_df = stream_landed(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "progress")
    start_warehouse_load(
        landed_df, warehouse, checkpoint_dir, as_of=as_of
    ).awaitTermination()
    loaded_on = F.col("load_id").cast("date").alias("loaded_on")
    return warehouse.facts.read().select(*schemas.FACT.names, loaded_on)
