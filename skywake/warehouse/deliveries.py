"""Load deliveries into the warehouse incrementally, without reprocessing the full history.

Each fact is inserted once, by the first delivery containing its key, with rates computed from the
track as of that delivery. Late-arriving rows are always inserted, but their stored successors keep
stale rates until `skywake.warehouse.maintenance.repair_rates` is run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake import schemas
from skywake.operators.keys import without_crowds
from skywake.operators.timeline import SLICE_COLUMN, TRACK_TIMELINE, Timeline
from skywake.plans.history import HISTORY_SCHEMA, TrackHistory
from skywake.plans.transform import (
    OBSERVATION_KEY,
    DEDUP_ORDER,
    deduplicate_slices_with_aggregates,
    with_aircraft_type_and_region,
    with_motion,
    with_observed_at,
)
from skywake.session import run_concurrently
from skywake.sources.dataset import read_contacts
from skywake.sources.files import get_parquet_codec
from skywake.sources.runs import RunStore
from skywake.sources.scratch import new_scratch_path, staged
from skywake.sources.table import Table
from skywake.warehouse.star import LoadReport, Warehouse

# Larger backlogs are loaded in several passes to limit how often a row is replicated in one pass.
DELIVERIES_PER_PASS = 16

# The contact columns required by a load.
DELIVERY_COLUMNS = (
    *(name for name in HISTORY_SCHEMA.names if name != "observed_at"),
    "observed_ms",
    "on_ground",
    "registration",
    "delivery",
)


def clean_as_of_first_delivery(
    batch: DataFrame, history: DataFrame, deliveries: Sequence[str]
) -> DataFrame:
    """Return one clean row per new key in the batch, computed as of the key's first `delivery`.

    All deliveries are processed together. Each gets a point-in-time view of the tracks: `history`
    plus the contacts from that delivery and earlier ones. A view covers only the hours affected by
    its delivery and the last non-empty hour before each, which may hold a predecessor, so the cost
    scales with the batch size. With a single delivery, all contacts are visible and no join is needed.
    The output `run_id` identifies the delivery.
    """
    delivery_ids = F.lit(list(deliveries))
    contacts = (
        batch.withColumn(
            "step", F.array_position(delivery_ids, F.col("delivery")).cast("int")
        )
        .drop("delivery")
        .unionByName(history.withColumn("step", F.lit(0)), allowMissingColumns=True)
    )
    if len(deliveries) == 1:
        deduplicated = deduplicate_slices_with_aggregates(
            contacts.dropna(subset=OBSERVATION_KEY), first_step=F.min("step")
        )
        observations = deduplicated.withColumn("view", F.lit(1))
        timeline = TRACK_TIMELINE
    else:
        observations = _observations_by_view(contacts, len(deliveries))
        timeline = Timeline(("acft_id", "view"), "observed_at")
    clean = with_aircraft_type_and_region(with_motion(observations, timeline))
    new_rows = clean.filter("first_step = view").withColumn(
        "run_id", F.element_at(delivery_ids, F.col("view"))
    )
    return new_rows.select(
        *[name for name in schemas.CLEAN.names if name in new_rows.columns], "run_id"
    )


def _observations_by_view(contacts: DataFrame, steps: int) -> DataFrame:
    """Deduplicate contacts per `view`, adding the `first_step` in which each key appeared."""
    # A contact represents its key from its own step until a higher-priority duplicate arrives.
    dedup_window = Window.partitionBy("observed_at", "acft_id", SLICE_COLUMN).orderBy(
        *DEDUP_ORDER
    )
    preceding_frame = dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_step = F.min("step")
    return (
        TRACK_TIMELINE.partitioned(contacts)
        .withColumns(
            {
                "beaten_at": min_step.over(preceding_frame),
                "first_step": min_step.over(full_frame),
            }
        )
        .join(_views(contacts, steps), ["acft_id", SLICE_COLUMN])
        .filter("step <= view AND (beaten_at IS NULL OR view < beaten_at)")
    )


def _views(contacts: DataFrame, steps: int) -> DataFrame:
    """Map each aircraft's hourly slices to every `view` (numbered from 1) that requires them."""
    candidate_views = F.sequence(
        F.greatest(F.array_min("steps"), F.lit(1)), F.lit(steps)
    )
    is_affected = F.array_contains("steps", F.col("view"))
    is_next_affected = F.lead(is_affected).over(
        Window.partitionBy("acft_id", "view").orderBy(SLICE_COLUMN)
    )
    return (
        TRACK_TIMELINE.sliced(contacts)
        .groupBy("acft_id", SLICE_COLUMN)
        .agg(F.collect_set("step").alias("steps"))
        .withColumn("view", F.explode(candidate_views))
        .withColumn("needed", is_affected | is_next_affected)
        .filter("needed")
        .select("acft_id", SLICE_COLUMN, "view")
    )


def track_history(warehouse: Warehouse) -> TrackHistory:
    """Return the warehouse's contact history, used to look up predecessors of new contacts."""
    return TrackHistory(warehouse.spark, f"{warehouse.path}/track_history", reach=1)


def load_deliveries(
    contacts: DataFrame, deliveries: Sequence[str], warehouse: Warehouse
) -> LoadReport:
    """Load validated contacts by their `delivery` column, in the order given by `deliveries`.

    The load is idempotent: track history is updated only after the facts are written, so an
    interrupted call can be retried and a replayed delivery adds nothing. `contacts` is scanned
    several times, so it should be materialized or cached.
    """
    history = track_history(warehouse)
    projected = with_observed_at(contacts.select(*DELIVERY_COLUMNS))
    reports = []

    def load_batch(
        batch: DataFrame, dates: Sequence[str], delivery_ids: Sequence[str]
    ) -> None:
        new_rows = clean_as_of_first_delivery(
            batch, history.around(batch, dates), delivery_ids
        )
        with staged(new_rows, get_parquet_codec(warehouse.spark)) as clean:
            reports.append(warehouse.load(clean, disjoint=True))

    for offset in range(0, len(deliveries), DELIVERIES_PER_PASS):
        delivery_ids = list(deliveries[offset : offset + DELIVERIES_PER_PASS])
        rows = projected.filter(F.col("delivery").isin(delivery_ids))
        batch, dates = run_concurrently(
            warehouse.spark,
            partial(without_crowds, rows, ["delivery", *OBSERVATION_KEY], DEDUP_ORDER),
            partial(history.dates_of, rows),
        )
        history.add(batch, dates, partial(load_batch, batch, dates, delivery_ids))
    return LoadReport(*map(sum, zip(*reports)))


def load_new_runs(
    contacts: DataFrame, run_ids: Sequence[str], warehouse: Warehouse
) -> LoadReport:
    """Load the validated runs not yet recorded as loaded, oldest first.

    Skips withdrawn runs and registers the three tables as session views.
    """
    schema = schemas.schema(run_id=schemas.STRING)
    loaded_runs = Table(
        warehouse.spark, f"{warehouse.path}/loaded_runs", schema, ["run_id"]
    )
    pending_ids = sorted(
        set(run_ids)
        - set(_collect_run_ids(loaded_runs.read()))
        - warehouse.withdrawals().keys()
    )
    report = load_deliveries(
        contacts.withColumn("delivery", F.col("run_id")), pending_ids, warehouse
    )
    if pending_ids:
        loaded_runs.append(
            warehouse.spark.range(1).select(
                F.explode(F.lit(pending_ids)).alias("run_id")
            )
        )
    warehouse.read().register_views()
    return report


def load_runs_folder(
    spark: SparkSession, validated_dir: str, warehouse_dir: str
) -> LoadReport:
    """Incrementally load a directory of validated runs, reading only the new ones."""
    runs = RunStore(spark, validated_dir, schemas.CONTACT)
    run_ids = runs.run_ids()
    return load_new_runs(runs.read(run_ids), run_ids, Warehouse(spark, warehouse_dir))


def _collect_run_ids(rows: DataFrame) -> list[str]:
    return rows.agg(F.collect_set("run_id")).first()[0]


def build_warehouse_from_runs(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and load the dataset's validated runs into it in order."""
    contacts = read_contacts(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_new_runs(contacts, _collect_run_ids(contacts), warehouse)
    return warehouse


def incremental_run_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated runs in order and return each fact with the run that inserted it."""
    facts = build_warehouse_from_runs(spark, data_dir).facts.read()
    return facts.select(*schemas.FACT.names, F.col("load_id").alias("loaded_run"))
