"""Command-line interface. Each command is a function; parameters after `spark` become arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skywake.models.anomalies import classify_anomalies, classify_with_saved
from skywake.models.outliers import score_motion, score_with_saved
from skywake.models.registry import ModelRegistry
from skywake.models.scoring import score_folder, train_live_classifier
from skywake.plans.archive import SnapshotArchive, archive_folder
from skywake.plans.compact import compact_contacts
from skywake.plans.cycle import run_cycle
from skywake.plans.export import export_tracks
from skywake.plans.features import features_folder
from skywake.plans.transform import to_clean, deduplicate_contacts, transform_folder
from skywake.plans.validate import (
    ValidationStore,
    reprocess_future_contacts,
    validate_folder,
)
from skywake.queries import QUERIES
from skywake.schemas import CONTACT, LANDED_FILE, REVIEW
from skywake.session import build_session
from skywake.sources.housekeeping import list_superseded_folders
from skywake.sources.landing import stream_landing_folder
from skywake.sources.runs import Run, RunStore
from skywake.streaming.alerts import LiveAlerts
from skywake.streaming.features import LiveFeatures
from skywake.streaming.flights import LiveFlights
from skywake.streaming.ingest import start_validation, start_warehouse_load
from skywake.streaming.reports import ReportHistory
from skywake.streaming.state import LiveState
from skywake.streaming.traffic import LiveTraffic
from skywake.warehouse.catalog import register_external_tables
from skywake.warehouse.deliveries import load_runs_folder
from skywake.warehouse.load import load_folder
from skywake.warehouse.maintenance import upsert_aircraft, repair_rates
from skywake.warehouse.reports import REPORTS
from skywake.warehouse.star import Warehouse
from skywake.warehouse.withdrawal import withdraw_from_folder

# Maps each model name to its (training function, scoring function for a saved model).
ANOMALY_MODELS = {
    "classifier": (classify_anomalies, classify_with_saved),
    "live": (train_live_classifier, classify_with_saved),
    "outliers": (score_motion, score_with_saved),
}

LIVE_TABLES = {
    "features": LiveFeatures,
    "flights": LiveFlights,
    "state": LiveState,
    "traffic": LiveTraffic,
}


def _read_validated(spark: SparkSession, validated_dir: str) -> DataFrame:
    return RunStore(spark, validated_dir, CONTACT).read()


def _read_observations(spark: SparkSession, validated_dir: str) -> DataFrame:
    return deduplicate_contacts(_read_validated(spark, validated_dir))


def _reprocess_quarantine(
    spark: SparkSession, output_dir: str, as_of: datetime | None = None
) -> Run:
    """Move quarantined contacts that are no longer future-dated into a new validated run."""
    return reprocess_future_contacts(ValidationStore(spark, output_dir), as_of)


def _compact(spark: SparkSession, validated_dir: str, output_dir: str) -> DataFrame:
    """Compact validated runs into one date-partitioned store of deduplicated landed contacts."""
    return compact_contacts(_read_validated(spark, validated_dir), output_dir)


def _export(spark: SparkSession, validated_dir: str, output_dir: str) -> None:
    """Export all tracks sorted by aircraft and time."""
    export_tracks(_read_observations(spark, validated_dir), output_dir)


def _restore(
    spark: SparkSession, archive_dir: str, output_dir: str, version: int | None = None
) -> Run:
    """Restore an archive version (the latest by default) as a table of landed files."""
    files = SnapshotArchive(spark, archive_dir).restore(version)
    return RunStore(spark, output_dir, LANDED_FILE).write(files)


def _repair_rates(
    spark: SparkSession, validated_dir: str, warehouse_dir: str
) -> DataFrame:
    """Recompute stored rates invalidated by late-arriving rows."""
    return repair_rates(
        Warehouse(spark, warehouse_dir), to_clean(_read_validated(spark, validated_dir))
    )


def _refresh_aircraft(
    spark: SparkSession, validated_dir: str, warehouse_dir: str
) -> DataFrame:
    """Upsert the latest registrations and types into the aircraft dimension."""
    observations = _read_observations(spark, validated_dir)
    dimension = upsert_aircraft(Warehouse(spark, warehouse_dir), observations)
    return dimension.groupBy("outcome").count()


def _verify(spark: SparkSession, warehouse_dir: str) -> None:
    """Check the warehouse's key constraints and referential integrity, failing on violations."""
    Warehouse(spark, warehouse_dir).verify()


def _compact_partition(spark: SparkSession, warehouse_dir: str, date: str) -> str:
    """Compact small files left by streaming writes in one fact partition (yyyy-mm-dd)."""
    return (
        f"{Warehouse(spark, warehouse_dir).facts.merge_files([date])} facts rewritten"
    )


def _list_superseded(spark: SparkSession, folder: str) -> str:
    """List superseded folders in a warehouse, validation output or live table."""
    return "\n".join(list_superseded_folders(spark, folder))


def _publish(spark: SparkSession, warehouse_dir: str, database: str) -> None:
    """Register the warehouse's tables in the catalog."""
    register_external_tables(Warehouse(spark, warehouse_dir), database)


def _report(spark: SparkSession, report: str, warehouse_dir: str) -> DataFrame:
    """Show a predefined report."""
    return REPORTS[report](Warehouse(spark, warehouse_dir).read())


def _sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the warehouse's tables."""
    Warehouse(spark, warehouse_dir).read().register_views()
    return spark.sql(statement)


def _query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str | None = None
) -> DataFrame | Run:
    """Run a job over a dataset folder; show its result, or write it as a run."""
    result = QUERIES[query](spark, data_dir)
    return (
        RunStore(spark, output_dir, result.schema).write(result)
        if output_dir
        else result
    )


def _train(
    spark: SparkSession,
    model: str,
    validated_dir: str,
    reviews_path: str,
    registry_dir: str,
) -> DataFrame:
    """Fit an anomaly model on the validated runs, and add it to its registry."""
    train, _ = ANOMALY_MODELS[model]
    registry = ModelRegistry(spark, f"{registry_dir}/{model}")
    reviews = spark.read.schema(REVIEW).parquet(reviews_path)
    train(_read_observations(spark, validated_dir), reviews, registry)
    return registry.records()


def _score(
    spark: SparkSession,
    model: str,
    validated_dir: str,
    registry_dir: str,
    output_dir: str,
) -> Run:
    """Score the validated runs with the latest trained anomaly model, and write the scores."""
    _, score = ANOMALY_MODELS[model]
    model_path = ModelRegistry(spark, f"{registry_dir}/{model}").latest_model_path()
    scores = score(_read_observations(spark, validated_dir), model_path)
    return RunStore(spark, output_dir, scores.schema).write(scores)


def _stream_validate(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    max_files: int = 100_000,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Validate snapshots as they land."""
    landing_stream = stream_landing_folder(spark, landing_dir, max_files)
    store = ValidationStore(spark, output_dir)
    return start_validation(landing_stream, store, checkpoint_dir, interval, as_of)


def _stream_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Validate snapshots as they land, and incrementally load them into a warehouse.

    There is no file limit per micro-batch, since it would split a landing date across deliveries.
    """
    landing_stream = stream_landing_folder(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return start_warehouse_load(
        landing_stream, warehouse, checkpoint_dir, interval, as_of
    )


def _stream_reports(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Run stream-load and save a snapshot of the reports after each delivery."""
    history = ReportHistory(Warehouse(spark, warehouse_dir))
    landing_stream = stream_landing_folder(spark, landing_dir)
    return history.follow(landing_stream, checkpoint_dir, interval, as_of)


def _stream_alerts(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Raise distress alerts from snapshots as they land."""
    alerts = LiveAlerts(
        spark, output_dir, Warehouse(spark, warehouse_dir).aircraft.read
    )
    landing_stream = stream_landing_folder(spark, landing_dir, max_files)
    return alerts.follow(landing_stream, checkpoint_dir, interval)


def _stream_table(
    spark: SparkSession,
    table: str,
    validated_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Incrementally update a live table from validated runs."""
    contacts = RunStore(spark, validated_dir, CONTACT).stream(max_files)
    return LIVE_TABLES[table](spark, output_dir).follow(
        contacts, checkpoint_dir, interval
    )


COMMANDS: dict[str, Callable] = {
    "cycle": run_cycle,
    "validate": validate_folder,
    "transform": transform_folder,
    "load": load_folder,
    "load-runs": load_runs_folder,
    "features": features_folder,
    "report": _report,
    "sql": _sql,
    "query": _query,
    "train": _train,
    "score": _score,
    "score-landed": score_folder,
    "archive": archive_folder,
    "restore": _restore,
    "withdraw": withdraw_from_folder,
    "readmit": _reprocess_quarantine,
    "compact": _compact,
    "export": _export,
    "repair-rates": _repair_rates,
    "refresh-aircraft": _refresh_aircraft,
    "verify": _verify,
    "merge-files": _compact_partition,
    "superseded": _list_superseded,
    "publish": _publish,
    "stream-validate": _stream_validate,
    "stream-load": _stream_load,
    "stream-reports": _stream_reports,
    "stream-alerts": _stream_alerts,
    "stream-table": _stream_table,
}

_ARGUMENTS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless stated; default now",
    },
    "interval": {"help": "such as '1 minute'; without it, stop once caught up"},
    "max_files": {"type": int, "help": "the most files to take into one micro-batch"},
    "model": {"choices": ANOMALY_MODELS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "report": {"choices": REPORTS},
    "table": {"choices": LIVE_TABLES},
    "version": {"type": int},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skywake", description="Aircraft telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; default that of spark-submit, or local"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            is_optional = parameter.default is not parameter.empty
            flag = (
                "--" + parameter.name.replace("_", "-")
                if is_optional
                else parameter.name
            )
            default = parameter.default if is_optional else None
            subparser.add_argument(
                flag, default=default, **_ARGUMENTS.get(parameter.name, {})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or wait for its streaming query to terminate."""
    arguments = vars(_build_parser().parse_args(argv))
    handler, master, num_rows = (
        arguments.pop(name) for name in ("function", "master", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skywake").setLevel(logging.INFO)

    result = handler(build_session(master), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif result:
        print(result)
