"""Check that streams match their SQL definitions after incremental input, restarts and replays."""

import os
import random
from contextlib import contextmanager
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skywake import schemas
from skywake.definitions import get_definition
from skywake.plans.history import TrackHistory
from skywake.plans.validate import ValidationStore
from skywake.sources.dataset import DATASET_AS_OF, read_table
from skywake.sources.landing import stream_landing_folder
from skywake.sources.runs import RunStore
from skywake.streaming.alerts import LiveAlerts
from skywake.streaming.features import LiveFeatures
from skywake.streaming.flights import LiveFlights
from skywake.streaming.ingest import start_validation, start_warehouse_load
from skywake.streaming.reports import ReportHistory
from skywake.streaming.state import LiveState
from skywake.streaming.totals import LiveTotals
from skywake.streaming.traffic import LiveTraffic
from skywake.warehouse.star import Warehouse
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    START_MS,
    make_arrow_table,
    timestamp_at,
    column,
    make_contact,
    contacts,
    make_df,
    make_landed_files_df,
    records,
    make_snapshot,
)


@contextmanager
def crash_after(owner, method):
    """Raise after `method` returns, before the batch commits, and expect the stream to fail."""
    original = getattr(owner, method)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


def run_stream_with_replay(spark, live_table, batches, schema, tmp_path):
    """Restart the stream for each batch, forcing a crash and replay of the second batch."""
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    stream_df = spark.readStream.schema(schema).parquet(str(source_dir))
    checkpoint_dir = f"{tmp_path}/progress"
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, schema), source_dir / f"{batch_index}.parquet"
        )
        if batch_index == 1:
            with crash_after(live_table, "update"):
                live_table.catch_up(stream_df, checkpoint_dir)
        live_table.catch_up(stream_df, checkpoint_dir)
    return live_table.read()


def land_files_by_date(landing_dir):
    """Write the edge-case snapshots to `landing_dir`, yielding after each landing date."""
    files = sorted(awkward.make_raw_snapshots(), key=lambda file: file["landed_at"])
    for day_index, (_, daily_files) in enumerate(
        groupby(files, lambda file: file["landed_at"].date())
    ):
        for file in daily_files:
            path = landing_dir / file["file_name"]
            path.write_bytes(file["payload"])
            os.utime(path, (file["landed_at"].timestamp(),) * 2)
        yield day_index


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (LiveFeatures, "stream_feature_updates"),
        (LiveFlights, "stream_flight_sessions"),
        (LiveState, "stream_latest_state"),
        (LiveTraffic, "stream_region_traffic"),
    ],
)
def test_live_tables_are_independent_of_arrival_order(
    spark, awkward_data, tmp_path, table, name
):
    rng = random.Random(4)
    batches = [[], [], [], []]
    for row in awkward.make_validated_contacts():
        # The last two batches each cover a single date that falls between already stored dates.
        late_batch_indices = {1: [2], 4: [3]}.get(
            (row["observed_ms"] - START_MS) // 86_400_000, []
        )
        batches[rng.choice([0, 1, *late_batch_indices])].append(row)

    live_table = table(spark, str(tmp_path / "live"))
    result_df = run_stream_with_replay(
        spark, live_table, batches, schemas.VALIDATED_CONTACT, tmp_path
    )
    assert_same_rows(result_df, run_sql(awkward_data, get_definition(name)))


def test_late_row_merges_two_flights_across_midnight(spark, tmp_path):
    live_table = LiveFlights(spark, str(tmp_path))
    live_table.update(
        contacts(spark, [make_contact("ab0001", -1000), make_contact("ab0001", 800)]),
        "0",
    )
    assert live_table.read().count() == 2
    live_table.update(contacts(spark, [make_contact("ab0001", -100, alt_baro=7)]), "1")
    assert [list(row.values()) for row in records(live_table.read())] == [
        ["ab0001", timestamp_at(-1000), timestamp_at(800), 3, 7]
    ]


def test_late_row_updates_features_on_four_later_dates(spark, tmp_path):
    live_table = LiveFeatures(spark, str(tmp_path))
    daily_contacts = [
        make_contact("ab0001", day * 86400, gs=100.0) for day in (0, 2, 3, 4, 5, 6)
    ]
    live_table.update(contacts(spark, daily_contacts), "0")
    live_table.update(contacts(spark, [make_contact("ab0001", 86400, gs=200.0)]), "1")
    variability = column(live_table.read(), "speed_variability", "observed_at")
    assert [value and value > 0 for value in variability] == [
        None,
        True,
        True,
        True,
        True,
        True,
        0,
    ]


def test_totals_count_replayed_batch_once(spark, awkward_data, tmp_path):
    facts = awkward.make_stored_activity(awkward.make_validated_contacts())
    live_table = LiveTotals(
        spark, f"{tmp_path}/live", read_table(spark, awkward_data, "stored_aircraft")
    )
    result_df = run_stream_with_replay(
        spark,
        live_table,
        [facts[0::3], facts[1::3], facts[2::3]],
        schemas.FACT,
        tmp_path,
    )
    assert_same_rows(
        result_df, run_sql(awkward_data, get_definition("stream_report_totals"))
    )


def test_each_alert_is_raised_once(spark, awkward_data, tmp_path):
    aircraft_df = read_table(spark, awkward_data, "stored_aircraft")
    live_table = LiveAlerts(spark, f"{tmp_path}/alerts", aircraft_df, DATASET_AS_OF)
    files = awkward.make_raw_snapshots()
    result_df = run_stream_with_replay(
        spark, live_table, [files[0::2], files[1::2]], schemas.LANDED_FILE, tmp_path
    )
    assert_same_rows(
        result_df, run_sql(awkward_data, get_definition("stream_emergency_alerts"))
    )


def test_validation_recovers_from_crash_between_writes(
    spark, awkward_data, landing, tmp_path
):
    store = ValidationStore(spark, str(tmp_path / "out"))

    def run_stream():
        landed_df = stream_landing_folder(spark, str(landing))
        checkpoint_dir = f"{tmp_path}/progress"
        start_validation(
            landed_df, store, checkpoint_dir, as_of=DATASET_AS_OF
        ).awaitTermination()

    for day_index in land_files_by_date(landing):
        if day_index == 1:
            run_stream()
        if day_index == 3:
            with crash_after(RunStore, "write"):
                run_stream()
    run_stream()

    expected_valid = run_sql(awkward_data, get_definition("validate_snapshots"))
    expected_rejected = run_sql(awkward_data, get_definition("rejected_contacts"))
    assert_same_rows(store.validated.read().drop("run_id"), expected_valid)
    assert_same_rows(
        store.quarantine.read().select(expected_rejected.column_names),
        expected_rejected,
    )
    assert store.files.read().count() == sum(
        bool(f["payload"]) for f in awkward.make_raw_snapshots()
    )


def test_warehouse_loads_incrementally_from_landing_folder(
    spark, awkward_data, landing, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_stream():
        landed_df = stream_landing_folder(spark, str(landing))
        checkpoint_dir = f"{tmp_path}/progress"
        start_warehouse_load(
            landed_df, warehouse, checkpoint_dir, as_of=DATASET_AS_OF
        ).awaitTermination()

    for day_index in land_files_by_date(landing):
        if day_index == 1:
            run_stream()
        if day_index == 3:
            with crash_after(TrackHistory, "add"):
                run_stream()
    run_stream()

    warehouse.verify()
    loaded_on = F.to_date("load_id").alias("loaded_on")
    facts_df = warehouse.facts.read().select(*schemas.FACT.names, loaded_on)
    assert_same_rows(
        facts_df, run_sql(awkward_data, get_definition("stream_warehouse_load"))
    )


def test_reports_are_recorded_exactly_once_despite_crash(
    spark, awkward_data, landing, tmp_path
):
    def run_stream(session):
        history = ReportHistory(Warehouse(session, str(tmp_path / "warehouse")))
        landed_df = stream_landing_folder(session, str(landing))
        history.follow(
            landed_df, f"{tmp_path}/progress", as_of=DATASET_AS_OF
        ).awaitTermination()
        return history.read()

    list(land_files_by_date(landing))
    with crash_after(ReportHistory, "record"):
        run_stream(spark)
    assert_same_rows(
        run_stream(spark),
        run_sql(awkward_data, get_definition("reports_after_each_load")),
    )

    new_session = spark.newSession()
    run_stream(new_session)
    assert not new_session.table("dim_aircraft").isEmpty()


def test_alerts_are_enriched_with_aircraft_loaded_after_startup(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    live_table = LiveAlerts(spark, f"{tmp_path}/alerts", warehouse.aircraft.read)
    aircraft_row = dict(
        aircraft_id="ab0001", registration="R-1", aircraft_type="tanker"
    )
    warehouse.create(aircraft=make_df(spark, [aircraft_row], schemas.AIRCRAFT))
    emergency_snapshot = make_snapshot(
        0, {"hex": "ab0001", "lat": 1, "lon": 1, "seen": 0, "squawk": "7700"}
    )
    live_table.update(
        live_table.prepare(
            make_landed_files_df(spark, {"aircraft_0": emergency_snapshot})
        ),
        "0",
    )
    assert column(live_table.read(), "registration") == ["R-1"]
