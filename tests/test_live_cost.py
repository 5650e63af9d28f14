"""Verify that micro-batch writes, reads and listings scale with batch size, not table size or age."""

import re

import pyarrow.parquet as pq
import pytest

from skywake.schemas import LONG, STRING, TIMESTAMP, schema
from skywake.sources import changes
from skywake.sources.changes import ChangeLog
from skywake.sources.folder import Folder
from skywake.sources.housekeeping import list_superseded_folders
from skywake.sources.runs import RunStore
from skywake.sources.table import Table, partition_by_date, partition_by_run
from skywake.streaming.features import LiveFeatures
from skywake.streaming.flights import LiveFlights
from skywake.streaming.state import LiveState
from skywake.streaming.traffic import LiveTraffic
from tests.rows import timestamp_at, column, make_contact, contacts, make_df

ROW_SCHEMA = schema(id=LONG, time=TIMESTAMP, value=STRING)


@pytest.mark.parametrize(
    ("table", "dates"),
    [
        # Only one of the new row's four preceding rows is in the same date partition.
        (LiveFeatures, {"05", "06", "07", "08"}),
        (LiveFlights, {"08"}),
        (LiveState, set()),
        (LiveTraffic, {"08"}),
    ],
)
def test_single_row_update_writes_few_rows_and_prunes_partitions(
    spark, tmp_path, monkeypatch, table, dates
):
    live_table = table(spark, str(tmp_path))
    history = [
        make_contact(f"ab00{aircraft:02}", day * 86400 + 7200 + 3600 * hour)
        for aircraft in range(20)
        for day in range(8)
        for hour in range(5)
    ]
    live_table.update(live_table.prepare(contacts(spark, history)), "0")

    scanned_folders = []
    read_folders = changes.read_folders

    def read_folders_spy(session, base, folders, columns):
        scanned_folders.extend(folders)
        return read_folders(session, base, folders, columns)

    monkeypatch.setattr(changes, "read_folders", read_folders_spy)
    existing_files = set(tmp_path.rglob("*.parquet"))
    live_table.update(
        live_table.prepare(contacts(spark, [make_contact("ab0001", 7 * 86400 + 7260)])),
        "1",
    )
    rows_written = sum(
        pq.read_metadata(f).num_rows
        for f in set(tmp_path.rglob("*.parquet")) - existing_files
    )
    assert 0 < rows_written <= 7
    assert set(re.findall(r"=2024-01-(\d\d)", " ".join(scanned_folders))) == dates


def test_compaction_bounds_file_count_and_keeps_latest_rows(spark, tmp_path):
    log = ChangeLog(
        spark,
        f"{tmp_path}/a/log",
        ROW_SCHEMA,
        ["id"],
        partition_by_date("time"),
        compact_after=3,
    )

    def make_batch(values):
        return make_df(
            spark,
            [dict(id=n, time=timestamp_at(n * 8640), value=values[n]) for n in values],
            ROW_SCHEMA,
        )

    log.put(make_batch({1: "a", 2: "b", 3: "c", 11: "z"}))
    snapshot_df = log.read()
    log.remove(make_batch({2: "b", 3: "c"}))
    for value in "defg":
        log.put(make_batch({1: value}), ["2024-01-01"])
    log.put(make_batch({3: "h"}))

    assert column(log.read(), "value", "id") == ["g", "h", "z"]
    assert column(snapshot_df, "value", "id") == ["a", "b", "c", "z"]
    assert len(log.read(["2024-01-01"]).inputFiles()) <= 3
    assert list_superseded_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/a/log/activity_date=2024-01-01/generation={generation}"
        for generation in (1, 2)
    ]


def test_batch_does_not_list_folders_of_previous_batches(spark, tmp_path, monkeypatch):
    run_store = RunStore(spark, f"{tmp_path}/runs", ROW_SCHEMA)
    table = Table(spark, f"{tmp_path}/table", ROW_SCHEMA, ["id"], partition_by_run())
    original_find, listing_counts = Folder.find, []

    def find_spy(folder, pattern):
        matches = original_find(folder, pattern)
        listing_counts[-1] += len(matches)
        return matches

    monkeypatch.setattr(Folder, "find", find_spy)
    for label in "abcdd":
        listing_counts.append(0)
        run = run_store.write(make_df(spark, [dict(value=label)], ROW_SCHEMA), label)
        table.add_partition(run.run_id, run_store.read([run.run_id]))
    assert listing_counts[1] == listing_counts[2] == listing_counts[3]
    assert column(table.read(), "value", "run_id") == list("abcd")
