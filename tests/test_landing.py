"""Test error handling in the landing folder, using deliberately corrupted synthetic files."""

import os

import pytest
from pyspark.errors import PySparkException

from skywake.plans.archive import SnapshotArchive, archive_folder
from skywake.plans.validate import ValidationStore, validate
from skywake.sources.landing import read_landing_folder, stream_landing_folder
from skywake.sources.scratch import cached
from skywake.streaming.ingest import start_validation
from tests import golden
from tests.rows import timestamp_at

UNREADABLE_FILES = (
    "aircraft_checksum.json",
    "aircraft_huge.json",
    "aircraft_vanishing.json",
)


def write_invalid_checksum(path):
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + b"oops"
    )


@pytest.fixture
def troubled(landing_dir):
    payload = next(iter(golden.SNAPSHOT_FILES.values()))
    for name in (
        "day=1/notes.txt",
        "aircraft_old/aircraft_nested.json",
        *UNREADABLE_FILES,
        "backup.tar",
    ):
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_bytes(payload)
    for sparse_file in ("backup.tar", "aircraft_huge.json"):
        os.truncate(landing_dir / sparse_file, 3 << 30)
    write_invalid_checksum(landing_dir / "aircraft_checksum.json")
    return landing_dir


@pytest.mark.parametrize("streaming", [False, True])
def test_reads_valid_files_and_counts_unreadable_files(
    spark, troubled, tmp_path, monkeypatch, streaming
):
    def delete_file_then_cache(df):
        (troubled / "aircraft_vanishing.json").unlink()
        return cached(df)

    for module in ("skywake.plans.validate", "skywake.streaming.ingest"):
        monkeypatch.setattr(f"{module}.cached", delete_file_then_cache)
    store = ValidationStore(spark, str(tmp_path / "out"))
    if streaming:
        stream_df = stream_landing_folder(spark, str(troubled))
        checkpoint_dir = f"{tmp_path}/progress"
        start_validation(
            stream_df, store, checkpoint_dir, as_of=golden.AS_OF
        ).awaitTermination()
    else:
        report = validate(
            read_landing_folder(spark, str(troubled)), store, golden.AS_OF
        )
        assert (report.files_ignored, report.files_read, report.files_failed) == (
            1,
            3,
            3,
        )

    assert store.validated.read().count() == 10
    expected = [
        *((name, "read") for name in golden.SNAPSHOT_FILES),
        *((name, "unreadable") for name in UNREADABLE_FILES),
        ("backup.tar", "ignored"),
    ]
    assert sorted(store.files.read().select("file_name", "status").collect()) == sorted(
        expected
    )


def test_archive_retains_versions_and_retries_failed_files(spark, tmp_path):
    landing_dir = tmp_path / "a landing"
    archive_dir = tmp_path / "archive"
    (landing_dir / "aircraft_old").mkdir(parents=True)
    files = {"aircraft_a": b"same", "aircraft_b 0": b"", "aircraft_c": b"same"}
    files["aircraft_d"] = b"\xff"
    ignored_files = {"notes": b"", "aircraft_old/aircraft_e": b""}
    for index, (name, payload) in enumerate((files | ignored_files).items()):
        (landing_dir / name).write_bytes(payload)
        os.utime(
            landing_dir / name, (timestamp_at(index // 2 * 86400).timestamp(),) * 2
        )
    write_invalid_checksum(landing_dir / "aircraft_d")

    def run_archive():
        return [
            row[2:]
            for row in archive_folder(
                spark, str(landing_dir), str(archive_dir)
            ).collect()
        ]

    def restore_files(version):
        restored_df = SnapshotArchive(spark, str(archive_dir)).restore(version)
        return dict(restored_df.select("file_name", "payload").collect())

    assert run_archive() == [(2, 0, 4), (1, 1, 0)]
    (landing_dir / ".aircraft_d.crc").unlink()
    assert run_archive() == run_archive() == [(2, 0, 4), (1, 1, 0), (1, 0, 1)]
    assert (
        restore_files(1) == {"aircraft_a": b"same", "aircraft_b 0": b""}
        and restore_files(3) == files
    )

    for part_file in min(archive_dir.glob("contents/run_id=*")).glob("part-*"):
        part_file.unlink()
    with pytest.raises(PySparkException, match="has lost the bytes"):
        restore_files(1)
