import os

import pytest

from skywake import cli
from tests.rows import timestamp_at, column, make_snapshot


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_batch_stages_run_in_sequence(run, landing_dir, tmp_path):
    validated_dir, clean_dir, warehouse_dir = (
        tmp_path / name for name in ("validated", "clean", "warehouse")
    )
    assert "accepted=10" in run(
        "validate", landing_dir, tmp_path, "--as-of", "2024-02-01"
    )
    assert "rows=9" in run("transform", validated_dir, clean_dir)
    assert "facts_added=9" in run("load", clean_dir, warehouse_dir)
    assert "|10675.0 " in run("report", "altitude_by_region", warehouse_dir)
    assert "|9 " in run(
        "sql", warehouse_dir, "SELECT count(*) FROM activity_with_aircraft"
    )
    assert "updated" in run("refresh-aircraft", validated_dir, warehouse_dir)
    assert run("superseded", warehouse_dir).endswith("dim_aircraft/revision=1\n")
    assert run("verify", warehouse_dir) == ""
    assert "rows=1" in run("readmit", tmp_path, "--as-of", "2200-01-01T00:00:00+01:00")


def test_streams_can_be_chained(run, spark, landing_dir, tmp_path):
    run("stream-validate", landing_dir, tmp_path, tmp_path / "first", "--max-files", 2)
    assert len(list((tmp_path / "validated").glob("run_id=*"))) == 2
    run(
        "stream-table",
        "state",
        tmp_path / "validated",
        tmp_path / "state",
        tmp_path / "second",
    )
    assert cli.LiveState(spark, str(tmp_path / "state")).read().count() == 5


def test_scoring_succeeds_only_after_training(run, landing_dir, small_data, tmp_path):
    run("validate", landing_dir, tmp_path)
    validated_dir = tmp_path / "validated"
    registry_dir = tmp_path / "registry"
    with pytest.raises(FileNotFoundError, match="no model"):
        run("score", "outliers", validated_dir, registry_dir, tmp_path / "scores")
    run(
        "train",
        "outliers",
        validated_dir,
        f"{small_data}/anomaly_reviews.parquet",
        registry_dir,
    )
    assert "rows=9" in run(
        "score", "outliers", validated_dir, registry_dir, tmp_path / "scores"
    )


def test_query_prints_or_writes_results(run, small_data, tmp_path):
    assert "aircraft_count" in run("query", "report_aircraft_by_class", small_data)
    assert "run_id=" in run(
        "query", "assign_regions", small_data, "--output-dir", tmp_path
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: skywake {command}" in capsys.readouterr().out


def test_stream_load_batches_by_landing_date_and_registers_tables(run, spark, tmp_path):
    landing_path = tmp_path / "landing"
    landing_path.mkdir()
    for i, (seconds, altitude_ft) in enumerate([(0, 1000), (120, 3000), (60, 2500)]):
        raw_contact = {
            "hex": "ab0001",
            "lat": 1,
            "lon": 1,
            "seen": 0,
            "alt_baro": altitude_ft,
        }
        (landing_path / f"aircraft_{i}").write_bytes(
            make_snapshot(seconds, raw_contact)
        )
        os.utime(landing_path / f"aircraft_{i}", (timestamp_at(i).timestamp(),) * 2)
    command = "stream-load", landing_path, tmp_path / "warehouse", tmp_path / "progress"
    with pytest.raises(SystemExit, match="2"):
        run(*command, "--max-files", 2)
    run(*command)
    facts = spark.table("activity_with_aircraft")
    assert column(facts, "climb_rate", "observed_at") == [None, 1500, 500]
