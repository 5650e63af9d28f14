import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from skywake.session import build_session
from tests import awkward, golden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test data is tiny, so fast JIT compilation matters more than peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use UTC-03:30 to catch date or hour logic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def scattered(settings):
    """Simulate large inputs by splitting small data across many partitions and Arrow batches."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    ):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Return a list that captures the physical plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


def dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def landing_dir(tmp_path):
    """Create a landing directory containing the three golden snapshots."""
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, payload in golden.SNAPSHOT_FILES.items():
        (folder / name).write_bytes(payload)
    return folder
