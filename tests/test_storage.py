import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skywake.schemas import LONG, STRING, TIMESTAMP, schema
from skywake.sources.runs import RunStore
from skywake.sources.scratch import materialize, get_scratch_root, staged
from skywake.sources.table import Table, partition_by_date
from tests.rows import timestamp_at, column, make_df

ROW_SCHEMA = schema(id=LONG, time=TIMESTAMP, value=STRING)


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking {id: value}. IDs 0-9 fall on day one, 10-19 on day two."""
    return lambda values_by_id: make_df(
        spark,
        [
            dict(
                id=row_id, time=timestamp_at(row_id * 8640), value=values_by_id[row_id]
            )
            for row_id in values_by_id
        ],
        ROW_SCHEMA,
    )


@pytest.fixture(params=["dated", "whole"])
def table(request, spark, tmp_path):
    partitioning = partition_by_date("time") if request.param == "dated" else None
    return Table(spark, str(tmp_path / "a table"), ROW_SCHEMA, ["id"], partitioning)


def values(table):
    return "".join(column(table.read(), "value", "id"))


def inject_failure(df):
    return df.withColumn(
        "value", F.when(F.col("id") > 1, F.raise_error("stop")).otherwise("x")
    )


def test_inserts_and_upserts_can_be_interleaved(table, rows):
    assert values(table) == "" and not table.exists()
    assert table.insert_missing(rows({1: "a", 11: "b"})) == 2
    table.upsert(rows({11: "B", 12: "c"}))
    assert table.insert_missing(rows({1: "x", 2: "d", 11: "x", 13: "e", 21: "f"})) == 3
    assert table.insert_missing(rows({})) == 0
    table.upsert(rows({}))
    assert values(table) == "adBcef"


def test_upsert_can_delete_all_rows_in_a_partition(table, rows):
    table.append(rows({1: "a", 11: "b"}))
    table.upsert(rows({2: "c"}), remove=rows({11: "b"}))
    assert values(table) == "ac"


def test_upsert_preserves_reader_snapshots_and_superseded_files(table, rows):
    table.append(rows({1: "a", 11: "b"}))
    snapshot_df = table.read()
    original_locations = set(table.locations().values())
    table.upsert(rows({11: "B"}))
    assert column(snapshot_df, "value", "id") == ["a", "b"]
    assert set(table.superseded()) == original_locations - set(
        table.locations().values()
    )
    assert len(table.superseded()) == 1


def test_file_compaction_preserves_rows(table, rows):
    for row_id, value in enumerate("abc"):
        table.append(rows({row_id: value}))
    assert table.merge_files(["1999-01-01"]) == 0
    assert table.merge_files(table.locations()) == 3
    assert values(table) == "abc" and len(table.read().inputFiles()) == 1


def test_failed_update_is_not_visible_to_readers(table, rows):
    table.append(rows({1: "a", 11: "b"}))
    with pytest.raises(PySparkException):
        table.replace(inject_failure(rows({1: "x", 11: "x"})), table.locations())
    assert values(table) == "ab"
    table.append(rows({21: "c"}))
    table.upsert(rows({1: "A"}))
    assert values(table) == "Abc"


def test_runs_have_ordered_timestamp_ids_and_commit_atomically(spark, tmp_path, rows):
    store = RunStore(spark, str(tmp_path), ROW_SCHEMA)
    run_ids = [store.write(rows({1: "a"})).run_id for _ in range(3)]
    with pytest.raises(PySparkException):
        store.write(inject_failure(rows({1: "x", 2: "x"}).repartition(2)))

    assert store.run_ids() == run_ids and len(set(run_ids)) == 3
    assert all(re.fullmatch(r"\d{8}T\d{6}Z", run_id) for run_id in run_ids)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_labelled_run_write_is_idempotent(spark, tmp_path, rows):
    store = RunStore(spark, str(tmp_path), ROW_SCHEMA)
    first_run = store.write(rows({1: "a"}), "batch-11")
    store.write(rows({2: "b"}), "batch-1")
    assert store.write(rows({3: "x"}), "batch-11") == first_run
    assert values(store) == "ab"


def test_intermediate_data_uses_checkpoint_dir_and_staging_is_cleaned_up(spark, rows):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(rows({1: "a"})).inputFiles()[0]
    )
    with staged(rows({1: "a"})) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_insert_ignores_orphaned_task_output(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ROW_SCHEMA, ["id"])
    table.append(rows({1: "a"}))
    # Simulate output left by an application that crashed between task commit and job commit.
    orphaned_path = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000" / "revision=1"
    )
    rows({2: "b"}).write.parquet(str(orphaned_path))

    table.insert_missing(rows({2: "b"}))
    assert values(table) == "ab"
