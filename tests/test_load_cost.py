"""Verify that loads and corrections avoid unnecessary shuffles and writes."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skywake.plans.transform import to_clean, with_observed_at
from skywake.schemas import FACT, LONG, STRING, TIMESTAMP, schema
from skywake.sources.scratch import materialize
from skywake.sources.table import Table, partition_by_date
from skywake.warehouse.deliveries import load_new_runs, track_history
from skywake.warehouse.maintenance import repair_rates
from skywake.warehouse.star import Warehouse, to_facts
from skywake.warehouse.withdrawal import withdraw
from tests.compare import assert_same_rows
from tests.rows import column, make_contact, contacts, make_df

SECONDS_PER_DAY = 86400
TWO_RUN_CONTACTS = [
    make_contact("ab0001", 0, alt_baro=1000, run_id="1"),
    make_contact("ab0001", 0, alt_baro=9, run_id="1"),
    make_contact("ab0001", 120, alt_baro=3000, run_id="1"),
    make_contact("ab0001", 120, alt_baro=9, run_id="2"),
    make_contact("ab0001", 60, alt_baro=2500, run_id="2"),
    make_contact("ab0001", SECONDS_PER_DAY + 120, alt_baro=4440, run_id="2"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_runs_are_cleaned_without_materializing_merged_copy(
    spark, warehouse, tmp_path, written_plans
):
    load_new_runs(contacts(spark, TWO_RUN_CONTACTS * 2), ["1", "2"], warehouse)

    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [
        None,
        1500,
        1000,
        1,
    ]
    assert re.search(r"lag\(alt_baro", written_plans[0])
    fact_file = next(tmp_path.glob("*/fact_aircraft_activity/*/*/*.parquet"))
    assert pq.read_metadata(fact_file).row_group(0).column(0).compression == "ZSTD"


def materialize_clean_run(spark):
    return materialize(
        to_clean(contacts(spark, TWO_RUN_CONTACTS)).withColumn("run_id", F.lit("1"))
    )


def test_deduplication_reuses_track_slicing_shuffle(spark, written_plans):
    assert column(materialize_clean_run(spark), "alt_baro", "observed_at") == [
        1000,
        2500,
        3000,
        4440,
    ]
    assert not re.search(r"hashpartitioning\([^)]*observed_at", written_plans[-1])


def test_facts_in_new_partition_skip_anti_join(spark, warehouse, written_plans):
    clean_df = materialize_clean_run(spark)
    warehouse.load(clean_df.filter("alt_baro = 1000"))

    assert warehouse.load(clean_df) == (0, 0, 3)
    assert re.search("Union.*LeftAnti", written_plans[-1], re.DOTALL)
    assert column(warehouse.facts.read(), "altitude", "observed_at") == [
        1000,
        2500,
        3000,
        4440,
    ]


def test_withdrawal_shuffles_rewritten_facts_once(
    spark, warehouse, settings, written_plans
):
    warehouse.load(materialize_clean_run(spark))
    written_plans.clear()
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        withdraw(warehouse, contacts(spark, TWO_RUN_CONTACTS), "2")

    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [None, 1000]
    (rewrite_plan,) = [plan for plan in written_plans if "Sort [activity_date" in plan]
    assert rewrite_plan.count("Exchange") == 1


def test_upsert_preserves_null_keys_and_unmatched_duplicates(spark, tmp_path):
    row_schema = schema(id=LONG, value=STRING)

    def make_batch(*pairs):
        return make_df(
            spark, [dict(id=key, value=value) for key, value in pairs], row_schema
        )

    table = Table(spark, str(tmp_path), row_schema, ["id"])
    table.replace(
        make_batch((None, "a"), (1, "b"), (1, "c"), (2, "d"), (2, "e"), (3, "f"))
    )
    table.upsert(
        make_batch((None, "g"), (2, "h")), remove=make_batch((2, "d"), (3, "f"))
    )
    assert column(table.read(), "value", "value") == list("abcgh")


def test_incremental_load_does_not_sort_stored_contacts_by_version(
    spark, warehouse, written_plans
):
    load_new_runs(contacts(spark, TWO_RUN_CONTACTS), ["1"], warehouse)
    written_plans.clear()
    load_new_runs(contacts(spark, TWO_RUN_CONTACTS), ["2"], warehouse)

    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [
        None,
        1500,
        1000,
        1,
    ]
    assert not re.search(r"Sort \[.*source_file.*version", written_plans[0])


def test_single_run_is_cleaned_without_time_slice_join(spark, warehouse, written_plans):
    null_id_contact = make_contact(None, 0, run_id="2")
    for run_id in "12":
        load_new_runs(
            contacts(spark, [*TWO_RUN_CONTACTS * 2, null_id_contact]),
            [run_id],
            warehouse,
        )

    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [
        None,
        1500,
        1000,
        1,
    ]
    assert column(warehouse.facts.read(), "load_id", "observed_at") == [
        "1",
        "2",
        "1",
        "2",
    ]
    assert not any(re.search(r"Join \[[^]]*time_slice", plan) for plan in written_plans)


def test_history_is_not_written_when_load_fails(spark, warehouse, tmp_path):
    history = track_history(warehouse)
    batch_df = with_observed_at(contacts(spark, TWO_RUN_CONTACTS))

    def fail_load():
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        history.add(batch_df, history.dates_of(batch_df), after=fail_load)
    assert not list(tmp_path.rglob("*.parquet"))


def test_large_insert_into_one_partition_uses_multiple_tasks(spark, tmp_path, settings):
    table = Table(
        spark,
        str(tmp_path),
        schema(id=LONG, time=TIMESTAMP),
        ["id"],
        partition_by_date("time"),
    )
    df = spark.range(20_000).withColumn("time", F.timestamp_seconds("id"))
    with settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}):
        assert table.insert_missing(df, ["1970-01-01"]) == 20_000
    assert len(table.read().inputFiles()) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_multi_run_load_shuffles_facts_only_for_write(spark, warehouse, written_plans):
    assert load_new_runs(
        contacts(spark, TWO_RUN_CONTACTS * 2), ["1", "2"], warehouse
    ) == (1, 1, 4)

    assert column(warehouse.facts.read(), "load_id", "observed_at") == [
        "1",
        "2",
        "1",
        "2",
    ]
    (insert_plan,) = [
        plan
        for plan in written_plans
        if re.search(r"Sort \[activity.*aircraft_id", plan)
    ]
    assert insert_plan.count("Exchange") == 1


@pytest.fixture
def full_files(monkeypatch):
    """Set the minimum rows per file to one to simulate a large table where tasks write full files."""
    monkeypatch.setattr("skywake.sources.table.MIN_FILE_ROWS", 1)


def test_repair_compares_only_key_and_rate_columns(spark, warehouse, written_plans):
    load_new_runs(contacts(spark, TWO_RUN_CONTACTS), ["1", "2"], warehouse)
    clean_df = materialize_clean_run(spark)
    written_plans.clear()

    assert column(repair_rates(warehouse, clean_df), "old_climb_rate") == [1000]
    assert not re.search(r"\b(lat|lon|region|load_id)#", written_plans[0])
    assert_same_rows(warehouse.facts.read().select(FACT.names), to_facts(clean_df))


@pytest.mark.parametrize("limit", [1, 0])
def test_repair_shuffles_full_rows_only_above_broadcast_limit(
    spark, warehouse, full_files, scattered, monkeypatch, written_plans, limit
):
    monkeypatch.setattr("skywake.sources.table.MAX_BROADCAST_CHANGES", limit)
    load_new_runs(contacts(spark, TWO_RUN_CONTACTS), ["1", "2"], warehouse)
    clean_df = materialize_clean_run(spark)
    repair_rates(warehouse, clean_df)

    correction_plan, rewrite_plan = written_plans[-2:]
    assert (
        ("SortMergeJoin" in correction_plan)
        == ("rangepartitioning" in rewrite_plan)
        == (limit == 0)
    )
    assert_same_rows(warehouse.facts.read().select(FACT.names), to_facts(clean_df))
    assert column(warehouse.facts.read(), "load_id", "observed_at") == [
        "1",
        "2",
        "1",
        "2",
    ]
    assert repair_rates(warehouse, clean_df).isEmpty()


def test_upsert_without_repartition_preserves_null_keys_and_unmatched_duplicates(
    spark, tmp_path, full_files, written_plans
):
    row_schema = schema(id=LONG, value=STRING)

    def make_batch(*pairs):
        df = make_df(
            spark, [dict(id=key, value=value) for key, value in pairs], row_schema
        )
        return df.withColumn(
            "time", F.timestamp_seconds(F.zeroifnull("id") * SECONDS_PER_DAY / 3)
        )

    table = Table(
        spark,
        str(tmp_path),
        schema(row_schema, time=TIMESTAMP),
        ["id"],
        partition_by_date("time"),
    )
    table.replace(
        make_batch((None, "a"), (1, "b"), (1, "c"), (2, "d"), (2, "e"), (3, "f"))
    )
    table.upsert(
        make_batch((None, "g"), (2, "h")), remove=make_batch((2, "d"), (3, "f"))
    )
    assert column(table.read(), "value", "value") == list("abcgh")
    assert "rangepartitioning" not in written_plans[-1]


def find_fact_and_contact_write_plans(plans):
    sort_keys = ("aircraft_id", "source_file")
    return [
        p
        for key in sort_keys
        for p in plans
        if re.search(rf"Sort \[.*activity_date.*{key}", p)
    ]


def test_large_load_writes_facts_and_history_without_shuffle(
    spark, warehouse, full_files, written_plans
):
    assert load_new_runs(
        contacts(spark, TWO_RUN_CONTACTS * 2), ["1", "2"], warehouse
    ) == (1, 1, 4)

    assert [
        plan.count("Exchange")
        for plan in find_fact_and_contact_write_plans(written_plans)
    ] == [0, 0]
    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [
        None,
        1500,
        1000,
        1,
    ]
    history = track_history(warehouse).contacts
    assert history.read_with_repeats(history.partitions()).count() == 2 * len(
        TWO_RUN_CONTACTS
    )


def test_large_load_skips_existing_keys_and_finds_stored_predecessors(
    spark, warehouse, full_files, scattered
):
    contacts_df = contacts(spark, TWO_RUN_CONTACTS * 2)
    assert [
        load_new_runs(contacts_df, [run_id], warehouse).facts_added for run_id in "12"
    ] == [2, 2]
    assert warehouse.load(materialize_clean_run(spark)) == (0, 0, 0)

    assert column(warehouse.facts.read(), "climb_rate", "observed_at") == [
        None,
        1500,
        1000,
        1,
    ]
    assert column(warehouse.facts.read(), "load_id", "observed_at") == [
        "1",
        "2",
        "1",
        "2",
    ]


def test_fills_files_detects_small_files_when_tasks_span_many_dates(spark):
    def make_dated_df(num_dates):
        timestamp = F.timestamp_seconds(F.col("id") % num_dates * SECONDS_PER_DAY)
        return spark.range(200_000, numPartitions=2).withColumn("time", timestamp)

    assert partition_by_date("time").fills_files(make_dated_df(2))
    assert not partition_by_date("time").fills_files(make_dated_df(100))
    assert not partition_by_date("time").fills_files(make_dated_df(2).limit(0))
