"""Check that query plans have the properties needed to scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from skywake.operators.similarity import generate_candidate_pairs
from skywake.operators.timeline import with_previous, with_previous_within_gap
from skywake.plans.features import to_features
from skywake.plans.transform import read_observations, with_motion
from skywake.queries import QUERIES
from skywake.sources.scratch import materialize
from skywake.warehouse.load import read_star


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a query and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "flatten_contacts",
        "report_speed_by_class",
        "feature_profile",
        "flight_sessions",
        "flight_phases",
        "close_encounters",
        "zone_occupancy",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, small_data, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, small_data))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("step", [with_motion, to_features])
def test_plan_scans_tracks_once_and_reuses_time_slice_exchange(
    spark, small_data, final_plan, step
):
    plan = final_plan(step(read_observations(spark, small_data)))
    assert plan.count("FileScan") == 1
    assert re.search("ReusedExchange.*time_slice", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_data, final_plan):
    df = read_observations(spark, small_data).where("acft_id = '000001'").select("lat")
    plan = final_plan(df)
    assert "EqualTo(acft_id,000001)" in plan and "callsign" not in plan


@pytest.mark.parametrize(
    "step",
    [
        lambda df: with_previous(df, ["id"]),
        lambda df: with_previous_within_gap(df, ["id"], 60_000),
    ],
)
def test_long_track_is_distributed_across_partitions(spark, scattered, step):
    track_df = spark.range(60_000).selectExpr(
        "id",
        "substr(id * 0, 1) AS acft_id",
        "timestamp_seconds(id * 30) AS observed_at",
    )
    partition_counts = (
        step(track_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("previous_id"))
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 59_999 and max(sizes) < 10_000


def test_skew_join_splits_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, medium_data, settings, final_plan
):
    star = read_star(spark, medium_data)
    skewed_key = F.when(F.col("region") == "CONUS", "000001").otherwise(
        F.col("aircraft_id")
    )
    facts_df = materialize(
        star.facts.withColumn("aircraft_id", skewed_key).repartition(8)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(skew_join_conf):
        assert "skew=true" in final_plan(
            star._replace(facts=facts_df).facts_with_aircraft()
        )


def test_minhash_bucket_members_are_shuffled_once(spark, scattered, final_plan):
    token_sets_df = spark.range(6).selectExpr(
        "id", "id AS owner", "sequence(id, id + 19) AS tokens"
    )
    pairs_df = generate_candidate_pairs(token_sets_df, 0.5)
    assert final_plan(pairs_df).count("Exchange hashpartitioning(bucket") == 1
    assert {row.id for row in pairs_df.collect()} == set(range(6))
