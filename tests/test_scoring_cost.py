"""Check that scoring new files needs only adjacent history and no join on observation keys."""

import re

from pyspark.sql import functions as F

from skywake.models.registry import ModelRegistry
from skywake.models.scoring import score_landed_files
from skywake.operators.keys import without_crowds
from skywake.operators.timeline import SLICE_COLUMN, find_required_slices
from skywake.plans.features import to_features
from tests.compare import assert_same_rows
from tests.rows import (
    column,
    make_contact,
    contacts,
    make_landed_files_df,
    make_observations_df,
    make_snapshot,
    table,
)

SECONDS_PER_HOUR = 3600


def test_incremental_features_match_full_recompute_without_key_join(
    spark, tmp_path, written_plans
):
    history = [
        make_contact("ab0001", 5 * n * SECONDS_PER_HOUR, gs=float(n * n))
        for n in range(12)
    ]
    new_times = [31 * SECONDS_PER_HOUR, 50 * SECONDS_PER_HOUR]
    raw_contact = {"hex": "ab0001", "lat": 40, "lon": -100, "gs": 7, "seen": 1}
    files_df = make_landed_files_df(
        spark,
        {
            f"aircraft_{time}": make_snapshot(time + 1, raw_contact)
            for time in new_times
        },
    )
    registry = ModelRegistry(spark, f"{tmp_path}/model")
    registry.add(None, {}, {})

    scores_df = score_landed_files(
        files_df, contacts(spark, history), registry, f"{tmp_path}/scored"
    )

    all_features_df = to_features(
        make_observations_df(
            spark, [*history, make_contact("ab0001", 31 * SECONDS_PER_HOUR, gs=7.0)]
        )
    )
    elapsed_seconds = F.unix_seconds("observed_at") - int(
        history[0]["observed_ms"] / 1000
    )
    assert_same_rows(
        scores_df.select(all_features_df.columns),
        all_features_df.filter(elapsed_seconds.isin(new_times)),
    )
    assert scores_df.count() == 2
    (plan,) = [plan for plan in written_plans if "stddev" in plan]
    assert not re.search(
        r"Join \[[^]]*observed_at|hashpartitioning\([^)]*observed_at", plan
    )


def test_required_slices_are_nearest_non_empty_hours(spark):
    observations_df = make_observations_df(
        spark,
        [
            make_contact("ab0001", 10 * n * SECONDS_PER_HOUR, gs=float(n))
            for n in range(9)
        ],
    )
    hours = column(
        find_required_slices(observations_df, F.col("gs") == 5, behind=2, ahead=1),
        SLICE_COLUMN,
        SLICE_COLUMN,
    )
    first_hour = (
        observations_df.agg(F.min(F.unix_seconds("observed_at"))).first()[0]
        // SECONDS_PER_HOUR
    )
    assert [hour - first_hour for hour in hours] == [30, 40, 50, 60]


def test_only_hot_keys_are_deduplicated_early(spark):
    df = spark.range(100_003).selectExpr("id >= 3 AS crowded", "id")
    remaining_rows = table(without_crowds(df, ["crowded"], ["id"]), "id")
    assert remaining_rows == [(False, 0), (False, 1), (False, 2), (True, 3)]
