"""Compare generic operators with window and brute-force references on multi-partition data."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from skywake import schemas
from skywake.operators import measures as M
from skywake.operators.batches import align_batches_to_keys
from skywake.operators.components import connected_components
from skywake.operators.pagerank import page_rank
from skywake.operators.percentiles import exact_percentiles
from skywake.operators.polygons import with_containing_polygons
from skywake.operators.proximity import find_nearby_pairs
from skywake.operators.running import with_group_position, with_preceding_aggregates
from skywake.operators.timeline import (
    SLICE_COLUMN,
    TRACK_TIMELINE,
    with_lookback,
    with_neighbours,
)
from skywake.plans.transform import read_observations
from skywake.schemas import DOUBLE, LONG, schema
from tests import awkward
from tests.compare import assert_same_rows
from tests.rows import make_contact, make_df, make_observations_df, records


@pytest.fixture
def track(spark, awkward_data, scattered):
    return read_observations(spark, awkward_data).select(
        "acft_id", "observed_at", "alt_baro"
    )


def full_track_window():
    return Window.partitionBy("acft_id").orderBy("observed_at")


@pytest.mark.parametrize(("behind", "ahead"), [(1, 0), (0, 1), (4, 0), (3, 2)])
def test_neighbours_match_full_track_window(track, behind, ahead):
    def sum_neighbours(window):
        row_window = window.rowsBetween(-behind, ahead)
        return {"near": F.sum(F.unix_millis("observed_at")).over(row_window)}

    expected_df = track.withColumns(sum_neighbours(full_track_window()))
    assert_same_rows(with_neighbours(track, sum_neighbours, behind, ahead), expected_df)


@pytest.mark.parametrize("lookback_ms", [900_000, 9_000_000])
def test_lookback_matches_full_track_window(track, lookback_ms):
    def count_recent(window):
        range_window = window.orderBy(F.unix_millis("observed_at")).rangeBetween(
            -lookback_ms, 0
        )
        return {"recent": F.count("*").over(range_window)}

    expected_df = track.withColumns(count_recent(full_track_window()))
    assert_same_rows(
        with_lookback(track, lookback_ms, count_recent).drop(SLICE_COLUMN), expected_df
    )


def test_preceding_aggregates_match_expanding_window(track):
    preceding_window = full_track_window().rowsBetween(Window.unboundedPreceding, -1)
    measures = {
        "sum": M.total("alt_baro"),
        "last": M.latest("alt_baro", skip_nulls=True),
    }
    actual_df = with_preceding_aggregates(
        TRACK_TIMELINE.sliced(track),
        ["acft_id"],
        SLICE_COLUMN,
        ["observed_at"],
        measures,
    )
    expected_columns = {
        "sum": F.sum("alt_baro").over(preceding_window),
        "last": F.last("alt_baro", ignorenulls=True).over(preceding_window),
    }
    assert_same_rows(actual_df.drop(SLICE_COLUMN), track.withColumns(expected_columns))


def test_group_positions_match_zero_based_row_numbers(track):
    expected_columns = {
        "position": F.row_number().over(full_track_window()).cast("long") - 1,
        "group_size": F.count("*").over(Window.partitionBy("acft_id")),
    }
    actual_df = with_group_position(track, ["acft_id"], ["observed_at"])
    assert_same_rows(actual_df, track.withColumns(expected_columns))


def test_percentiles_match_numpy(spark, scattered):
    rng = random.Random(5)
    groups = [[7.0], [1.0, 2.0], [3.0] * 200 + [rng.uniform(0, 9) for _ in range(400)]]
    rows = [
        dict(group=n, x=x) for n, values in enumerate(groups) for x in [*values, None]
    ]
    fractions = {"lowest": 0.0, "p05": 0.05, "median": 0.5, "highest": 1.0}
    df = make_df(spark, rows, schema(group=LONG, x=DOUBLE))
    actual_df = exact_percentiles(df, ["group"], "x", fractions)
    for row, values in zip(records(actual_df, "group"), groups, strict=True):
        expected = [len(values), *np.quantile(values, list(fractions.values()))]
        assert list(row.values())[1:] == pytest.approx(expected)


@hypothesis_settings(database=None, deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_aligned_batches_do_not_split_groups(keys, batch_size):
    pdf = pd.DataFrame({"key": keys})
    batches = [
        pdf.iloc[start : start + batch_size]
        for start in range(0, len(keys), batch_size)
    ]
    aligned_batches = [
        list(batch["key"]) for batch in align_batches_to_keys(batches, ["key"])
    ]
    assert sum(aligned_batches, []) == keys
    assert sum(len(set(batch)) for batch in aligned_batches) == len(set(keys))


@pytest.mark.parametrize("task_edges", [0, 50, 10**6])
def test_connected_components_of_chains_stars_and_loops(spark, scattered, task_edges):
    shuffled_nodes = random.Random(6).sample(range(300), 300)
    components = [
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(node, node + 1) for node in range(1000, 1200)],
        [(2100, node) for node in range(2000, 2200)],
        [(3000, 3001), (3001, 3000), (3000, 3001)],
        [(4000, 4000)],
    ]
    edges = [
        dict(src=src, dst=dst) for component in components for src, dst in component
    ]
    actual_df = connected_components(
        make_df(spark, edges, schema(src=LONG, dst=LONG)), task_edges
    )
    expected = {
        (node, min(map(min, component)))
        for component in components
        for edge in component
        for node in edge
    }
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_page_rank_matches_power_iteration(spark):
    weights = np.array([[0, 3, 1, 0], [0, 0, 2, 0], [0, 0, 0, 0], [5, 0, 0, 0]])
    edges = [dict(src=i, dst=j, weight=weights[i, j]) for i, j in np.argwhere(weights)]
    adjacency = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(4, 0.25)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranked_df = page_rank(
        make_df(spark, edges, schema(src=LONG, dst=LONG, weight=LONG)), 7, 0.85
    )
    assert [row["score"] for row in records(ranked_df, "node")] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("block_size", [2, 250])
def test_nearby_pairs_match_brute_force_at_pole_antimeridian_and_origin(
    spark, scattered, block_size
):
    rng = random.Random(7)
    rows = []
    for index in range(450):
        lat, lon = rng.choice(
            [
                (rng.uniform(89.95, 90), rng.uniform(-180, 180)),
                (
                    rng.uniform(-0.04, 0.04),
                    rng.choice([-1, 1]) * rng.uniform(179.96, 180),
                ),
                (rng.uniform(-0.04, 0.04), rng.uniform(-0.04, 0.04)),
            ]
        )
        seconds = index // 15 * 2.5 - 30
        altitude_ft = rng.randrange(-1500, 1501, 500)
        rows.append(
            make_contact(
                f"ab00{index % 15:02}", seconds, lat=lat, lon=lon, alt_baro=altitude_ft
            )
        )

    def to_unit_vector(row):
        lat = math.radians(row["lat"])
        lon = math.radians(row["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    expected = [
        sorted([a["lat"], b["lat"]])
        for a, b in combinations(rows, 2)
        if a["acft_id"] != b["acft_id"]
        and abs(a["observed_ms"] - b["observed_ms"]) <= 10_000
        and abs(a["alt_baro"] - b["alt_baro"]) <= 1000
        and 2 * 3440 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
        <= 2
    ]
    pairs_df = find_nearby_pairs(
        make_observations_df(spark, rows), 2, 1000, 10_000, block_size
    )
    assert len(expected) > 500
    assert sorted(map(sorted, pairs_df.select("a.lat", "b.lat").collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("max_broadcast_edges", [0, 10**6])
def test_point_in_polygon_includes_boundaries_and_excludes_concavities(
    spark, max_broadcast_edges
):
    expected = {
        (0.0, 0.0): [0, 1],
        (1.0, 1.0): [0, 1, 2],
        (1.5, 1.0): [0, 2],
        (1.5, 0.5): [0, 1, 2],
        (2.0, 1.0): [0, 2],
        (2.0, 0.5): [0],
        (1.0, -0.001): [],
        (2.001, 1.0): [],
        (10.0, 180.0): [3],
        (10.0, -180.0): [],
    }
    points_df = make_df(
        spark, [dict(lat=lat, lon=lon) for lat, lon in expected], schemas.TELEMETRY
    )
    zones_df = make_df(spark, awkward.make_boundary_zones(), schemas.ZONE)
    actual = with_containing_polygons(
        points_df, zones_df, max_broadcast_edges
    ).collect()
    assert {
        (r.lat, r.lon): sorted(z.zone_id for z in r.containing) for r in actual
    } == expected
