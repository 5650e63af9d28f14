"""Check the error bounds of approximate algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from math import floor, hypot

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skywake.analytics.routes import approx_similar_routes, find_similar_flights
from skywake.analytics.simplify import simplify, write_simplified
from skywake.analytics.sketches import (
    approx_altitude_quantiles,
    approx_distinct_aircraft,
    find_hotspot_cells,
    build_daily_sketches,
    estimate_rolling_distinct_aircraft,
)
from skywake.definitions import get_definition, expand_sql
from skywake.operators import similarity
from skywake.operators.similarity import find_best_matches, generate_candidate_pairs
from skywake.plans.transform import read_observations
from skywake.sources.dataset import read_contacts
from skywake.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    START_MS,
    timestamp_at,
    column,
    make_contact,
    make_observations_df,
    records,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def cell(row):
    return floor(row["lat"] * 4), floor(row["lon"] * 4)


def test_small_distinct_counts_are_exact(spark, data_dir):
    sql = """
        SELECT DISTINCT {region} AS region, observed_at::DATE AS day, acft_id
        FROM ({timed_contacts})
    """
    groups = group_rows(run_sql(data_dir, expand_sql(sql)).to_pylist(), "region", "day")
    estimates = approx_distinct_aircraft(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for region, day, daily, weekly in estimates:
        weekly_ids = {
            row["acft_id"]
            for lag in range(7)
            for row in groups[region, day - timedelta(lag)]
        }
        assert (daily, weekly) == (len(groups[region, day]), len(weekly_ids))


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "hex(id) acft_id",
        "0d lat",
        "0d lon",
        f"{START_MS}d + id % 2 * 86400000 observed_ms",
    )
    unique_estimates, duplicated_estimates = (
        estimate_rolling_distinct_aircraft(build_daily_sketches(source_df), both=2)
        for source_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert unique_estimates.agg(F.max("both")).first()[0] == pytest.approx(
        200_000, rel=0.05
    )
    assert_same_rows(unique_estimates, duplicated_estimates)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    points = run_sql(data_dir, get_definition("flight_points")).to_pylist()
    groups = group_rows(
        [p for p in points if p["alt_baro"] is not None], "region", "aircraft_type"
    )
    estimates = approx_altitude_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for region, aircraft_type, n, *quantiles in estimates:
        altitudes = np.array(
            [point["alt_baro"] for point in groups[region, aircraft_type]]
        )
        assert n == len(altitudes) and quantiles == sorted(quantiles)
        for fraction, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (altitudes < estimate).sum() <= (fraction + 0.005) * n + 1
            assert (altitudes <= estimate).sum() >= (fraction - 0.005) * n - 1


def test_hotspot_cells_match_exact_counts_above_threshold(spark, data_dir):
    df = read_contacts(spark, data_dir)
    counts = Counter(map(cell, records(df.select("lat", "lon"))))
    expected = {key: n for key, n in counts.items() if n >= 0.005 * counts.total()}
    assert {
        row[:2]: row.contacts for row in find_hotspot_cells(df.repartition(6)).collect()
    } == expected


def assert_matches_near_optimal(matches, routes):
    def jaccard(a, b):
        return len(routes[a] & routes[b]) / len(routes[a] | routes[b])

    assert sorted((row["acft_id"], row["started_at"]) for row in matches) == sorted(
        routes
    )
    for row in matches:
        flight, match = tuple(row.values())[:2], tuple(row.values())[2:4]
        best = max(
            [jaccard(flight, other) for other in routes if other[0] != flight[0]] or [0]
        )
        if row["similarity"] is None:
            assert match == (None, None) and best < 0.6
        else:
            assert match[0] != flight[0] and row["similarity"] == jaccard(flight, match)
            assert row["similarity"] >= max(0.5, best - 0.1)


def test_similar_routes_are_near_optimal(spark, data_dir):
    sql = "SELECT acft_id, started_at::TIMESTAMPTZ AS started_at, lat, lon FROM ({flight_points})"
    flights = group_rows(
        run_sql(data_dir, expand_sql(sql)).to_pylist(), "acft_id", "started_at"
    )
    routes = {flight: set(map(cell, points)) for flight, points in flights.items()}
    eligible_routes = {
        flight: cells for flight, cells in routes.items() if len(cells) >= 5
    }
    assert_matches_near_optimal(
        records(approx_similar_routes(spark, data_dir)), eligible_routes
    )


def test_similar_routes_handle_many_near_duplicates_from_one_aircraft(spark):
    rng = random.Random(8)
    routes = {
        ("000001", timestamp_at(n)): set(range(10)) | {100 + n % 30} for n in range(100)
    }
    routes |= {(f"ab00{n:02}", timestamp_at(0)): set(range(50, 56)) for n in range(40)}
    routes |= {
        (f"cd00{n % 20:02}", timestamp_at(n)): set(
            rng.sample(range(22), rng.randint(5, 14))
        )
        for n in range(160)
    }
    rows = [(*flight, sorted(cells)) for flight, cells in routes.items()]
    routes_df = spark.createDataFrame(
        rows, "acft_id string, started_at timestamp, cells array<long>"
    )
    assert_matches_near_optimal(records(find_similar_flights(routes_df)), routes)


def interpolation_error(point, start, end):
    def wrap_longitude(degrees):
        return (degrees + 180) % 360 - 180

    start_time, point_time, end_time = (
        row["observed_at"] for row in (start, point, end)
    )
    fraction = (point_time - start_time) / (end_time - start_time)
    lat = start["lat"] + fraction * (end["lat"] - start["lat"])
    lon = start["lon"] + fraction * wrap_longitude(end["lon"] - start["lon"])
    return hypot(point["lat"] - lat, wrap_longitude(point["lon"] - lon))


def greedy_size(path):
    size, segments = min(len(path), 2), [path]
    while segments:
        segment = segments.pop()
        errors = [
            interpolation_error(point, segment[0], segment[-1])
            for point in segment[1:-1]
        ]
        if max(errors, default=0) > 0.01:
            split_idx = 1 + errors.index(max(errors))
            size = size + 1
            segments = [*segments, segment[: split_idx + 1], segment[split_idx:]]
    return size


def assert_valid_simplification(flagged_df):
    rows = records(flagged_df, "observed_at")
    paths = group_rows(rows, "acft_id", "started_at").values()
    for path in paths:
        kept_indices = [n for n, point in enumerate(path) if point["kept"]]
        assert (kept_indices[0], kept_indices[-1]) == (0, len(path) - 1)
        for a, b in zip(kept_indices, kept_indices[1:]):
            assert all(
                interpolation_error(point, path[a], path[b]) <= 0.01 + 1e-12
                for point in path[a + 1 : b]
            )
    assert sum(row["kept"] for row in rows) <= 1.5 * sum(map(greedy_size, paths))


def test_simplified_flights_are_within_error_bound(spark, data_dir, tmp_path):
    flagged_df = write_simplified(read_observations(spark, data_dir), str(tmp_path))
    points = run_sql(data_dir, get_definition("flight_points"))
    assert_same_rows(flagged_df.drop("kept"), points.select(flagged_df.columns[:-1]))
    assert_valid_simplification(flagged_df)
    assert (
        spark.read.parquet(str(tmp_path)).count() == flagged_df.filter("kept").count()
    )


def test_long_flight_is_simplified_in_chunks(spark, scattered):
    rows = [
        make_contact(
            "000001", 30 * n, lat=float(np.sin(n / 40)), lon=(350 + n / 50) % 360 - 180
        )
        for n in range(1500)
    ]
    rows[700]["lat"] += 1
    chunked_df = materialize(
        simplify(make_observations_df(spark, rows), piece_rows=300)
    )
    assert_valid_simplification(chunked_df)
    assert_same_rows(chunked_df, simplify(make_observations_df(spark, rows)))


def test_straight_flight_simplifies_to_endpoints_across_chunks(spark):
    rows = [make_contact("000001", n, lat=n / 1000) for n in range(2500)]
    flagged_df = simplify(make_observations_df(spark, rows), piece_rows=1000)
    assert column(flagged_df, "kept", "observed_at") == [True, *[False] * 2498, True]


def test_candidate_pairs_scale_subquadratically_in_dense_area(spark):
    rng = random.Random(10)

    def count_candidates(n_routes):
        tokens = [sorted(rng.sample(range(30), 18)) for _ in range(n_routes)]
        token_sets = pa.table(
            {"id": range(n_routes), "owner": range(n_routes), "tokens": tokens}
        )
        return generate_candidate_pairs(spark.createDataFrame(token_sets), 0.5).count()

    assert count_candidates(3000) < 2 * 4 * count_candidates(750)


def make_token_sets_df(spark, tokens):
    ids = range(len(tokens))
    return spark.createDataFrame(pa.table({"id": ids, "owner": ids, "tokens": tokens}))


def test_most_bucket_collisions_below_similarity_threshold_are_pruned(spark):
    tokens = [[*range(6), *range(10 * n, 10 * n + 9)] for n in range(1, 30)]
    sets_df = make_token_sets_df(spark, tokens)
    assert (
        generate_candidate_pairs(sets_df, 0.5).count()
        < generate_candidate_pairs(sets_df, 0.25).count() / 10
    )


def test_best_matches_are_found_without_scoring_most_candidates(spark, monkeypatch):
    rng = random.Random(11)
    tokens = [sorted(rng.sample(range(30), rng.randint(15, 20))) for _ in range(600)]
    tokens += [sorted(rng.sample(range(100, 500), 330)) for _ in range(12)]
    sets_df = make_token_sets_df(spark, tokens)
    expected = {}
    candidates = generate_candidate_pairs(sets_df, 0.0).collect()
    for left, right, upper_bound in candidates:
        jaccard = len({*tokens[left]} & {*tokens[right]}) / len(
            {*tokens[left], *tokens[right]}
        )
        assert jaccard <= upper_bound
        if jaccard >= 0.5:
            expected[left] = min(expected.get(left, (0, 0)), (-jaccard, right))

    pair_counts, score_pairs = [], similarity._scored

    def score_pairs_spy(pairs, numbered_df):
        pair_counts.append(pairs.count())
        return score_pairs(pairs, numbered_df)

    monkeypatch.setattr(similarity, "_scored", score_pairs_spy)
    matches = find_best_matches(sets_df, 0.5).collect()
    assert {row.id: (-row.similarity, row.match_id) for row in matches} == expected
    assert sum(pair_counts) < len(candidates) / 10
