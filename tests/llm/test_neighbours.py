from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skywake.llm.graph import build_graph, robust_prune, search_graph
from skywake.llm.neighbours import build_index, search_index
from tests.llm.texts import COLLIDING_COLUMNS


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine"))
    )


def group_by_query(result):
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 12, -30, 170])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune(alpha):
        return robust_prune(
            points, np.array([0]), np.array([[4, 3, -1, 2, 1]]), 4, alpha
        ).tolist()

    assert prune(1.0) == [[1, 3, -1, -1]]
    assert prune(1.2) == [[1, 3, 4, -1]]


@pytest.mark.parametrize("kind", ["uniform", "unequal lengths", "one third alike"])
def test_narrow_beam_search_reaches_90_percent_recall(kind):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2_400, 48))
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 0.6, (len(vectors), 1))
    if kind == "one third alike":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    queries = vectors[::20]
    beams = search_graph(vectors, build_graph(vectors, 32, 64, 1.2), queries, beam=64)
    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected, beam) for expected, beam in zip(exact_neighbours, beams)]
        )
        >= 0.9
    )


def test_sharded_index_with_query_blocks_meets_recall_target(spark, scattered):
    vectors = np.random.default_rng(8).normal(size=(1_800, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df, shard_rows=700)
    assert sorted(sum(index.toArrow()["vec_ids"].to_pylist(), [])) == list(
        range(len(vectors))
    )
    neighbours = group_by_query(
        search_index(
            index, embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=40
        )
    )

    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        exact_neighbours = [
            i for i in np.argsort(-scores, kind="stable") if i != query_id
        ][:20]
        ids, actual_scores = map(list, zip(*neighbours[query_id]))
        assert actual_scores == pytest.approx(scores[ids], rel=1e-12) and len(ids) == 20
        assert query_id % 3 or ids == exact_neighbours
        hits += [i in ids for i in exact_neighbours]
    assert np.mean(hits) >= 0.95


def test_handles_invalid_duplicate_and_tied_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [-infinity, 1]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [-3, 0]),
        (3, [9, 9]),
    ]
    rows += [(None, [7, 7]), (4, [1, 1, 1]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = make_embeddings_df(spark, rows)
    neighbours = group_by_query(
        search_index(build_index(embeddings_df), embeddings_df, 20)
    )
    assert sorted(neighbours) == [0, 1, 2, 3]
    assert neighbours[0] == [(1, 2.0), (2, 2.0), (3, -3.0)]
