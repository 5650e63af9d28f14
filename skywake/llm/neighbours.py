"""Approximate nearest neighbour search by inner product over sharded, robust-pruned graphs.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Each shard
has its own graph (see `graph`). Queries are sent to every shard in blocks, and the per-shard top
results are merged. A task holds at most one shard and one query block.

A row is valid if it has a `vec_id` and an `embedding` that is not null, empty or all zeros and has
no null or non-finite component. Only vectors of the same dimension are compared. For duplicate ids,
the lexicographically smallest vector is used. Other columns are ignored, and empty input returns
no rows.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywake.llm import graph
from skywake.llm.arrays import lengths_to_offsets, concat_ranges
from skywake.llm.tasks import pickle_by_value
from skywake.sources.scratch import materialize

SHARD_ROWS = 8_192
BLOCK_QUERIES = 8_192

_SEARCH_BATCH_SIZE = 1_024


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index of all valid rows as a plain table that can be stored and searched later.

    The index has one row per distinct vector in each shard: `shard`, `dimensions`, `node`,
    `embedding`, the `vec_ids` sharing that embedding, and its neighbouring nodes in `edges`. Larger
    shards take longer to build but reduce the number of shards each query visits.
    """
    valid_vectors = _clean_vectors(vectors)
    sharded = valid_vectors.withColumn(
        "shard", _hash_bucket(ceil(vectors.count() / shard_rows))
    )
    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    index = sharded.groupBy("shard", "dimensions").applyInArrow(
        pickle_by_value(lambda shard: _index_shard(shard, degree, beam_width, alpha)),
        f"shard int, dimensions int, embedding {embedding_type}, "
        "node int, vec_ids array<long>, edges array<int>",
    )
    return materialize(index)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 160,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision inner product
    of the original vectors. Ties go to the smaller id. A larger `beam_width` improves recall.
    """
    valid_queries = _clean_vectors(queries)
    n_blocks = max(1, ceil(queries.count() / block_queries))
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_queries = valid_queries.withColumn(
        "block", _hash_bucket(n_blocks)
    ).withColumn("shard", _explode_buckets(max_shard + 1))
    replicated_index = index.withColumn("block", _explode_buckets(n_blocks))
    group_keys = ["shard", "block", "dimensions"]
    candidates = (
        replicated_index.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(
            pickle_by_value(
                lambda shard, block: _search_shard(
                    shard, block, k, max(beam_width, 2 * k)
                )
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        vectors.filter(
            F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_buckets))).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _index_shard(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    # Deduplicate vectors into one node; duplicates would fill each other's edges and every beam.
    vectors, first_rows, inverse = np.unique(
        _to_embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    nodes = np.argsort(permutation)[inverse.ravel()]
    ids = shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
    edges = graph.build_graph(vectors[permutation], degree, beam_width, alpha)
    return (
        shard.select(["shard", "dimensions", "embedding"])
        .take(first_rows[permutation])
        .append_column("node", pa.array(np.arange(len(vectors), dtype=np.int32)))
        .append_column("vec_ids", _to_list_array(np.bincount(nodes), ids))
        .append_column(
            "edges", _to_list_array((edges >= 0).sum(axis=1), edges[edges >= 0])
        )
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not (len(shard) and len(block)):
        return schema.empty_table()
    shard = shard.sort_by("node")
    block = block.sort_by("vec_id")
    vectors = _to_embedding_matrix(shard)
    adjacency_lists = shard["edges"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    edges = np.full((len(shard), degrees.max()), -1, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = adjacency_lists.flatten()
    ids_by_node = shard["vec_ids"].combine_chunks()

    batches = []
    for start in range(0, len(block), _SEARCH_BATCH_SIZE):
        query_batch = block.slice(start, _SEARCH_BATCH_SIZE)
        queries = _to_embedding_matrix(query_batch)
        beams = graph.search_graph(vectors, edges, queries, beam_width)
        scores = np.stack(
            [
                (vectors[nodes] * query).sum(axis=1)
                for nodes, query in zip(beams, queries)
            ]
        )
        top_k = _select_top_k(
            query_batch["vec_id"].to_numpy(), beams, scores, ids_by_node, k
        )
        batches.append(pa.record_batch(top_k, schema=schema))
    return pa.Table.from_batches(batches)


def _select_top_k(
    query_ids: np.ndarray,
    beams: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.Array,
    k: int,
) -> list[np.ndarray]:
    """Return query id, vector id and score columns for the top `k` ids in each query's beam."""
    rows, slots = np.nonzero(beams >= 0)
    nodes = beams[rows, slots]
    sizes = ids_by_node.value_lengths().to_numpy()
    # A node's ids are sorted and share a score, so take the first k, plus one for a self-match.
    counts = np.minimum(sizes[nodes], k + 1)
    ids = ids_by_node.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(sizes)[nodes], counts)
    ]
    pair_query_ids, scores = np.repeat(query_ids[rows], counts), np.repeat(
        scores[rows, slots], counts
    )
    order = np.lexsort((ids, -scores, pair_query_ids))
    order = order[ids[order] != pair_query_ids[order]]
    ranks = np.arange(len(order)) - pair_query_ids[order].searchsorted(
        pair_query_ids[order]
    )
    return [column[order[ranks < k]] for column in (pair_query_ids, ids, scores)]
