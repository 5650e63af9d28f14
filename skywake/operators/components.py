"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywake import schemas
from skywake.operators.batches import map_batches
from skywake.sources.scratch import materialize

# A single task processes this many edges in about one second, using about 100 MB of memory.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of an undirected `src`/`dst` graph with its `component` (minimum node ID).

    Each iteration contracts every node into a representative: the lowest-hash node it is known to
    reach. This shrinks the graph by a constant factor in expectation, so the iteration count is
    logarithmic in component size, regardless of topology. Once at most `max_edges_per_task` edges
    remain, a single task finishes the job. No task holds more edges, however large a component is.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    while edges.count() > max_edges_per_task:
        mappings.append(materialize(_find_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_graph(edges, mappings[-1]))

    labels = materialize(_find_final_representatives(edges))
    while mappings:
        parent_labels = labels.toDF("stand_in", "later")
        joined = mappings.pop().join(parent_labels, "stand_in", "left")
        labels = joined.select(
            "node", F.coalesce("later", "stand_in").alias("stand_in")
        )
    component_ids = labels.groupBy("stand_in").agg(F.min("node").alias("component"))
    return labels.join(component_ids, "stand_in").select("node", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # Range partitioning co-locates nearby nodes and splits a high-degree node's edges across tasks.
    arcs = (
        edges.union(edges.select("dst", "src"))
        .repartitionByRange("src", "dst")
        .sortWithinPartitions("src")
    )
    return (
        _find_local_roots(arcs, seed)
        .groupBy("node")
        .agg(F.min_by("root", "rank").alias("stand_in"))
    )


def _find_final_representatives(edges: DataFrame) -> DataFrame:
    single_batch = edges.coalesce(1).withColumn("batch", F.lit(0))
    return _find_local_roots(single_batch, seed=0, whole=["batch"]).select(
        "node", F.col("root").alias("stand_in")
    )


def _find_local_roots(
    arcs: DataFrame, seed: int, whole: Sequence[str] = ()
) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    node_type = arcs.schema["src"].dataType
    schema = schemas.schema(node=node_type, root=node_type, rank=schemas.LONG)
    return map_batches(arcs.withColumns(ranks), _find_batch_roots, schema, whole)


def _find_batch_roots(arcs: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-rank node reachable within the batch, using union-find."""
    endpoints = [
        pd.DataFrame({"node": arcs[col], "rank": arcs[f"{col}_rank"]})
        for col in ("src", "dst")
    ]
    nodes = (
        pd.concat(endpoints)
        .drop_duplicates("node")
        .sort_values("rank", ignore_index=True)
    )
    node_index = pd.Index(nodes["node"])
    src = node_index.get_indexer(arcs["src"])
    dst = node_index.get_indexer(arcs["dst"])

    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    roots = nodes.iloc[parent].reset_index(drop=True)
    return pd.DataFrame(
        {"node": nodes["node"], "root": roots["node"], "rank": roots["rank"]}
    )


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("src", "a"), "src")
        .join(representatives.toDF("dst", "b"), "dst")
        .where("a <> b")
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )
