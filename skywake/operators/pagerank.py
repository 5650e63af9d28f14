"""Weighted PageRank with one shuffle per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.sources.scratch import materialize

_ALL_NODES_SENTINEL = -(2**63)
_CHECKPOINT_INTERVAL = 5


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over directed edges from `src` to `dst` (both bigint) with positive `weight`.

    Returns `node`, its total `outgoing` and `incoming` weight, and `score`. Scores are initialized
    uniformly and sum to 1. A dangling node (no outgoing edges) distributes its score to all nodes.

    A score is the sum of incoming contributions plus a base score common to all nodes. A sentinel
    node holds the base score: dangling nodes link to it, and it links to every other node's
    destinations. Each iteration is then a single join and sum, with no separate global aggregation.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    endpoints = edges.select(
        *alias_columns(node="src", outgoing="weight", incoming=F.lit(0))
    ).union(edges.select("dst", F.lit(0), "weight"))
    nodes = materialize(
        endpoints.groupBy("node").agg(
            *alias_columns(outgoing=F.sum("outgoing"), incoming=F.sum("incoming"))
        )
    )
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(edges, nodes, num_nodes, damping))

    def make_base_score_df(score: float) -> DataFrame:
        one_row = edges.sparkSession.range(0, 1, numPartitions=1)
        return one_row.select(
            *alias_columns(node=F.lit(_ALL_NODES_SENTINEL), score=F.lit(score))
        )

    scores = make_base_score_df(1 / num_nodes)
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(scores.hint("shuffle_hash"), "node").select(
            *alias_columns(node="dst", score=F.col("score") * F.col("share"))
        )
        all_contributions = contributions.unionByName(
            make_base_score_df((1 - damping) / num_nodes)
        )
        scores = all_contributions.groupBy("node").agg(F.sum("score").alias("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)

    base_score = (
        scores.filter(F.col("node") == _ALL_NODES_SENTINEL).select("score").scalar()
    )
    return nodes.join(scores, "node", "left").withColumn(
        "score", F.zeroifnull("score") + base_score
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the `share` of each `node`'s score sent to `dst` per iteration."""
    share = F.coalesce(F.try_divide("weight", "outgoing"), F.lit(1 / num_nodes))
    from_nodes = nodes.join(
        edges.withColumnRenamed("src", "node"), "node", "left"
    ).select(
        "node",
        *alias_columns(
            dst=F.coalesce("dst", F.lit(_ALL_NODES_SENTINEL)), share=damping * share
        )
    )
    from_sentinel = from_nodes.groupBy("dst").agg(
        *alias_columns(node=F.lit(_ALL_NODES_SENTINEL), share=F.sum("share"))
    )
    return from_nodes.unionByName(from_sentinel)
