"""Graph algorithms as iterative joins. Adjacency lists are never collected, and high-degree nodes are salted."""

from itertools import cycle

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate
from starloom.operators.skew import HotKeys, lookup_join
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import materialize, materialize_with_metric

EDGES_PER_TASK = 200_000
MIN_TASKS = 4
"""Adaptive query execution does not coalesce cached edges, so these two constants size their partitions."""


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate(edges, [f"high AS {node_col}"], "min(low) AS smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbour, and reconnect its other lower neighbours to that one."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "low != smallest AS moved",
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until neither changes an edge. The edge count never increases, and the number of
    steps is logarithmic in the path length.
    """
    edges = input_edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges = materialize(edges.distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        next_edges = aggregate(
            next(steps)(edges), ["high", "low"], "bool_or(moved) AS moved"
        )
        materialized, changed_count = materialize_with_metric(
            next_edges, "count_if(moved)"
        )
        edges = materialized.drop("moved")
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges.selectExpr("high AS node", "low AS root")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``in_weight`` and weighted PageRank ``score``. The scores sum to 1.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. A row with a null source only
    declares its target as a node. Dangling nodes (no outgoing edges) distribute their score evenly to all nodes.
    """
    edges, edge_count = materialize_with_metric(edges, "count(*)")
    non_null_edges = edges.filter("source IS NOT NULL")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, if(source IS NULL, 0L, weight)) AS (node, given, taken)"
    )
    nodes = aggregate(
        endpoints.filter("node IS NOT NULL"),
        ["node"],
        "sum(given) AS out_weight",
        "sum(taken) AS in_weight",
    )
    nodes, (node_count, dangling_count) = materialize_with_metric(
        nodes, "struct(count(*), count_if(out_weight = 0))"
    )
    if not node_count:
        return nodes.selectExpr("node", "in_weight", "0D AS score")

    # Zero-weight self-loops ensure that every node appears as a target, and flag the dangling nodes.
    self_loops = nodes.selectExpr(
        "node AS source",
        "node AS target",
        "0D AS share",
        "out_weight = 0 AS is_dead_end",
    )
    normalized_edges = lookup_join(
        non_null_edges, nodes.selectExpr("node AS source", "out_weight"), "source"
    ).selectExpr(
        "source", "target", "weight / out_weight AS share", "false AS is_dead_end"
    )
    # Salt, partition and sort the edges once, so that each iteration shuffles only the scores.
    hot_keys = HotKeys.find(non_null_edges, ["source"])
    num_partitions = min(
        max(edge_count // EDGES_PER_TASK, MIN_TASKS),
        get_shuffle_partitions(edges.sparkSession),
    )
    salted_edges = hot_keys.salt(normalized_edges.union(self_loops)).repartition(
        num_partitions, *hot_keys.join_keys
    )
    salted_edges = salted_edges.sortWithinPartitions(*hot_keys.join_keys).persist()
    try:
        scores, dangling_mass = (
            nodes.selectExpr("node AS source", f"1 / {node_count} AS score"),
            dangling_count / node_count,
        )
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / node_count
            next_scores = aggregate(
                salted_edges.join(
                    hot_keys.replicate(scores.select("source", "score")),
                    hot_keys.join_keys,
                ),
                ["target AS source"],
                f"{base_score!r}D + {damping!r}D * sum(score * share) AS score",
                "bool_or(is_dead_end) AS is_dead_end",
            )
            scores, dangling_mass = materialize_with_metric(
                next_scores, "sum(if(is_dead_end, score, 0))"
            )
    finally:
        salted_edges.unpersist()
    return nodes.select("node", "in_weight").join(
        scores.selectExpr("source AS node", "score"), "node"
    )
