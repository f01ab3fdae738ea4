"""Weighted PageRank over one or more graphs, using one join and one aggregation per iteration.

Nodes without outgoing edges distribute their score uniformly over their graph. Summing that dangling mass would cost
an extra pass per iteration, so each graph gets a virtual *pool* node instead. Every link into a dangling node is
mirrored into the pool, which makes the pool's score equal the dangling mass, and the pool links to all nodes
with equal weight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.parquet import keep, materialize_lookup

DAMPING = 0.85

# Iterations between checkpoints. Checkpointing bounds the plan size and the recomputation after an executor failure.
_CHECKPOINT_INTERVAL = 10

# Real nodes are prefixed so that input names cannot collide with internal ones.
_POOL = "pool"
_NODE_PREFIX = ":"
_RESTING_PREFIX = "resting"


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build the transition table, including pool links: ``graph``, ``src``, ``dst``, ``share`` and ``even``.

    ``share`` is the fraction of the source's score sent along a link. Summed over a node's incoming links,
    ``even`` is the uniform score 1/N, which is both the node's initial score and its teleport probability.
    """
    src, dst = (f"concat('{_NODE_PREFIX}', {endpoint})" for endpoint in ("src", "dst"))
    edges_with_pool = edges.selectExpr(
        "graph",
        f"stack(3, {src}, {dst}, double(weight), '{_POOL}', {src}, 1D, '{_POOL}', {dst}, 1D) AS (src, dst, weight)",
    )
    weighted_edges = keep(edges_with_pool.distinct(), "edges")
    out_weights = weighted_edges.groupBy("graph", "src").sum("weight")
    links = (
        weighted_edges.join(
            out_weights.toDF("graph", "src", "src_weight"), ["graph", "src"]
        )
        .join(out_weights.toDF("graph", "dst", "dst_weight"), ["graph", "dst"], "left")
        .selectExpr(
            "*", "dst_weight IS NULL AS dangling", f"src = '{_POOL}' AS from_pool"
        )
        # Always mirror the pool's own links, even with a zero share, so that the pool always has a score.
        .selectExpr(
            "*",
            "explode(IF(dangling OR from_pool, array(false, true), array(false))) AS mirrored",
        )
        .selectExpr(
            "graph",
            "src",
            f"IF(mirrored, '{_POOL}', dst) AS dst",
            "IF(mirrored AND NOT dangling, 0, weight / src_weight) AS share",
            "IF(from_pool, share, 0) AS even",
        )
    )
    return materialize_lookup(links, "links")


def _initial_scores(links: DataFrame) -> DataFrame:
    return links.groupBy("graph", F.col("dst").alias("src")).agg(
        F.sum("even").alias("score")
    )


def _contribution_expr(damping: float) -> str:
    """Return the SQL expression for a link's contribution to its destination's score in one iteration."""
    return f"{damping}D * share * score + (1 - {damping}D) * even"


def _iterate(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], iterations: int
) -> DataFrame:
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            state = keep(state, "scores")
        state = step(state, iteration)
    return state


def _drop_virtual_nodes(scores: DataFrame) -> DataFrame:
    node = F.substr(F.col("src"), F.lit(len(_NODE_PREFIX) + 1))
    return scores.filter(F.col("src") != _POOL).withColumn("node", node).drop("src")


def pagerank(edges: DataFrame, iterations: int, damping: float = DAMPING) -> DataFrame:
    """Return the ``score`` per ``graph`` and ``node`` after a fixed number of iterations. A graph's scores sum to 1.

    ``edges`` has one row per ``graph``, ``src`` and ``dst``, all non-null strings, with a positive ``weight``.
    """
    links = _build_transitions(edges)

    def step(scores: DataFrame, _: int) -> DataFrame:
        incoming = scores.join(links, ["graph", "src"]).groupBy(
            "graph", F.expr("dst AS src")
        )
        return incoming.agg(F.expr(f"sum({_contribution_expr(damping)}) AS score"))

    return _drop_virtual_nodes(_iterate(_initial_scores(links), step, iterations))


def pagerank_history(
    edges: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Like :func:`pagerank`, but return the scores and redistributed ``dangling_mass`` of every ``iteration``."""
    links = _build_transitions(edges)

    def step(history: DataFrame, iteration: int) -> DataFrame:
        # Carry every row forward under a join key that matches no link. The latest rows are also joined to their links.
        unmatched_key = f"concat('{_RESTING_PREFIX}', src)"
        join_keys = f"explode(IF(iteration = {iteration}, array({unmatched_key}, src), array({unmatched_key}))) AS src"
        return (
            history.selectExpr("graph", "iteration", "score", "src AS node", join_keys)
            .join(links, ["graph", "src"], "left")
            .filter("dst IS NOT NULL OR src != node")
            .groupBy(
                "graph",
                F.expr("coalesce(dst, node) AS src"),
                F.expr("iteration + nvl2(dst, 1, 0) AS iteration"),
            )
            .agg(
                F.expr(f"sum(coalesce({_contribution_expr(damping)}, score)) AS score")
            )
        )

    history = keep(
        _iterate(
            _initial_scores(links).withColumn("iteration", F.lit(0)), step, iterations
        ),
        "history",
    )
    dangling_mass = history.filter(F.col("src") == _POOL).selectExpr(
        "graph", "iteration + 1 AS iteration", "score AS dangling_mass"
    )
    return _drop_virtual_nodes(history).join(dangling_mass, ["graph", "iteration"])
