"""Tests for PageRank against a reference power iteration implementation."""

from riskframe.operators.pagerank import pagerank, pagerank_history
from riskframe.sources.parquet import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, create_df, collect_rows

GRAPHS = {
    "dead ends": [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "b", 2),
        ("e", "a", 5),
        ("e", "d", 1),
    ],
    "cycle": [("a", "b", 1), ("b", "c", 7), ("c", "a", 1), ("c", "b", 2)],
    "odd names": [("pool", "", 1), (":pool", "pool", 2), ("restingpool", ":", 1)],
    "loop": [("a", "a", 4)],
}


def edges(spark):
    rows = [(name, *edge) for name, graph in GRAPHS.items() for edge in graph]
    return create_df(spark, "graph string, src string, dst string, weight long", rows)


def power_iteration(graph, iterations, damping=0.85):
    """Yield (iteration, node, score, dangling mass used) for each node in each iteration."""
    nodes = {node for src, dst, _ in graph for node in (src, dst)}
    out_weights = {
        node: sum(weight for src, _, weight in graph if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for iteration in range(1, iterations + 1):
        dangling_mass = float(
            sum(score for node, score in scores.items() if not out_weights[node])
        )
        inflow = {
            node: sum(scores[s] * w / out_weights[s] for s, d, w in graph if d == node)
            for node in nodes
        }
        scores = {
            node: (1 - damping) / len(nodes)
            + damping * (inflow[node] + dangling_mass / len(nodes))
            for node in nodes
        }
        yield from (
            (iteration, node, score, dangling_mass) for node, score in scores.items()
        )


def get_final_scores(iterations, damping=0.85):
    steps = (
        (name, *step)
        for name, graph in GRAPHS.items()
        for step in power_iteration(graph, iterations, damping)
    )
    return [
        (name, node, score)
        for name, iteration, node, score, _ in steps
        if iteration == iterations
    ]


def test_graphs_are_ranked_independently(spark):
    assert_same_rows(
        collect_rows(pagerank(edges(spark), 12).select("graph", "node", "score")),
        get_final_scores(12),
    )


def test_scores_match_reference_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        collect_rows(pagerank(edges(spark), 3, 0.5).select("graph", "node", "score")),
        get_final_scores(3, 0.5),
    )


def test_history_has_every_iteration_with_its_dangling_mass(spark):
    history_df = pagerank_history(edges(spark), 12).select(
        "graph", "iteration", "node", "score", "dangling_mass"
    )
    expected = [
        (name, *step)
        for name, graph in GRAPHS.items()
        for step in power_iteration(graph, 12)
    ]
    assert_same_rows(collect_rows(history_df), expected)
