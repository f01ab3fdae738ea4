"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.parquet import keep


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the given edges in place. ``roots`` maps each element to the smallest member of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _orient_edges(df: DataFrame, left: Column, right: Column) -> DataFrame:
    edges = df.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("target")
    )
    return keep(edges.filter("node != target").distinct(), "edges")


def connected_components(
    df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component.

    Each node takes its smallest neighbour as its parent. Each iteration redirects the parent edge to the
    grandparent and all other edges to the parents of their endpoints (Liu and Tarjan, 2019), until only star graphs
    remain. The edge count never grows, a path converges in a logarithmic number of iterations, and adjacency lists
    are never collected. Intermediate tables are stored in the caller's scratch space.
    """
    edges = _orient_edges(df, F.col(left_column), F.col(right_column))
    while True:
        endpoints = edges.unionByName(
            edges.select(F.col("target").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("target").alias("parent"), F.count("*").alias("degree")
        )
        nodes = keep(nodes.filter("parent IS NOT NULL"), "parents")
        if nodes.filter("degree > 1").isEmpty():
            return nodes.select("node", F.col("parent").alias("root"))

        target_parents = nodes.select(
            F.col("node").alias("target"), F.col("parent").alias("above")
        )
        edges_with_parents = edges.join(nodes, "node").join(
            target_parents, "target", "left"
        )
        new_source = F.when(
            F.col("target") == F.col("parent"), F.col("node")
        ).otherwise(F.col("parent"))
        edges = _orient_edges(
            edges_with_parents, new_source, F.coalesce("above", "target")
        )
