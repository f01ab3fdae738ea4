"""Near-duplicate embedding detection using a forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each tree recursively splits the vectors along random directions. Vectors near a split go to both children, so similar
pairs are rarely separated, and a pair separated in one tree can still share a leaf in another. Only vectors that share
a leaf are compared. The trees grow several levels per step, as long as a node is too large and is still shrinking.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    run_offsets,
    run_lengths,
)
from riskframe.llm.components import connected_components, union_sets
from riskframe.llm.tables import broadcast_if_small, skew_join, scratch_space
from riskframe.llm.tiles import assign_tiles
from riskframe.sources.parquet import keep

_PROJECTIONS_SCHEMA = "id long, tree int, node long, size long, heights array<float>"
_EDGES_SCHEMA = "node long, links long, reached long"
_LEVELS_PER_STEP = 6

# Maximum fraction of a node's comparisons that may remain after a split, and of its vectors after a step.
_MAX_CHILD_FRACTION = 0.9


@dataclasses.dataclass(frozen=True)
class ForestConfig:
    """Index parameters. More trees and more spill improve recall at a higher cost.

    Attributes:
        trees: The number of trees.
        leaf_rows: Larger nodes are split, unless their vectors are too close to each other.
        spill: Margin around a split within which a vector goes to both children, in units of the typical difference
            between the projections of a pair at the similarity threshold.
        sample_rows: Approximate number of vectors sampled to choose a node's splits, which then apply to all of them.
        slice_rows: A leaf with more vectors is compared in tiles.
        seed: Random seed for the projection directions.
    """

    trees: int = 8
    leaf_rows: int = 512
    spill: float = 0.5
    sample_rows: int = 1024
    slice_rows: int = 512
    seed: int = 0


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:stop]
        for start, stop in itertools.pairwise(
            run_offsets(run_lengths(batch[key].to_numpy()))
        )
    )


def _project(batches: Batches, seed: int, depth: int) -> Iterator[Columns]:
    """Project each vector onto its tree's Gaussian directions, one for each level of this step."""
    for batch in batches:
        group_keys = np.column_stack(
            [batch["tree"].to_numpy(), pc.list_value_length(batch["vector"]).to_numpy()]
        )
        projections = np.empty((len(batch), _LEVELS_PER_STEP), np.float32)
        for tree, dimension in np.unique(group_keys, axis=0):
            in_group = (group_keys == (tree, dimension)).all(axis=1)
            directions = np.random.default_rng([seed, tree, depth]).normal(
                size=(dimension, _LEVELS_PER_STEP)
            )
            projections[in_group] = (
                _normalize_vectors(batch["vector"].filter(in_group)) @ directions
            )
        projection_lists = to_list_array(
            projections.ravel(), np.full(len(batch), _LEVELS_PER_STEP)
        )
        yield batch["id"], batch["tree"], batch["node"], batch["size"], projection_lists


def _choose_splits(
    samples: pa.RecordBatch, margin: float, leaf_rows: int
) -> Iterator[Columns]:
    """Choose the splits of each node's subtree, in 1-based heap order. An infinite split routes all vectors left."""
    nodes, subtrees = [], []
    for sample in _iter_groups(samples, "node"):
        scale = sample["size"][0].as_py() / len(sample)
        splits = np.full(2**_LEVELS_PER_STEP, np.inf)
        stack = [(1, sample["heights"].flatten().to_numpy().reshape(len(sample), -1))]
        while stack:
            branch, projections = stack.pop()
            if branch >= len(splits) or len(projections) * scale <= 0.7 * leaf_rows:
                continue
            values = projections[:, branch.bit_length() - 1]
            pivots = np.sort(values)
            left_end = np.searchsorted(pivots, pivots + margin, "right")
            right_start = np.searchsorted(pivots, pivots - margin)
            comparisons = left_end**2 + (len(pivots) - right_start) ** 2
            if comparisons.min() <= _MAX_CHILD_FRACTION * len(pivots) ** 2:
                splits[branch] = pivots[comparisons.argmin()]
            stack.append((2 * branch, projections[values <= splits[branch] + margin]))
            stack.append(
                (2 * branch + 1, projections[values > splits[branch] - margin])
            )
        nodes.append(sample["node"][0].as_py())
        subtrees.append(splits)
    yield nodes, subtrees


def _route_vectors(members: DataFrame, margin: float) -> DataFrame:
    """Route each vector down its node's subtree, taking both branches when it is within ``margin`` of a split."""
    members = members.withColumn("branch", F.lit(1))
    branch = F.col("branch")
    for level in range(_LEVELS_PER_STEP):
        split_offset = F.col("heights")[level] - F.col("cuts")[branch]
        first_child, last_child = (
            2 * branch + (split_offset > bound).cast("int")
            for bound in (margin, -margin)
        )
        members = members.withColumn(
            "branch", F.explode(F.sequence(first_child, last_child))
        )
    return members.select(
        "id",
        "tree",
        F.xxhash64("node", branch).alias("node"),
        F.col("size").alias("parent_size"),
    )


def _assign_leaves(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Build the forest and return an (``id``, ``node``) row for each leaf that a point is assigned to."""
    margin = forest.spill * (2 - 2 * threshold) ** 0.5
    choose_splits = functools.partial(
        _choose_splits, margin=margin, leaf_rows=forest.leaf_rows
    )
    roots = points.withColumn("tree", F.explode(F.lit(list(range(forest.trees)))))
    members = roots.select(
        "id",
        "tree",
        F.xxhash64("space", "tree").alias("node"),
        F.lit(np.inf).alias("parent_size"),
    )
    leaves = []
    while True:
        sizes = members.groupBy("node", "parent_size").agg(F.count("*").alias("size"))
        is_shrinking = F.col("size") <= _MAX_CHILD_FRACTION * F.col("parent_size")
        large_nodes = keep(
            sizes.filter((F.col("size") > forest.leaf_rows) & is_shrinking).drop(
                "parent_size"
            ),
            "large_nodes",
        )
        num_large = large_nodes.count()
        large_nodes = broadcast_if_small(large_nodes, num_large)
        leaves.append(
            members.join(large_nodes, "node", "left_anti").select("id", "node")
        )
        if not num_large:
            return functools.reduce(DataFrame.union, leaves)

        to_split = members.join(large_nodes, "node").join(
            points.select("id", "vector"), "id"
        )
        project = functools.partial(_project, seed=forest.seed, depth=len(leaves))
        projections = keep(
            map_batches(to_split, project, _PROJECTIONS_SCHEMA), "heights"
        )
        sample = projections.filter(
            F.pmod(F.xxhash64("id", "node"), "size") < forest.sample_rows
        ).drop("id", "tree")
        splits = map_groups(
            sample, "node", choose_splits, "node long, cuts array<double>"
        )
        joined = projections.join(
            broadcast_if_small(splits, num_large * 2**_LEVELS_PER_STEP), "node", "left"
        )
        no_splits = F.array_repeat(F.lit(np.inf), 2**_LEVELS_PER_STEP)
        members = keep(
            _route_vectors(
                joined.withColumn("cuts", F.coalesce("cuts", no_splits)), margin
            ),
            "members",
        )


def _compare_tiles(tiles: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    """For each linked point in a tile, yield its link count and the smallest id in its component within that tile.

    A pair is counted only in the first leaf that its two points share, so the task never has to emit the pairs.
    """
    counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    start = 0
    for tile in _iter_groups(tiles, "tile"):
        rows = slice(start, start + len(tile))
        start = start + len(tile)
        side = tile["side"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _normalize_vectors(tile["vector"])
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        adjacency = (vectors[left] @ vectors[right].T >= threshold) & (
            (left[:, None] < right) | side.any()
        )
        if not adjacency.any():
            continue
        leaves = tile["leaves"].flatten().to_numpy()
        row_idx = pc.list_parent_indices(tile["leaves"]).to_numpy()
        is_earlier = leaves < tile["leaf"][0].as_py()
        earlier_leaves, leaf_idx = np.unique(leaves[is_earlier], return_inverse=True)
        membership = np.zeros((len(tile), len(earlier_leaves)), np.float32)
        membership[row_idx[is_earlier], leaf_idx] = 1
        adjacency &= membership[left] @ membership[right].T == 0

        counts[rows][left] += adjacency @ copies[right]
        counts[rows][right] += copies[left] @ adjacency
        local_roots, (src, dst) = np.arange(len(tile)), np.nonzero(adjacency)
        union_sets(local_roots, left[src], right[dst])
        roots[rows] = rows.start + local_roots
    ids = tiles["id"].to_numpy()
    has_links = counts > 0
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    yield ids[has_links], counts[has_links], min_ids[roots[has_links]]


def _find_similarity_edges(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Run :func:`_compare_tiles` over all leaves and union the results.

    A vector is shuffled once for each of its leaves. The tiles are therefore compared in as many passes as there are
    trees, so that the executors' disks hold only one tree's worth of shuffle data at a time.
    """
    with scratch_space(points.sparkSession) as persist_result:
        with scratch_space(points.sparkSession) as persist_index:
            leaves = (
                _assign_leaves(points, threshold, forest)
                .groupBy("id")
                .agg(F.collect_list("node").alias("leaves"))
            )
            leaves = persist_index(leaves, "leaves")
        indexed_points = keep(
            points.select("id", "copies", "vector").join(leaves, "id"), "placed"
        )
        tiles = assign_tiles(
            indexed_points.withColumn("leaf", F.explode("leaves")),
            "leaf",
            "id",
            forest.slice_rows,
        )
        shards = (
            tiles.filter(F.pmod("tile", F.lit(forest.trees)) == shard_id)
            for shard_id in range(forest.trees)
        )
        compare = functools.partial(_compare_tiles, threshold=threshold)
        edges = [
            persist_result(map_groups(shard, "tile", compare, _EDGES_SCHEMA), "links")
            for shard in shards
        ]
        return functools.reduce(DataFrame.union, edges)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link vectors in a group that share a leaf and whose cosine similarity (float64) is at least ``threshold``.

    For each id, returns ``n_links``, the number of other vectors directly linked to it, ``component_id``, the smallest
    id in its connected component, and ``kept``, which is true for that smallest id. Identical vectors are indexed once
    and are always linked.

    A vector has no links if its group is null, or if it is null, empty, zero, or has a null or non-finite element.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the maximum by (group, vector). Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    group = F.col(group_column) if group_column else F.lit(0)
    content = F.struct(group.alias("group"), F.col(vector_column).alias("vector"))
    keyed = vectors.select(
        F.col(id_column).cast("long").alias("id"), content.alias("content")
    ).filter("id IS NOT NULL")
    is_finite = F.forall("vector", lambda value: F.abs(value) < np.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    is_valid = F.coalesce(
        F.col("group").isNotNull() & is_finite & is_nonzero, F.lit(False)
    )

    with scratch_space(vectors.sparkSession) as persist_result:
        rows = (
            keyed.groupBy("id")
            .agg(F.max("content").alias("content"))
            .select("id", "content.*")
        )
        rows = keep(rows.withColumn("usable", is_valid), "vectors")
        by_vector = rows.filter("usable").groupBy("group", "vector")
        points = by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        points = keep(
            points.withColumn("space", F.xxhash64("group", F.size("vector"))), "points"
        )

        edges = _find_similarity_edges(points, threshold, forest)
        linked_nodes = edges.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = linked_nodes.join(
            connected_components(edges, "node", "reached"), "node", "left"
        )

        per_point = points.withColumnRenamed("id", "node").join(
            linked_nodes, "node", "left"
        )
        result_exprs = (
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
        per_point = keep(
            per_point.selectExpr("group", "vector", "copies", *result_exprs), "outcomes"
        )
        per_id = skew_join(rows.filter("usable"), per_point, ["group", "vector"])
        per_id = per_id.select("id", "n_links", "component_id")
        per_id = per_id.union(rows.filter("NOT usable").selectExpr("id", "0L", "id"))
        result = per_id.withColumn(
            "kept", F.col("id") == F.col("component_id")
        ).withColumnRenamed("id", id_column)
        return persist_result(result, "near_duplicate_vectors")
