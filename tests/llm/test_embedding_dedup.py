"""Tests for embedding near-duplicate detection against all-pairs cosine similarity."""

import math

import numpy as np

from riskframe.llm.embedding_dedup import ForestConfig, near_duplicate_vectors
from riskframe.llm.queries import embedding_components
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import sample_rows, find_component_roots, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_component_roots(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (n, int(edges.sum()), roots[n], roots[n] == n)
        for n, edges in zip(ids.tolist(), adjacency, strict=True)
    ]


def rotate_vectors(rng, vectors, cosines):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def run_embedding_dedup(spark, rows, **options):
    return collect_rows(
        near_duplicate_vectors(
            create_df(spark, EMBEDDINGS_SCHEMA, rows), group_column="label", **options
        )
    )


def test_sample_embeddings_match_brute_force(spark, large_sample):
    expected = brute_force_dedup(
        sample_rows(large_sample, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(collect_rows(embedding_components(spark, large_sample)), expected)


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng, num_pairs = np.random.default_rng(11), 3000
    originals = rng.normal(size=(num_pairs, 32)) + 0.7
    cosines = np.where(np.arange(num_pairs) % 3, 0.9801, 0.9799)[:, None]
    vectors = np.vstack([originals, rotate_vectors(rng, originals, cosines)])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    component_by_id = {
        row[0]: row[2]
        for row in run_embedding_dedup(spark, rows, forest=ForestConfig(leaf_rows=32))
    }
    matched = np.array([component_by_id[n + num_pairs] == n for n in range(num_pairs)])
    assert (
        matched[cosines[:, 0] > 0.98].mean() > 0.99
        and not matched[cosines[:, 0] < 0.98].any()
    )
    assert len(set(component_by_id.values())) == 2 * num_pairs - matched.sum()


def test_edges_are_counted_once_with_dense_cluster_duplicates_and_chain(
    spark, as_if_large
):
    rng = np.random.default_rng(12)
    cluster = rotate_vectors(
        rng, np.ones((250, 16)), rng.uniform(0.985, 0.999, (250, 1))
    )
    chain = np.zeros((8, 16))
    chain[:, 0], chain[:, 1] = np.cos(0.15 * np.arange(8)), np.sin(0.15 * np.arange(8))
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:9], [cluster[0]] * 60, chain, rng.normal(size=(400, 16))]
        )
    )
    rows = [
        (3 * n - 99, vector, int(n % 10 == 0))
        for n, vector in enumerate(vectors.tolist())
    ]
    assert_same_rows(
        run_embedding_dedup(
            spark, rows, forest=ForestConfig(leaf_rows=64, slice_rows=50)
        ),
        brute_force_dedup(rows),
    )


def test_invalid_or_incomparable_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (1, None, 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, [*rows, (None, [1.0, 1.0], 1)])
    )
    expected = [*singletons, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    result = near_duplicate_vectors(
        vectors, group_column="label", forest=ForestConfig(leaf_rows=2)
    )
    assert_same_rows(collect_rows(result), expected)


def test_empty_input_returns_empty_result(spark):
    result = near_duplicate_vectors(create_df(spark, EMBEDDINGS_SCHEMA, []))
    assert (
        result.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.isEmpty()
    )
