"""Tests for connected components and tile assignment against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.components import connected_components, union_sets
from riskframe.llm.tiles import assign_tiles
from tests.comparing import create_df
from tests.llm.corpus import find_component_roots


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_sets_finds_smallest_reachable_node(edges):
    roots = np.arange(30)
    union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_component_roots(range(30), edges)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_edges = list(itertools.pairwise(rng.sample(range(-40, 40), 80)))
    star_edges = [(999, leaf) for leaf in range(100, 300)]
    random_edges = [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (700, 700)]
    actual = connected_components(
        create_df(spark, "a long, b long", [*edges, (None, 5)]), "a", "b"
    ).collect()
    expected = find_component_roots(itertools.chain(*edges), edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_are_bounded_and_cover_each_pair_in_a_bucket_once(spark):
    rows = [(i, 0 if i < 120 else i // 4) for i in range(160)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        create_df(spark, "id long, bucket long", rows), "bucket", "id", 10
    ).collect():
        tiles[row.tile].append(row)
    pairs = (
        pair
        for members in tiles.values()
        for pair in itertools.combinations(sorted(members), 2)
    )
    pair_counts = Counter(
        (left.id, right.id) for left, right in pairs if left.side == -right.side
    )
    assert pair_counts == {
        (left[0], right[0]): 1
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1]
    }
    assert max(map(len, tiles.values())) <= 40
