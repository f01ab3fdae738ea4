"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import functools
import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from riskframe.llm.queries import simhash_components
from riskframe.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
    segment_counts,
    staggered_grids,
)
from tests.comparing import assert_same_rows, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_edge_case_documents,
    create_documents_df,
    prose,
    sample_rows,
    find_component_roots,
    with_changed_words,
)

UINT64_MASK = (1 << 64) - 1


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        )
        or "0",
        2,
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((fingerprints[left] ^ fingerprints[right]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def test_sample_document_components_match_brute_force(spark, sample):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in sample_rows(sample, "documents", "doc_id", "text")
    }
    component_ids = find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(map(tuple, simhash_components(spark, sample).collect()), expected)


def test_successive_small_edits_are_grouped_transitively(spark):
    rng = random.Random(22)
    texts = itertools.accumulate(
        [1] * 49, functools.partial(with_changed_words, rng), initial=prose(rng, 1500)
    )
    rows = list(zip(rng.sample(range(100), 50), texts, strict=True))
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    actual = dict(
        near_duplicate_groups(create_documents_df(spark, rows))
        .drop("fingerprint")
        .collect()
    )
    assert actual == find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    assert any(
        actual[left] == actual[right]
        for left, right in {*find_pairs_within_distance(fingerprints, 64)}
        - {*find_pairs_within_distance(fingerprints, 3)}
    )


@pytest.mark.parametrize(("segments", "distance"), [(32, 3), (8, 2)])
def test_grid_join_preserves_connectivity_in_skewed_cells(
    spark, as_if_large, segments, distance
):
    rng = random.Random(segments)
    values = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(300):
        base_value = values[2] if rng.random() < 0.4 else rng.choice(values[:80])
        values.append(
            base_value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = {signed(bits): bits for bits in values}
    components_df = fingerprint_components(
        create_df(spark, "fingerprint long", zip(fingerprints)),
        distance,
        segments,
        slice_rows=16,
    )
    assert dict(components_df.collect()) == find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_grid_points_encode_segment_bit_counts(spark):
    values = [
        0,
        UINT64_MASK,
        *(random.Random(seed).getrandbits(64) for seed in range(20)),
    ]
    fingerprints_df = create_df(spark, "bits long", zip(map(signed, values)))
    for bits, point in fingerprints_df.select(
        "bits", segment_counts(F.col("bits"), 8)
    ).collect():
        counts = [byte.bit_count() for byte in bits.to_bytes(8, signed=True)]
        assert list(point.to_bytes(8, signed=True)) == [
            (1 << count) - 1 for count in counts
        ]


@pytest.mark.parametrize(("points", "grids"), [(1_000, 4), (10**8, 16), (10**10, 64)])
def test_grids_scale_with_corpus_size_and_tolerate_any_three_bit_flips(points, grids):
    masks = staggered_grids(32, 3, points, cell_rows=1024)
    assert len(masks) == grids
    for flipped_bits in itertools.combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_returns_all_edge_case_rows_with_their_groups(spark):
    rows = generate_edge_case_documents()
    fingerprints = [signed(compute_reference_simhash(text)) for _, text in rows]
    doc_fingerprints = [
        (doc_id, bits) for (doc_id, _), bits in zip(rows, fingerprints, strict=True)
    ]
    min_doc_ids = {
        bits: doc_id
        for doc_id, bits in sorted(
            (row for row in doc_fingerprints if row[0] is not None), reverse=True
        )
    }
    actual = near_duplicate_groups(
        create_documents_df(spark, rows, clashing=True)
    ).collect()
    assert_same_rows(
        map(tuple, actual),
        [(doc_id, bits, min_doc_ids.get(bits)) for doc_id, bits in doc_fingerprints],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = generate_edge_case_documents()
    expected = {row for row in rows if row[0] not in (2, 3, 7) and row != (None, None)}
    deduplicated_rows = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=True)
    ).collect()
    assert_same_rows(
        map(tuple, deduplicated_rows),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_empty_input_returns_no_groups(spark):
    groups_df = near_duplicate_groups(create_documents_df(spark, []))
    assert (
        groups_df.columns == ["doc_id", "fingerprint", "component_id"]
        and groups_df.isEmpty()
    )
