"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from riskframe.llm import line_dedup, set_join
from riskframe.llm.line_dedup import deduplicate_document_lines, remove_duplicate_lines
from riskframe.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    WORDS,
    generate_edge_case_documents,
    create_documents_df,
    prose,
    sample_rows,
    with_changed_words,
)


def brute_force_dedup(rows, threshold):
    min_jaccard = Fraction(str(threshold))
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        kept_lines, num_removed = [], 0
        for line in text.split("\n"):
            words = frozenset(line.encode().lower().split())
            overlaps = ((len(words & other), len(other)) for other in seen)
            if words and any(
                n * min_jaccard.denominator
                >= (len(words) + size - n) * min_jaccard.numerator
                for n, size in overlaps
            ):
                num_removed += 1
            else:
                kept_lines.append(line)
            seen.add(words)
        result.append(
            (
                doc_id,
                "\n".join(kept_lines),
                sum(bool(line.encode().split()) for line in kept_lines),
                num_removed,
            )
        )
    return result


def run_line_dedup(spark, rows, **options):
    result = remove_duplicate_lines(create_documents_df(spark, rows), **options)
    return collect_rows(result.select("row.*", "lines_kept", "lines_removed"))


def test_sample_documents_match_brute_force(spark, small_sample):
    expected = brute_force_dedup(
        sample_rows(small_sample, "documents", "doc_id", "text"), 0.8
    )
    assert_same_rows(collect_rows(deduplicated_lines(spark, small_sample)), expected)
    assert any(num_removed for *_, num_removed in expected)


@pytest.mark.parametrize(("threshold", "slice_rows"), [(0.8, 4), (0.55, 1000)])
def test_lines_near_threshold_match_brute_force(
    spark, as_if_large, threshold, slice_rows
):
    rng = random.Random(3)
    lines = [
        " ".join(rng.sample(WORDS[: 4 * size], size))
        for size in (1, 2, 4, 5, 9, 20, 60, 66, 125, 135, 300) * 2
    ]
    for _ in range(500):
        words = rng.choice(lines[:60]).split(" ")
        truncated = " ".join(words[: len(words) - rng.randrange(1 + len(words) // 4)])
        lines.append(
            with_changed_words(rng, truncated, rng.randrange(2 + len(words) // 5))
        )
    rng.shuffle(lines)
    rows = [(i - 50, "\n".join(lines[i::100])) for i in range(100)]
    assert_same_rows(
        run_line_dedup(spark, rows, threshold=threshold, slice_rows=slice_rows),
        brute_force_dedup(rows, threshold),
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d\n\nD  c b\tA a"),
        (2, "a b c d e\n \nx y z"),
        (3, "a b c d e f\n"),
        (4, "a b c"),
    ]
    expected = [
        (1, "a b c d\n", 1, 1),
        (2, " \nx y z", 1, 1),
        (3, "", 0, 1),
        (4, "a b c", 1, 0),
    ]
    assert_same_rows(run_line_dedup(spark, rows), expected)


def test_large_near_duplicate_group_needs_few_comparisons(spark):
    rng, pair_counts = random.Random(4), []
    original = " ".join(rng.sample(WORDS, 40))
    rows = [
        (doc_id, f"{with_changed_words(rng, original, 1)}\n{prose(rng, 30)}")
        for doc_id in range(1500)
    ]

    def count_and_verify(pairs, verify=line_dedup._verified, **options):
        pair_counts.append(pairs.count())
        return verify(pairs, **options)

    with mock.patch.object(line_dedup, "_verified", count_and_verify):
        result = run_line_dedup(spark, rows, slice_rows=200)
    assert [doc_id for doc_id, _, _, num_removed in result if not num_removed] == [0]
    assert sum(pair_counts) < 2 * len(rows)


def test_no_matches_are_lost_when_rare_tokens_collide_with_hot_tokens(spark):
    rng = random.Random(5)
    common_lines = [" ".join(rng.sample(WORDS[:9], 5)) for _ in range(150)]
    rare_lines = [" ".join(rng.sample(WORDS, 12)) for _ in range(40)]
    rows = list(
        enumerate(
            common_lines
            + rare_lines
            + [with_changed_words(rng, line, 1) for line in rare_lines]
        )
    )

    def run_with_all_slots_hot(
        sets, hot_tokens, threshold, first_pass=set_join._first_pass
    ):
        return first_pass(
            sets,
            spark.range(set_join._SLOTS).selectExpr("int(id) AS token", "50 AS slices"),
            threshold,
        )

    with mock.patch.object(set_join, "_first_pass", run_with_all_slots_hot):
        assert_same_rows(
            run_line_dedup(spark, rows, slice_rows=16), brute_force_dedup(rows, 0.8)
        )


def test_edge_case_rows_keep_columns_and_only_later_duplicate_is_dropped(spark):
    rows = generate_edge_case_documents()
    deduped_df = deduplicate_document_lines(
        create_documents_df(spark, rows, clashing=True)
    )
    assert_same_rows(
        collect_rows(deduped_df),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows if row[0] != 7],
    )


def test_long_lines_are_compared_in_full_and_length_column_is_updated(spark):
    words = [f"w{i}" for i in range(250_000)]
    long_line = " ".join(words)
    at_threshold = " ".join(words[50_000:])
    below_threshold = " ".join([*words[:200_000], "more"])
    rows = [
        (1, long_line, None),
        (2, f"{at_threshold}\né", -1),
        (3, below_threshold, -1),
    ]
    deduped_df = deduplicate_document_lines(
        create_df(spark, "doc_id int, text string, n_chars long", rows),
        length_column="n_chars",
    )
    assert_same_rows(collect_rows(deduped_df), [rows[0], (2, "é", 1), rows[2]])


def test_shuffle_bytes_grow_at_most_linearly_with_line_length():
    def estimate_shuffle_bytes(num_words):
        tokens = np.arange(num_words, dtype=np.uint64)
        is_rare = np.ones(num_words, bool)
        _, _, prefixes, _, bitmaps = set_join.compute_set_signatures(
            tokens, is_rare, np.array([num_words]), Fraction(4, 5)
        )
        return len(prefixes[0]) * len(bitmaps[0].as_py())

    assert estimate_shuffle_bytes(1_000_000) <= 100 * estimate_shuffle_bytes(10_000)


def test_handles_invalid_utf8(spark):
    # The first line of both texts is deliberately invalid UTF-8.
    documents = spark.sql(
        "VALUES (1, string(x'61FF')), (2, string(x'61FF0A62')) AS documents(doc_id, text)"
    )
    deduped_df = deduplicate_document_lines(documents).selectExpr("doc_id", "hex(text)")
    assert_same_rows(collect_rows(deduped_df), [(1, "61FF"), (2, "62")])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "\n")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert_same_rows(run_line_dedup(spark, rows), [(*row, 0, 0) for row in rows])
