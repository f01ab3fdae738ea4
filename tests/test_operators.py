"""Tests for relational operators against brute-force results on small datasets with hot keys, ties and nulls."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import resampling
from riskframe.operators.imputation import impute
from riskframe.operators.joins import join_lookup, latest_as_of
from riskframe.operators.ordering import has_hot_key, with_previous, with_sequence_index
from riskframe.operators.profiling import correlations
from riskframe.operators.selection import (
    get_max_row_per_key,
    leaders,
    get_min_row_per_key,
)
from riskframe.operators.trailing import TrailingWindow, compute_trailing_rates
from tests.comparing import assert_same_rows, create_df, collect_rows

EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_sequence_index_is_gapless_across_partitions(spark, many_partitions):
    rows = [
        (random.Random(row_id).choice([0, 0, 0, 1, 2]), row_id)
        for row_id in range(3000)
    ]
    indexed_df, count = with_sequence_index(
        create_df(spark, "hour int, id int", rows), ["hour", "id"]
    )
    assert count == 3000
    assert_same_rows(
        collect_rows(indexed_df),
        [(*row, index) for index, row in enumerate(sorted(rows), 1)],
    )


@pytest.mark.parametrize("hot", [False, True, None])
def test_previous_row_is_found_across_block_and_partition_boundaries(
    spark, many_partitions, hot
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["", "", "", "a", "b", None]),
            rng.choice([None, 1, 1, 1, 2]),
            row_id,
        )
        for row_id in range(5000)
    ]
    expected, last_id_by_key = [], {}
    for key, _, row_id in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        expected.append((row_id, None if key is None else last_id_by_key.get(key)))
        last_id_by_key[key] = row_id

    lagged_df = with_previous(
        create_df(spark, "key string, time int, id int", rows),
        "key",
        ["time", "id"],
        ["id"],
        hot,
    )
    assert_same_rows(
        collect_rows(lagged_df.selectExpr("id", "previous.id AS previous_id")), expected
    )


def test_has_hot_key_detects_skew(spark):
    assert has_hot_key(
        spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS key"), "key"
    )
    assert not has_hot_key(spark.range(3000).selectExpr("id % 100 AS key"), "key")
    assert not has_hot_key(spark.range(0), "id")


@pytest.mark.parametrize("as_of", ["happened", "asked"])
def test_trailing_rates_use_inclusive_window_bounds(spark, as_of):
    rng = random.Random(2)

    def random_timestamp():
        return (
            None
            if rng.random() < 0.05
            else EPOCH + timedelta(seconds=rng.randrange(-400, 400))
        )

    rows = [
        (rng.choice("aaab"), random_timestamp(), random_timestamp(), rng.random() < 0.4)
        for _ in range(900)
    ]
    windows = {"near": TrailingWindow(5), "far": TrailingWindow(10, 4)}
    expected = []
    for key, as_of_ts in {
        (row[0], row[1 if as_of == "happened" else 2]) for row in rows
    } - {("a", None), ("b", None)}:
        ages = [
            ((as_of_ts - ts).total_seconds(), hit)
            for event_key, ts, _, hit in rows
            if event_key == key and ts
        ]
        window_hits = [
            [hit for age, hit in ages if w.nearest <= age <= w.farthest]
            for w in windows.values()
        ]
        expected.append(
            (
                key,
                as_of_ts,
                *map(len, window_hits),
                *(sum(hits) / len(hits) if hits else None for hits in window_hits),
            )
        )

    events_df = create_df(
        spark, "key string, happened timestamp, asked timestamp, hit boolean", rows
    )
    assert_same_rows(
        collect_rows(
            compute_trailing_rates(
                events_df, ["key"], "happened", as_of, F.col("hit"), windows
            )
        ),
        expected,
    )


def test_as_of_includes_exact_matches_excludes_future_rows_and_preserves_nulls(spark):
    history_df = create_df(
        spark,
        "key string, time int, value string",
        [("a", 2, "old"), ("a", 5, None), ("b", 1, "b")],
    )
    queries_df = create_df(
        spark,
        "key string, time int",
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 99), ("c", 9)],
    )
    latest_df = latest_as_of(history_df, queries_df, "key", "time").selectExpr(
        "key", "time", "latest.time AS at", "latest.value"
    )
    expected = [
        ("a", 1, None, None),
        ("a", 2, 2, "old"),
        ("a", 4, 2, "old"),
        ("a", 99, 5, None),
        ("c", 9, None, None),
    ]
    assert_same_rows(collect_rows(latest_df), expected)


def test_as_of_looks_back_across_empty_blocks(spark):
    rng = random.Random(5)
    history = [(key, time) for key in "ab" for time in rng.sample(range(-300, 300), 25)]
    queries = [(rng.choice("aaabc"), rng.randrange(-350, 350)) for _ in range(900)]
    expected = {
        (
            key,
            as_of,
            max((t for k, t in history if k == key and t <= as_of), default=None),
        )
        for key, as_of in queries
    }
    dfs = (
        create_df(spark, "key string, time int", rows) for rows in (history, queries)
    )
    latest_df = latest_as_of(*dfs, "key", "time", block=10).selectExpr(
        "key", "time", "latest.time AS at"
    )
    assert_same_rows(collect_rows(latest_df), expected)


def test_null_join_keys_are_salted_and_never_match(spark, configure, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    lookup_df = create_df(
        spark, "code long, value string", [(1, "one"), (None, "none")]
    )
    joined_pdf = (
        join_lookup(df, lookup_df, {"key": "code"}, "id")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf) == 8000
        and joined_pdf.dropna().id.tolist() == [1]
        and joined_pdf.value.count() == 1
    )
    assert joined_pdf.task.value_counts().max() < 1500


def test_min_and_max_select_one_whole_row_per_key(spark):
    df = create_df(
        spark,
        "key int, a string, b int",
        [(1, None, 9), (1, "é", None), (1, "é", 0), (1, "z", 5)] * 2,
    )
    assert collect_rows(get_max_row_per_key(df, ["key"], ["a", "b"])) == [(1, "é", 0)]
    assert collect_rows(get_min_row_per_key(df, ["key"], ["a", "b"])) == [(1, None, 9)]


def test_top_n_breaks_ties_at_the_limit(spark):
    df = create_df(
        spark, "name string, score int", [("c", 1), ("b", 1), ("a", 0), ("d", 2)]
    )
    assert collect_rows(leaders(df, [F.desc("score"), F.col("name")], 2)) == [
        ("d", 2, 1),
        ("b", 1, 2),
    ]


def test_imputation_is_fitted_on_training_rows_only(spark):
    rows = [
        (True, -3, 1.0, None),
        (True, -4, math.nan, None),
        (True, -4, 2.0, None),
        (False, None, None, 50.0),
    ]
    df = create_df(
        spark, "train boolean, whole int, decimal double, unseen double", rows
    )
    imputed_df = impute(df, df.where("train"), ["whole", "decimal", "unseen"], {})
    assert collect_rows(imputed_df) == [
        (True, -3, 1, 0),
        (True, -4, 1.5, 0),
        (True, -4, 2, 0),
        (False, -3, 1.5, 50),
    ]


def test_correlations_skip_incomplete_rows_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    correlated = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + [0, 2020, 1e6]
    values = np.column_stack([correlated, np.full(200, 0.1)])
    rows = [*values.tolist(), (None, 1.0, 1.0, 7.0), (1.0, math.nan, 1.0, 7.0)]
    matrix = np.corrcoef(values[:, :3].T)
    expected = [
        ("abcd"[a], "abcd"[b], 200, None if b == 3 else float(matrix[a, b]))
        for a, b in itertools.combinations(range(4), 2)
    ]
    df = create_df(spark, "a double, b double, c double, d double", rows)
    assert_same_rows(collect_rows(correlations(df)), expected)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)]])
def test_correlations_are_null_with_fewer_than_two_rows(spark, rows):
    assert collect_rows(correlations(create_df(spark, "b double, a double", rows))) == [
        ("a", "b", len(rows), None)
    ]


@pytest.mark.parametrize(
    "how",
    [
        resampling.UNDERSAMPLE,
        resampling.UNDERSAMPLE_WITH_REPLACEMENT,
        resampling.OVERSAMPLE,
    ],
    ids=str,
)
def test_resampling_balances_classes_regardless_of_partitioning(spark, how):
    df = spark.range(20_000).selectExpr("id", "double(id % 5 = 0) AS label")
    counts_before = resampling.class_counts(df, "label")
    resampled_df, rerun_df = (
        resampling.balance_classes(input_df, "id", "label", counts_before, how)
        for input_df in (df, df.repartition(3))
    )

    counts_after = resampling.class_counts(resampled_df, "label")
    target_count = counts_before[1 - how.drawn_label]
    assert counts_after[1 - how.drawn_label] == target_count
    assert counts_after[how.drawn_label] == pytest.approx(
        target_count, abs=4 * math.sqrt(target_count)
    )
    assert_same_rows(collect_rows(rerun_df), collect_rows(resampled_df))
    copies = resampled_df.toPandas().groupby("id").copy_no
    assert (copies.max() == copies.nunique()).all() and (
        copies.max().max() > 1
    ) == how.with_replacement


def test_undersampling_keeps_a_class_that_is_already_smaller(spark):
    df = spark.range(100).selectExpr("id", "double(id >= 10) AS label")
    counts = resampling.class_counts(df, "label")
    assert (
        resampling.balance_classes(
            df, "id", "label", counts, resampling.UNDERSAMPLE
        ).count()
        == 100
    )
