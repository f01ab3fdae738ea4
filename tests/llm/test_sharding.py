"""Tests for rendezvous sharding: weighted distribution, stability and slot assignment."""

import zlib

import pytest
from pyspark.errors import AnalysisException

from riskframe.llm.queries import document_shards
from riskframe.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_edge_case_documents,
    create_documents_df,
    sample_rows,
)


def assert_contiguous_slots(assigned_df):
    for _, slots in (
        assigned_df.select("shard", "slot").toPandas().groupby("shard").slot
    ):
        assert sorted(slots) == list(range(len(slots)))


def test_distribution_follows_weights_and_rebalancing_only_involves_changed_shard(
    spark,
):
    weights = {0: 1, 1: 2, 7: 5}
    layouts = {
        "before": weights,
        "added": {**weights, 3: 2},
        "removed": {0: 1, 7: 5},
        "heavier": {**weights, 0: 3},
    }
    shard_columns = {
        name: shard_for_key("id", layout) for name, layout in layouts.items()
    }
    shards_pdf = spark.range(40_000).withColumns(shard_columns).toPandas()
    for name, layout in layouts.items():
        expected = {
            shard: weight / sum(layout.values()) for shard, weight in layout.items()
        }
        assert shards_pdf[name].value_counts(normalize=True).to_dict() == pytest.approx(
            expected, abs=0.01
        )
    assert set(shards_pdf.query("added != before").added) == {3}
    assert set(shards_pdf.query("removed != before").before) == {1}
    assert set(shards_pdf.query("heavier != before").heavier) == {0}


def test_shard_assignment_is_independent_of_id_type(spark):
    ids_df = spark.range(200).selectExpr("id", "int(id) AS narrow")
    assert ids_df.where(
        shard_for_key("id", equal_shard_weights(5))
        != shard_for_key("narrow", equal_shard_weights(5))
    ).isEmpty()


def test_sample_documents_cover_all_shards_and_adding_a_shard_moves_few(spark, sample):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows(sample, "documents", "doc_id", "text")
    }
    shards_df = document_shards(spark, sample)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(shards_df.select("doc_id", "size", "text_crc32", "law")), expected
    )
    assert_contiguous_slots(shards_df)
    target_shards = [
        row.grown_shard for row in shards_df.where("grown_shard != shard").collect()
    ]
    assert {row.shard for row in shards_df.collect()} == set(range(16))
    assert set(target_shards) == {16} and len(target_shards) == pytest.approx(
        len(texts) / 17, rel=0.4
    )


def test_slots_for_edge_case_rows_and_hot_key_are_independent_of_partitioning(
    spark, as_if_large, tmp_path
):
    rows = [
        *generate_edge_case_documents(),
        *[(None, "hot")] * 300,
        *((doc_id, "cold") for doc_id in range(100, 400)),
    ]
    documents_df = create_documents_df(spark, rows, clashing=True)
    assigned_df = assign_shards(
        documents_df, "doc_id", equal_shard_weights(3), ties=["text"]
    )
    assert_contiguous_slots(assigned_df)
    assert_same_rows(
        collect_rows(assigned_df.select("record.*")),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    )
    assert assigned_df.select("record.doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )

    output_dir = str(tmp_path / "shards")
    write_shards(
        assign_shards(
            documents_df.repartition(5), "doc_id", equal_shard_weights(3), ties=["text"]
        ),
        output_dir,
        150,
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(output_dir).select(*assigned_df.columns)),
        collect_rows(assigned_df),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(assigned_df, output_dir)


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert assign_shards(
        create_documents_df(spark, []), "doc_id", equal_shard_weights(1)
    ).isEmpty()
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="weight"):
            shard_for_key("doc_id", weights)
