"""End-to-end tests that each corpus pipeline stage is applied, using injected bad documents and edge-case rows."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from riskframe.sources import files
from tests.comparing import create_df, collect_rows
from tests.llm.corpus import (
    WORDS,
    generate_edge_case_documents,
    create_documents_df,
    prose,
)


def write_corpus(spark, corpus_dir, documents, labels=(), benchmark_items=()):
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # All texts are synthetic, including the junk documents and the benchmark item.
    rng = random.Random(21)
    texts = {
        doc_id: f"{prose(rng, 60)}\n{prose(rng, 60)}" for doc_id in range(100, 160)
    }
    junk_texts = {
        doc_id: prose(rng, 90).upper().replace(" ", "$$$ ")
        for doc_id in range(200, 230)
    }
    benchmark_text = prose(rng, 30)
    repeated_phrase = " ".join(rng.sample(WORDS, 15))
    unique_line = prose(rng, 50)
    injected_texts = {
        300: f"{texts[100].splitlines()[0]} extra\n{unique_line}",
        301: texts[101],
        302: " ".join([repeated_phrase] * 200),
        303: " ".join([repeated_phrase] * 200 + rng.sample(WORDS, 9)),
        304: f"{prose(rng, 60)} {benchmark_text}",
    }
    rows = [
        *texts.items(),
        *junk_texts.items(),
        *injected_texts.items(),
        *generate_edge_case_documents(),
    ]
    labels = [
        (doc_id, int(doc_id not in junk_texts))
        for doc_id, _ in rows
        if doc_id not in (159, 229)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        create_documents_df(spark, rows, clashing=True),
        labels,
        [(1, benchmark_text), (None, None)],
    )

    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in collect_rows(
                input_docs.select("doc_id").subtract(docs.select("doc_id"))
            )
        }
    edge_case_ids = {doc_id for doc_id, _ in generate_edge_case_documents()}
    assert [ids - edge_case_ids for ids in removed_ids.values()] == [
        set(junk_texts),
        {301},
        {303},
        {304},
    ]
    assert docs.where("doc_id = 300").first().text == unique_line

    first_chunks = pack(spark, docs, corpus_dir).where("start = 0")
    assert first_chunks.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert first_chunks.count() == docs.count() == docs.distinct().count()


def test_pipeline_keeps_high_quality_documents_and_cleans_up_intermediate_output(
    spark, small_sample
):
    scratch_dir = Path(files.get_shared_dir(spark).removeprefix("file:"), "riskframe")
    existing_paths = set(scratch_dir.glob("*"))
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, small_sample).select("doc_id").collect()
    }
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["packing"]
    labels = spark.read.parquet(f"{small_sample}/labels.parquet").toPandas()
    retention_rate = labels.doc_id.isin(packed_ids).groupby(labels.quality).mean()
    assert retention_rate[0] == 0 and retention_rate[1] > 0.8


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], 0), ([(None, None), (None, None)], 1)]
)
def test_pipeline_succeeds_without_text_labels_or_benchmark(
    spark, tmp_path, rows, pieces
):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, create_documents_df(spark, rows))
        ).count()
        == pieces
    )
