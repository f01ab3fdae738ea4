"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.quality import (
    Bags,
    bag_scores,
    drop_low_quality,
    fit_quality_model,
    loss_gradients,
)
from riskframe.llm.queries import document_quality, document_toxicity
from riskframe.llm.toxicity import fit_toxicity_model
from riskframe.llm.training import Examples, sample_examples
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_edge_case_documents,
    create_documents_df,
    prose,
    sample_rows,
)

INSULTS = ("blockheaded", "nincompoop", "dunderwhelp")


def junk(draw, words):
    return prose(draw, words).upper().replace(" ", "!!! ")


def make_examples(texts, labels):
    return Examples(
        pa.array(texts, pa.string()), np.array(labels, int), np.ones(len(labels))
    )


@pytest.fixture(scope="module")
def quality_model():
    """Quality model trained on a corpus where each low-quality document has a single junk passage."""
    rng = random.Random(15)
    passages = [(prose if i % 2 else junk)(rng, 70) for i in range(200)]
    texts = [
        f"{prose(rng, rng.randrange(300))} {passage} {prose(rng, rng.randrange(300))}"
        for passage in passages
    ]
    return fit_quality_model(make_examples(texts, [0, 1] * 100), steps=300)


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(16)
    texts = [
        f"{prose(rng, 25)} {rng.choice(INSULTS) * (i % 4 == 0)} {prose(rng, 25)}"
        for i in range(400)
    ]
    return fit_toxicity_model(make_examples(texts, [1, 0, 0, 0] * 100))


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "rare_label"),
    [(document_quality, "quality", 5, 0, 0), (document_toxicity, "toxic", 4, 2, 1)],
)
def test_held_out_precision_and_recall_are_high(
    spark, large_sample, query, column, folds, fold, rare_label
):
    result = query(spark, large_sample).toPandas().set_index("doc_id")
    assert sorted(result.index) == sorted(
        doc_id for (doc_id,) in sample_rows(large_sample, "documents", "doc_id")
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in result.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    result["label"] = result.index.map(
        dict(sample_rows(large_sample, "labels", "doc_id", column))
    )
    held_out = result[result.held_out].dropna()
    actual = held_out.label == rare_label
    predicted = held_out.predicted == rare_label
    assert predicted[actual].mean() > 0.9 and actual[predicted].mean() > 0.9


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(document_quality, 5, 0), (document_toxicity, 4, 2)]
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_sample, tmp_path, query, folds, fold
):
    flip_expr = f"int(crc32(binary(string(doc_id))) % {folds} = {fold})"
    labels, documents = (
        spark.read.parquet(f"{small_sample}/{name}.parquet")
        for name in ("labels", "documents")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"quality ^ {flip_expr} AS quality", f"toxic ^ {flip_expr} AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))),
        collect_rows(query(spark, small_sample)),
    )


def test_quality_gradients_match_finite_differences(quality_model):
    rng = np.random.default_rng(17)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality_model.weights.items()
    }
    bags = Bags(rng.normal(0, 0.3, (9, len(weights["encoder"]))), np.array([1, 3, 5]))
    labels = np.array([1, 0, 1])
    sample_weights = np.array([1.0, 2.0, 0.5])

    def loss(overrides):
        return -sample_weights @ np.log(
            np.abs(1 - labels - bag_scores(weights | overrides, bags))
        )

    for name, gradient in loss_gradients(weights, bags, labels, sample_weights).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        finite_difference = (
            loss({name: weights[name] + step}) - loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(finite_difference, rel=1e-4)


def test_attention_detects_trailing_low_quality_passage(spark, quality_model):
    rng = random.Random(18)
    clean_text = prose(rng, 7 * 64)
    corrupted_text = f"{clean_text} {junk(rng, 64)}"
    attention = quality_model.attention(corrupted_text)
    assert (
        len(attention) == 8
        and attention.sum() == pytest.approx(1)
        and attention[-1] > 0.5
    )
    filtered_df = drop_low_quality(
        create_documents_df(
            spark, [(1, corrupted_text), *[(None, clean_text)] * 2], clashing=True
        ),
        quality_model,
        0.3,
    )
    assert (
        collect_rows(filtered_df) == [(None, clean_text, *CONFLICTING_COLUMN_NAMES)] * 2
    )


def test_toxicity_model_detects_unseen_misspellings(toxicity_model):
    clean_text = prose(random.Random(19), 20)
    words = ["", "bloockheaded", "NINCOMPOOOP!", "dundrwhelps"]
    clean_score, *misspelled_scores = toxicity_model.score_texts(
        pa.array([f"{clean_text} {word}" for word in words])
    )
    assert clean_score < 0.1 and min(misspelled_scores) > 0.7


@pytest.mark.parametrize("fitted", ["quality_model", "toxicity_model"])
def test_edge_case_scores_depend_only_on_full_text(spark, request, fitted):
    model = request.getfixturevalue(fitted)
    rows = generate_edge_case_documents()
    long_text = rows[-1][1]
    corrupted_text = (
        f"{long_text} {junk(random.Random(20), 500)} {' '.join(INSULTS * 50)}"
    )
    scored = collect_rows(
        create_documents_df(spark, [*rows, (0, corrupted_text)], clashing=True).select(
            "text", model.score("text")
        )
    )
    scores = dict(scored)
    assert len(scored) == len(rows) + 1 and all(
        0 <= score == scores[text] <= 1 for text, score in scored
    )
    assert scores[None] == scores[""] and scores[corrupted_text] != pytest.approx(
        scores[long_text]
    )
    assert create_documents_df(spark, []).select(model.score("text")).isEmpty()


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 0], 0.25), ([0, 1], 0.5)]
)
def test_uninformative_training_data_yields_smoothed_prior(spark, fit, labels, score):
    model = fit(make_examples([""] * len(labels), labels))
    assert create_documents_df(spark, [(1, None)]).select(model.score("text")).first()[
        0
    ] == pytest.approx(score, abs=0.03)


def test_training_sample_is_bounded_untruncated_and_reweighted(spark):
    rows = [(doc_id, f"text {doc_id:03}") for doc_id in range(100)]
    rows += [(100, "too long " * 20), (101, None), (None, "x")]
    label_rows = [
        *((doc_id, int(doc_id < 4)) for doc_id in range(102)),
        (0, 1),
        (None, 1),
        (7, None),
        (8, 2),
    ]
    documents = create_documents_df(spark, rows * 2, clashing=True)
    labels = create_df(spark, "doc_id long, good int", label_rows)
    examples = sample_examples(
        documents, labels, "good", max_texts_per_label=20, max_bytes_per_label=100
    )
    texts = np.array(examples.texts.to_pylist())
    assert sorted(texts[examples.labels == 1]) == [
        f"text {doc_id:03}" for doc_id in range(4)
    ]
    assert sum(map(len, texts[examples.labels == 0])) == 96
    assert np.average(examples.labels, weights=examples.weights) == pytest.approx(
        4 / 102
    )
    assert not len(sample_examples(documents, labels.limit(0), "good").labels)
