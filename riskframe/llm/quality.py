"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the document level. Passages are encoded and pooled with gated
attention, and a logistic output layer scores the weighted mean. The encoder, attention and output layer are trained
jointly, so a few low-quality passages can determine the score of a long document.
"""

from __future__ import annotations

import dataclasses
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskframe.llm.batches import (
    CHUNK_BYTES,
    map_texts,
    run_offsets,
    run_ids,
    slices_by_weight,
    concat_ranges,
    run_lengths,
)
from riskframe.llm.text import Words, hash_words, split_words, valid_utf8_text
from riskframe.llm.training import Examples, Parameters, minimize, sigmoid

# Byte histogram classes: one per lowercase letter and punctuation mark, then uppercase letters, digits, UTF-8 lead
# bytes and UTF-8 continuation bytes. All other bytes map to class 0.
_BYTE_CLASSES = (
    *(letter.encode() for letter in string.ascii_lowercase + string.punctuation),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(0xC0, 0x100),
    range(0x80, 0xC0),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 20
_WORD_BUCKETS = 64
_MIN_STDDEV = 0.1


class Bags(NamedTuple):
    """Features for a batch of texts (one row per passage) and the passage count of each text."""

    features: np.ndarray
    counts: np.ndarray


def _is_repeated_bigram(words: Words) -> np.ndarray:
    """Return a mask of the words that end a bigram seen earlier in the same text."""
    text_ids = run_ids(words.counts)
    codes = words.codes.astype(np.int64)
    previous_codes = np.where(concat_ranges(0, words.counts) > 0, np.roll(codes, 1), -1)
    bigrams = previous_codes * len(words.distinct) + codes
    order = np.argsort(bigrams, kind="stable")
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[1:]] = (np.diff(bigrams[order]) == 0) & (
        np.diff(text_ids[order]) == 0
    )
    return is_repeated


def passage_features(texts: pa.Array, passage_words: int) -> Bags:
    """Split each text evenly into passages of at most ``passage_words`` words and extract surface features.

    The features are normalized histograms of byte classes, word lengths and hashed words, three repetition ratios,
    and the passage length. A text with no words produces one passage with all-zero features.
    """
    words = split_words(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    text_ids = run_ids(words.counts)
    num_passages = passage_counts.sum()
    passage_ids = (
        run_offsets(passage_counts)[text_ids]
        + concat_ranges(0, words.counts)
        * passage_counts[text_ids]
        // words.counts[text_ids]
    )
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)

    def compute_histograms(
        rows: np.ndarray, bins: np.ndarray, width: int
    ) -> np.ndarray:
        bin_counts = np.bincount(
            rows * width + bins, minlength=num_passages * width
        ).reshape(num_passages, width)
        return bin_counts / np.maximum(1, bin_counts.sum(axis=1, keepdims=True))

    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    word_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist()).translate(
        None, string.whitespace.encode()
    )
    buckets = (hash_words(words.distinct)[0] % _WORD_BUCKETS).astype(np.int64)
    # Sorting keeps each word within its passage, so `passage_ids` also applies to the sorted words.
    term_counts = run_lengths(np.sort(passage_ids * len(words.distinct) + words.codes))
    is_consecutive_repeat = (words.codes == np.roll(words.codes, 1)) & (
        concat_ranges(0, passage_sizes) > 0
    )
    repetition_masks = (
        np.repeat(term_counts > 1, term_counts),
        is_consecutive_repeat,
        _is_repeated_bigram(words),
    )
    features = np.column_stack(
        [
            compute_histograms(
                np.repeat(passage_ids, word_lengths),
                _BYTE_CLASS_LOOKUP[np.frombuffer(word_bytes, np.uint8)],
                len(_BYTE_CLASSES) + 1,
            ),
            compute_histograms(
                passage_ids, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            compute_histograms(passage_ids, buckets[words.codes], _WORD_BUCKETS),
            *(
                np.bincount(passage_ids[mask], minlength=num_passages)
                / np.maximum(1, passage_sizes)
                for mask in repetition_masks
            ),
            passage_sizes / passage_words,
        ]
    )
    return Bags(np.sqrt(features).astype(np.float32), passage_counts)


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _forward(weights: Parameters, bags: Bags) -> _Activations:
    bag_offsets = run_offsets(bags.counts)[:-1]
    bag_ids = run_ids(bags.counts)
    encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_offsets)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(encoded, content, gate, attention, pooled, scores)


def loss_gradients(
    weights: Parameters, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
) -> Parameters:
    """Compute the gradients of the cross-entropy loss, weighting each bag by ``sample_weights``."""
    encoded, content, gate, attention, pooled, scores = _forward(weights, bags)
    bag_ids = run_ids(bags.counts)
    errors = sample_weights * (scores - labels)
    grad_pooled = np.outer(errors, weights["output"])[bag_ids]
    grad_attention_logits = attention * ((encoded - pooled[bag_ids]) * grad_pooled).sum(
        axis=1
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        attention[:, None] * grad_pooled
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": bags.features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }


def bag_scores(weights: Parameters, bags: Bags) -> np.ndarray:
    """Return the probability of label 1 for each bag."""
    return _forward(weights, bags).scores


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. It has only a few thousand parameters, which are serialized with each task."""

    passage_words: int
    weights: Parameters

    def score(self, text: str | Column) -> Column:
        """Return the probability of label 1 for each text, using all its passages and independent of other rows.

        A null or empty text is scored as one empty passage. Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            # Round off floating-point noise, which depends on the other rows in the matrix multiplication.
            return bag_scores(
                self.weights, passage_features(texts, self.passage_words)
            ).round(9)

        return map_texts(valid_utf8_text(text), score_batch, "double")

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in a text, to help explain its score. The weights sum to 1."""
        return _forward(
            self.weights, passage_features(pa.array([text]), self.passage_words)
        ).attention


def fit_quality_model(
    examples: Examples,
    passage_words: int = 64,
    width: int = 32,
    steps: int = 600,
    batch_texts: int = 64,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Train the encoder, attention and output layer on labelled documents, with L2 regularization strength ``penalty``.

    If either class is missing, the model always predicts the smoothed positive rate, or 0.5 if there are no examples.
    """
    rng = np.random.default_rng(seed)
    num_features = passage_features(pa.array([""]), passage_words).features.shape[1]
    shapes = {
        "encoder": (num_features, width),
        "content": (width, width),
        "gate": (width, width),
        "attention": (width,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    weights |= {"encoder_bias": np.zeros(width), "output": np.zeros(width)}
    weights |= {"output_bias": np.array([examples.prior_log_odds])}
    if not examples.has_both_labels:
        return QualityModel(passage_words, weights)

    chunks = slices_by_weight(pc.binary_length(examples.texts).to_numpy(), CHUNK_BYTES)
    chunk_bags = [
        passage_features(examples.texts[rows], passage_words) for rows in chunks
    ]
    features, passage_counts = map(np.concatenate, zip(*chunk_bags, strict=True))
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + _MIN_STDDEV
    bag_offsets = run_offsets(passage_counts)

    def compute_batch_gradients() -> Parameters:
        batch = rng.integers(len(passage_counts), size=batch_texts)
        bags = Bags(
            (features[concat_ranges(bag_offsets[batch], passage_counts[batch])] - mean)
            / scale,
            passage_counts[batch],
        )
        gradients = loss_gradients(
            weights, bags, examples.labels[batch], examples.weights[batch] / batch_texts
        )
        return gradients | {
            name: gradients[name] + penalty * weights[name]
            for name in ("encoder", "output")
        }

    minimize(weights, compute_batch_gradients, steps, rate=0.01)
    # Fold the standardization into the encoder weights so that inference can use unscaled features.
    weights["encoder"] /= scale[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return QualityModel(passage_words, weights)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``.

    Rows are unchanged, and duplicates and null ids are retained. Empty input returns an empty DataFrame.
    """
    return documents.filter(model.score(text_column) >= threshold)
