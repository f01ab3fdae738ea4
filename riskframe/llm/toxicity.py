"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each character n-gram of each word is hashed to an embedding. A text is represented by its mean embedding, which a
linear softmax layer maps to two class probabilities. Embeddings and softmax are trained jointly. A misspelled word
shares most of its n-grams with the original, so it contributes to the score even if it is out of vocabulary.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from riskframe.llm.batches import map_texts, run_offsets, slices_by_weight, run_lengths
from riskframe.llm.text import (
    SPACE,
    extend_hashes,
    normalize_characters,
    valid_utf8_text,
)
from riskframe.llm.training import Examples, Parameters, minimize, sigmoid

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS

# Hashing is fastest when its arrays fit in the CPU cache.
_HASHING_BYTES = 1 << 17

# A subword is discriminative if it is this many times as frequent under one label, with occurrences capped per text.
_DISCRIMINATIVE_RATIO = 3
_OCCURRENCES_PER_TEXT = 12


class _Bags(NamedTuple):
    """Sparse n-gram counts: the count and within-text relative frequency of each observed (text, bucket) pair."""

    text: np.ndarray
    bucket: np.ndarray
    uses: np.ndarray
    share: np.ndarray


def _hash_subwords(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram bucket at every position and a mask of n-grams within one space-padded word."""
    padded = np.concatenate([codes, np.full(LONGEST_GRAM, SPACE, codes.dtype)])
    hashes = extend_hashes(padded, padded)
    is_letter = padded != SPACE
    in_word = np.ones(len(codes), bool)
    for length in range(3, LONGEST_GRAM + 1):
        hashes = extend_hashes(hashes, padded)
        in_word = in_word & is_letter[length - 2 :][: len(codes)]
        if length >= SHORTEST_GRAM:
            yield hashes[: len(codes)] >> (32 - BUCKET_BITS), in_word


def _iter_bags(texts: pa.Array, bucket_mask: np.ndarray) -> Iterator[_Bags]:
    """Yield subword counts for the buckets selected by ``bucket_mask``, one batch of texts at a time."""
    for batch in slices_by_weight(pc.binary_length(texts).to_numpy(), _HASHING_BYTES):
        codes, lengths = normalize_characters(texts[batch])
        starts = run_offsets(lengths)[:-1]
        totals = 0
        keys = []
        for buckets, in_word in _hash_subwords(codes):
            totals = totals + np.add.reduceat(in_word, starts, dtype=np.int32)
            positions = np.flatnonzero(in_word & bucket_mask.take(buckets))
            keys.append(
                (np.searchsorted(starts, positions, "right") - 1) * BUCKETS
                + buckets[positions]
            )
        keys = np.sort(np.concatenate(keys))
        counts = run_lengths(keys)
        text_ids, bucket_ids = np.divmod(keys[run_offsets(counts)[:-1]], BUCKETS)
        yield _Bags(
            batch.start + text_ids, bucket_ids, counts, counts / totals[text_ids]
        )


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: embedding ``vectors`` for the selected ``buckets`` (zero elsewhere) and a softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Mean pooling and the output layer are both linear, so average each embedding's log-odds contribution instead.
        contributions = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        has_vector = np.zeros(BUCKETS, bool)
        has_vector[self.buckets] = True
        log_odds = np.full(len(texts), self.bias[1] - self.bias[0])
        for text_ids, bucket_ids, _, freqs in _iter_bags(texts, has_vector):
            np.add.at(
                log_odds,
                text_ids,
                freqs * contributions[np.searchsorted(self.buckets, bucket_ids)],
            )
        return sigmoid(log_odds)

    def score(self, text: str | Column) -> Column:
        """Return a column with the probability of label 1, computed from all of the text's words and no other input.

        Case and punctuation are ignored. A null text, or one with no letters or digits, has a zero embedding and
        is scored by the bias alone. Identical texts get identical scores.
        """
        return map_texts(valid_utf8_text(text), self.score_texts, "double")


def _select_discriminative_buckets(
    examples: Examples, min_evidence: float, max_vectors: int
) -> np.ndarray:
    """Select the buckets most significantly associated with either label, using the likelihood-ratio G statistic."""
    observed = np.zeros((2, BUCKETS))
    for text_ids, bucket_ids, counts, _ in _iter_bags(
        examples.texts, np.ones(BUCKETS, bool)
    ):
        np.add.at(
            observed.reshape(-1),
            examples.labels[text_ids] * BUCKETS + bucket_ids,
            np.minimum(counts, float(_OCCURRENCES_PER_TEXT)),
        )
    candidates = np.flatnonzero(observed.any(axis=0))
    observed = observed[:, candidates]
    g_stats = np.zeros(len(candidates))
    for label, rates in enumerate(
        [(_DISCRIMINATIVE_RATIO, 1), (1, _DISCRIMINATIVE_RATIO)]
    ):
        exposure = (observed.sum(axis=1) + 1) * rates
        expected = np.outer(exposure / exposure.sum(), observed.sum(axis=0))
        g_stats += (
            (observed[label] > expected[label])
            * 2
            * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
        )
    top_indices = np.argsort(-g_stats, kind="stable")[:max_vectors]
    return np.sort(candidates[top_indices[g_stats[top_indices] >= min_evidence]])


def fit_toxicity_model(
    examples: Examples,
    dimension: int = 16,
    min_evidence: float = 10.0,
    max_vectors: int = 1 << 15,
    steps: int = 200,
    penalty: float = 1e-7,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the subword embeddings and the softmax layer, with L2 regularization strength ``penalty``.

    Most words in a toxic text are harmless, so a model could overfit to them. To prevent that, only subwords that are
    much more frequent under one label, with a G statistic of at least ``min_evidence``, get a nonzero embedding, up
    to ``max_vectors`` in total. If either label is missing from the examples, every text scores the smoothed
    proportion of label 1, or 0.5 if there are no examples.
    """
    buckets = (
        _select_discriminative_buckets(examples, min_evidence, max_vectors)
        if examples.has_both_labels
        else np.zeros(0, int)
    )
    weights = {
        "vectors": np.zeros((len(buckets), dimension)),
        "output": np.random.default_rng(seed).normal(size=(dimension, 2)),
        "bias": np.array([0.0, examples.prior_log_odds]),
    }
    if not len(buckets):
        return ToxicityModel(buckets, **weights)

    has_vector = np.zeros(BUCKETS, bool)
    has_vector[buckets] = True
    text_ids, bucket_ids, _, freqs = map(
        np.concatenate, zip(*_iter_bags(examples.texts, has_vector), strict=True)
    )
    vector_ids = np.searchsorted(buckets, bucket_ids)
    num_texts = len(examples.labels)
    contrast = np.array([-1.0, 1.0])

    def compute_gradients() -> Parameters:
        direction = weights["output"] @ contrast
        log_odds = (
            np.bincount(
                text_ids,
                freqs * (weights["vectors"] @ direction)[vector_ids],
                num_texts,
            )
            + weights["bias"] @ contrast
        )
        errors = examples.weights * (sigmoid(log_odds) - examples.labels) / num_texts
        bucket_gradients = np.bincount(
            vector_ids, freqs * errors[text_ids], len(buckets)
        )
        return {
            "vectors": np.outer(bucket_gradients, direction)
            + penalty * weights["vectors"],
            "output": np.outer(bucket_gradients @ weights["vectors"], contrast)
            + penalty * weights["output"],
            "bias": errors.sum() * contrast,
        }

    minimize(weights, compute_gradients, steps, rate=0.1)
    return ToxicityModel(buckets, **weights)
