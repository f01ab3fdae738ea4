"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import scratch_space
from riskframe.llm.text import valid_utf8_text
from riskframe.sources.parquet import keep

Parameters = dict[str, np.ndarray]


class Examples(NamedTuple):
    """Texts, binary labels, and sample weights (mean 1) that restore the class distribution of the corpus."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_log_odds(self) -> float:
        """The log-odds of label 1 with add-one smoothing; 0 for an empty sample."""
        return float(
            np.log(
                (1 + self.weights @ self.labels)
                / (1 + self.weights @ (1 - self.labels))
            )
        )


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_texts_per_label: int = 2000,
    max_bytes_per_label: int = 8 << 20,
) -> Examples:
    """Collect a bounded, deterministic sample of labelled texts to the driver for training.

    For each label, up to ``max_texts_per_label`` distinct texts are taken in hash order, without truncation. A text
    that would push the total over ``max_bytes_per_label`` is skipped. Null ids and labels other than 0 and 1 are
    ignored. Texts are deduplicated per label, so a text with both labels is an example of each.
    """
    text = valid_utf8_text(text_column)
    label = F.col(label_column).cast("double")
    doc_id = F.col(id_column).alias("id")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .select(doc_id, label.cast("int").alias("label"))
        .distinct()
    )
    texts_df = documents.select(
        doc_id, F.xxhash64(text).alias("draw"), text.alias("text")
    )
    labelled_df = texts_df.select(
        "id", "draw", F.octet_length("text").alias("size")
    ).join(valid_labels_df, "id")

    samples = []
    with scratch_space(documents.sparkSession):
        candidates_df = keep(labelled_df.drop("id").distinct(), "labelled")
        for label_value, label_count in sorted(
            candidates_df.groupBy("label").count().collect()
        ):
            remaining_bytes, hashes = max_bytes_per_label, []
            for row in (
                candidates_df.filter(F.col("label") == label_value)
                .orderBy("draw")
                .take(max_texts_per_label)
            ):
                if row.size <= remaining_bytes:
                    remaining_bytes -= row.size
                    hashes.append(row.draw)
            samples += [(h, label_value, label_count / len(hashes)) for h in hashes]
    if not samples:
        return Examples(pa.array([], pa.string()), np.zeros(0), np.zeros(0))

    hashes, label_values, weights = zip(*sorted(samples), strict=True)
    sampled_df = texts_df.filter(f"draw IN ({', '.join(f'{h}L' for h in hashes)})")
    text_by_hash = dict(sampled_df.select("draw", "text").distinct().collect())
    return Examples(
        pa.array([text_by_hash[h] for h in hashes]),
        np.array(label_values),
        np.array(weights) / np.mean(weights),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
