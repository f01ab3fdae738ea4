"""Exact and near-duplicate line removal across a corpus, using an exact set-similarity join."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    run_ids,
    concat_ranges,
    run_lengths,
    iter_text_chunks,
)
from riskframe.llm.set_join import (
    POSITION_COLUMNS,
    SET_SCHEMA,
    compute_set_signatures,
    find_near_duplicate_sets,
)
from riskframe.llm.tables import (
    KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    scratch_space,
    with_document_key,
)
from riskframe.llm.text import hash_words, text_or_empty
from riskframe.sources.parquet import keep

# Number of hash buckets for word counts, which bounds the size of the frequency table. Any word ordering shared by all
# tasks gives the same result; the closer it is to the true frequency order, the fewer candidate pairs are generated.
FREQUENCY_COUNTERS = 1 << 20

_COUNTERS_PER_ROW = 16
_LEVELS_PER_DOUBLING = 4
_CHUNK_BYTES = 1 << 18

# The `spot` column packs the document digest into the high 32 bits and the line number into the low 32 bits.
_DIGEST_EXPR = "CAST(shiftright(spot, 32) AS int) AS digest"
_LINE_NUMBER_EXPR = "CAST(spot & 4294967295 AS int) AS number"


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 12).view(np.int64) & (FREQUENCY_COUNTERS - 1)


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word frequency of each counter, log-scaled and rounded up."""
    shape = (FREQUENCY_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW)
    count_columns = [f"uses_{column}" for column in range(_COUNTERS_PER_ROW)]

    def count_words(batches: Batches) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, _ = hash_words(pc.ascii_lower(chunk["text"]))
            np.add.at(counters.reshape(-1), _counter_index(hashes), 1)
        nonzero_rows = np.flatnonzero(counters.any(axis=1))
        yield nonzero_rows, *counters[nonzero_rows].T

    partial_counts = map_batches(
        texts.select("text"),
        count_words,
        ", ".join(f"{name} long" for name in ("row", *count_columns)),
    )
    row_indices, *sums = (
        partial_counts.groupBy("row").sum(*count_columns).toArrow().columns
    )
    totals = np.zeros(shape)
    totals[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return (
        np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.maximum(totals, 1)))
        .astype(np.uint8)
        .reshape(-1)
    )


def _order_by_rarity(
    hashes: np.ndarray, levels: np.ndarray, line_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of each line's distinct words, sorted by frequency level and hash."""
    line_bits = int(line_ids[-1]).bit_length() + 1
    sort_keys = (line_ids << 8 | levels) << (56 - line_bits) | (
        hashes >> (8 + line_bits)
    ).view(np.int64)
    order = np.argsort(sort_keys)
    # One packed sort key is much faster than three. Fall back only if two distinct words in a line collide on it.
    if ((np.diff(sort_keys[order]) == 0) & (np.diff(hashes[order]) != 0)).any():
        order = np.lexsort([hashes, levels, line_ids])
    return order[
        np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(line_ids) != 0))
    ]


def _distinct_word_sets(
    texts: DataFrame, threshold: Fraction, slice_rows: int
) -> DataFrame:
    """Deduplicate lines by word set, returning the signature and position of each set's first occurrence."""
    counter_levels = _frequency_levels(texts)

    def compute_line_signatures(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            hashes, word_counts = hash_words(lines.flatten())
            if not len(hashes):
                continue
            levels = counter_levels.take(_counter_index(hashes))
            line_ids = run_ids(word_counts)
            has_words = word_counts > 0
            order = _order_by_rarity(hashes, levels, line_ids)
            line_counts = pc.list_value_length(lines).to_numpy()
            is_rare = levels[order] <= int(_LEVELS_PER_DOUBLING * np.log2(slice_rows))
            yield (
                np.repeat(chunk["doc"].to_numpy(), line_counts)[has_words],
                concat_ranges(
                    chunk["digest"].to_numpy().astype(np.int64) << 32, line_counts
                )[has_words],
                *compute_set_signatures(
                    hashes[order], is_rare, run_lengths(line_ids[order]), threshold
                ),
            )

    signatures = map_batches(
        texts, compute_line_signatures, f"doc long, spot long, {SET_SCHEMA}"
    )
    first_occurrence = F.min(
        F.struct(*POSITION_COLUMNS, "prefix", "rare_tokens")
    ).alias("first")
    return (
        signatures.groupBy("set_hash", "size", "bitmap")
        .agg(first_occurrence)
        .select("size", "bitmap", "first.*")
    )


def _verified(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate line pairs whose Jaccard similarity, computed on the source words, meets the threshold."""
    if pairs.isEmpty():
        return pairs

    def is_similar(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        results = []
        for line_pair in zip(left_lines, right_lines, strict=True):
            left, right = (set(line.as_py().lower().split()) for line in line_pair)
            results.append(
                len(left & right) * threshold.denominator
                >= len(left | right) * threshold.numerator
            )
        return pa.array(results, pa.bool_())

    positions = pairs.select(*POSITION_COLUMNS).union(
        pairs.select("earlier_doc", "earlier_spot")
    )
    positions_by_doc = (
        positions.selectExpr(*POSITION_COLUMNS, _DIGEST_EXPR)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("spot").alias("spots"))
    )
    split_texts = texts.join(
        broadcast_if_small(positions_by_doc, 2 * pairs.count()), KEY_COLUMNS
    ).withColumn("lines", F.split("text", "\n"))
    lines = split_texts.withColumn("spot", F.explode("spots")).selectExpr(
        *POSITION_COLUMNS, "lines", _LINE_NUMBER_EXPR
    )
    lines = keep(
        lines.selectExpr(
            *POSITION_COLUMNS, "CAST(lines[number] AS binary) AS line"
        ).distinct(),
        "lines",
    )
    earlier_lines = lines.toDF("earlier_doc", "earlier_spot", "earlier_line")
    pairs_with_text = pairs.join(earlier_lines, ["earlier_doc", "earlier_spot"]).join(
        lines, POSITION_COLUMNS
    )
    return pairs_with_text.filter(
        F.arrow_udf(is_similar, "boolean")("line", "earlier_line")
    )


def remove_duplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = 8192,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on line feeds and ordered by document id, then by position. The earlier line may be in the same
    document, and may itself be removed. Words are split on ASCII whitespace, with A-Z lowercased. Blank lines are kept.
    If more than ``slice_rows`` lines share a rare word, they are searched in slices, which does not affect the result.

    Returns one row per input row: a ``row`` struct with all input columns and the deduplicated text, plus the non-blank
    line counts ``lines_kept`` and ``lines_removed``. Null and empty texts are unchanged. Rows with the same id and text
    are treated as one document and get the same result; different texts with the same id are ordered by hash, and null
    ids sort last. Lines are never truncated for comparison. Empty input returns an empty DataFrame.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(
        *document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    with scratch_space(documents.sparkSession) as materialize_result:
        word_sets = keep(
            _distinct_word_sets(texts, exact_threshold, slice_rows), "line_sets"
        )
        duplicates = find_near_duplicate_sets(
            word_sets,
            exact_threshold,
            functools.partial(_verified, texts=texts, threshold=exact_threshold),
            slice_rows,
        )
        unique_lines = word_sets.join(
            duplicates, POSITION_COLUMNS, "left_anti"
        ).selectExpr("doc", _DIGEST_EXPR, _LINE_NUMBER_EXPR)
        retained_by_doc = materialize_result(
            unique_lines.groupBy(*KEY_COLUMNS).agg(
                F.collect_list("number").alias("kept")
            ),
            "kept_lines",
        )

    text = F.col("row")[text_column]
    lines = F.col("lines")
    blank_indices = F.transform(
        lines,
        lambda line, index: F.when(F.btrim(line, F.lit(" \t\x0b\x0c\r")) == "", index),
    )
    retained_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda index: lines[index]
    )
    deduplicated_text = F.when(
        F.col("lines_removed") > 0, F.array_join(retained_lines, "\n")
    ).otherwise(text)
    return (
        with_document_key(documents, id_column, text_column)
        .join(retained_by_doc, KEY_COLUMNS, "left")
        .withColumns(
            {
                "lines": F.split(text_or_empty(text), "\n"),
                "kept": F.coalesce("kept", F.array().cast("array<int>")),
            }
        )
        .withColumns(
            {"blank": F.array_compact(blank_indices), "lines_kept": F.size("kept")}
        )
        .withColumn(
            "lines_removed", F.size(lines) - F.size("blank") - F.col("lines_kept")
        )
        .select(
            F.col("row").withField(text_column, deduplicated_text).alias("row"),
            "lines_kept",
            "lines_removed",
        )
    )


def deduplicate_document_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Apply :func:`remove_duplicate_lines`, preserving the schema and dropping documents that lose all non-blank lines.

    If ``length_column`` exists, it is set to the new character count for each modified text.
    """
    deduplicated = remove_duplicate_lines(documents, threshold, id_column, text_column)
    if length_column in documents.columns:
        row = F.col("row")
        length = F.length(row[text_column]).cast(
            documents.schema[length_column].dataType
        )
        updated_row = row.withField(length_column, length)
        deduplicated = deduplicated.withColumn(
            "row", F.when(F.col("lines_removed") > 0, updated_row).otherwise(row)
        )
    return deduplicated.filter("lines_kept > 0 OR lines_removed = 0").select("row.*")
