"""Utilities for converting texts to arrays of words or characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.batches import run_offsets, run_ids, concat_ranges

SPACE = ord(" ")

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string. Intended for code that only reads the raw bytes."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_text(column: str | Column) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return text_or_empty(F.make_valid_utf8(column))


class Words(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each word's dictionary index in order, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def mix64_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an unsigned 64-bit hash of each word, as tokenized by :func:`split_words`, and the word count per text.

    Words are read directly from the raw bytes, eight bytes at a time, which is several times faster than splitting.
    """
    joined = b" ".join(
        [
            b"",
            *texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b" " * _LANE_BYTES,
        ]
    )
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == SPACE) | (data - ord("\t") <= ord("\r") - ord("\t"))
    starts, stops = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = stops - starts
    lane_view = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", joined, strides=1)

    def hash_lanes(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked_lanes = lane_view[offsets] & _LANE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64_in_place(
            mix64_in_place(masked_lanes) + remaining_bytes.view(np.uint64)
        )

    hashes = hash_lanes(starts, lengths)
    long_words = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
    word_idx = long_words[run_ids(extra_lanes)]
    lane_offsets = _LANE_BYTES * concat_ranges(1, extra_lanes)
    np.add.at(
        hashes,
        word_idx,
        hash_lanes(starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets),
    )
    return hashes, np.diff(
        np.searchsorted(starts, run_offsets(pc.binary_length(texts).to_numpy() + 1))
    )


class Characters(NamedTuple):
    """The concatenated code points of a batch of texts, and the code point count per text."""

    codes: np.ndarray
    counts: np.ndarray


def normalize_characters(texts: pa.Array) -> Characters:
    """Case-fold each text, pad both ends with a space, and collapse each non-alphanumeric run to a single space."""
    padded = [f" {text.casefold()} " for text in texts.to_pylist()]
    starts = run_offsets(np.array([len(text) for text in padded]))[:-1]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(codes.max(initial=SPACE) + 1, dtype=np.uint32)
    codes = np.where(np.strings.isalnum(alphabet.view("U1")), alphabet, SPACE).take(
        codes
    )
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return Characters(
        codes[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Extend the n-gram hashes of ``codes`` to (n + 1)-gram hashes. Only the high bits are well mixed.

    The codes themselves serve as the unigram hashes.
    """
    extended = hashes[:-1] * np.uint32(0x01000193)
    extended += codes[len(codes) - len(extended) :]
    extended *= np.uint32(0x9E3779B1)
    return extended
