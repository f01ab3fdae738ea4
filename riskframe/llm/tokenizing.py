"""Tokenize texts with a ``tokenizers`` definition, encoding each distinct word in a batch only once."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from riskframe.llm.batches import run_offsets, slices_by_weight, concat_ranges
from riskframe.llm.text import SPACE

_BYTES_PER_RUN = 1 << 10
_TEXTS_PER_CALL = 256
_WORDS_PER_BATCH = 1 << 18


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map exactly to the text's bytes and never span a word and the space after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            t.content.isascii() and " " not in t.content and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a known non-whitespace character.

    These characters are visible ASCII and U+00C0 to U+07FF (UTF-8 lead bytes C3 to DF).
    """
    space_offsets = np.flatnonzero(data[2:] == SPACE) + 2
    last_byte = data[space_offsets - 1]
    lead_byte = data[space_offsets - 2]
    return space_offsets[
        ((last_byte > SPACE) & (last_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as a little-endian uint32 array. Texts must be non-null."""
        return (
            self._encode_words(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )

    def _encode_each(self, texts: Iterable[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, "<u4")
            for batch in itertools.batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = run_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            _word_ends(np.frombuffer(data, np.uint8))
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        first_word_indices = np.searchsorted(word_offsets, text_offsets)

        non_empty = np.flatnonzero(np.diff(first_word_indices))
        edge_word_ids = word_ids[
            np.concatenate(
                [first_word_indices[non_empty], first_word_indices[non_empty + 1] - 1]
            )
        ]
        token_ids, token_offsets = self._encode_distinct(
            words.dictionary, edge_word_ids
        )
        token_counts = np.diff(token_offsets)
        encoded = []
        for batch in slices_by_weight(np.diff(first_word_indices), _WORDS_PER_BATCH):
            batch_offsets = first_word_indices[batch.start : batch.stop + 1]
            batch_words = word_ids[batch_offsets[0] : batch_offsets[-1]]
            splits = run_offsets(token_counts[batch_words])[
                batch_offsets[1:-1] - batch_offsets[0]
            ]
            encoded += np.split(
                token_ids[
                    concat_ranges(token_offsets[batch_words], token_counts[batch_words])
                ],
                splits,
            )
        return encoded

    def _encode_distinct(
        self, words: pa.Array, edge_word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them.

        Interior words start with a space and end without one, so they can be concatenated and encoded in runs. The
        first and last words of a text (``edge_word_ids``) are encoded individually.
        """
        byte_offsets = run_offsets(pc.binary_length(words).to_numpy())
        size_splits = np.searchsorted(
            byte_offsets, np.arange(0, byte_offsets[-1], _BYTES_PER_RUN)
        )
        splits = np.unique(
            np.concatenate(
                [size_splits, edge_word_ids, edge_word_ids + 1, [len(words)]]
            )
        )
        word_strings = words.to_numpy(zero_copy_only=False)
        runs = self._encode_each(
            "".join(word_strings[start:stop])
            for start, stop in itertools.pairwise(splits)
        )
        token_ids = np.concatenate([np.empty(0, "<u4"), *runs])
        return token_ids, np.searchsorted(
            run_offsets(self._token_bytes[token_ids]), byte_offsets
        )
