"""Tests for word tokenization and character normalization against Python's string functions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.text import (
    normalize_characters,
    hash_words,
    split_words,
    valid_utf8_text,
)

TEXT_FRAGMENTS = [*" \t\n\x0b\x0c\r\x00\x08\x0e\x1c\xa0aßİ😀_", "abcdefgh", "12345678"]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words_per_text = [
        [word.decode() for word in text.encode().split()] for text in texts
    ]
    words = [word for text_words in words_per_text for word in text_words]
    counts = [len(text_words) for text_words in words_per_text]
    tokenized, (hashes, hashed_counts) = split_words(pa.array(texts)), hash_words(
        pa.array(texts)
    )
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == words
    assert tokenized.counts.tolist() == hashed_counts.tolist() == counts
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_normalization_casefolds_and_collapses_non_alphanumerics_to_single_spaces(
    texts,
):
    expected = [re.sub(r"[\W_]+", " ", f" {text.casefold()} ") for text in texts]
    code_points, counts = normalize_characters(pa.array(texts))
    assert "".join(map(chr, code_points)) == "".join(expected) and counts.tolist() == [
        len(text) for text in expected
    ]


def test_sanitizes_null_and_invalid_utf8_text(spark):
    # The second value is intentionally invalid UTF-8.
    texts_df = spark.sql("SELECT explode(array(NULL, string(x'61FF'))) AS text")
    assert [text for (text,) in texts_df.select(valid_utf8_text("text")).collect()] == [
        "",
        "a\ufffd",
    ]
