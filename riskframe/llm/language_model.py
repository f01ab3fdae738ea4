"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes come from exchange clustering of *units*. Every word frequent enough to infer its class from its contexts is
its own unit. Rare words are grouped into one unit per suffix and move between classes together, so every word has a
class, including out-of-vocabulary words. Emission probabilities use the exact count of every word in the corpus.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    run_offsets,
    run_ids,
    run_lengths,
    iter_text_chunks,
)
from riskframe.llm.sparse_exchange import SparseBigrams, count_bigrams
from riskframe.llm.tables import scratch_space
from riskframe.llm.text import Words, split_words, valid_utf8_text
from riskframe.llm.word_classes import exchange_classes
from riskframe.sources.parquet import keep

# End-of-text token. It cannot collide with a word, since words never contain whitespace.
END = " "
SUFFIX_CHARS = 3
UNIGRAM_SMOOTHING = 0.1

_MIN_UNIT_COUNT = 8
_INITIAL_GROUPS = 768
_MAX_BROADCAST_WORD_BYTES = 48
_CHUNK_BYTES = 6 << 20
_PARTIAL_SCORES_SCHEMA = (
    "id long, n_tokens long, n_known long, log_counts double, score double, "
    "rare array<struct<word: string, uses: long, unseen: double>>"
)


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append ``END``. With wraparound, ``END`` also precedes each text's first word."""
    distinct, codes, counts = split_words(pc.ascii_lower(texts))
    with_end = pa.concat_arrays([distinct, pa.array([END], distinct.type)])
    return Words(
        with_end, np.insert(codes, run_offsets(counts)[1:], len(distinct)), counts + 1
    )


class UnitVocabulary(NamedTuple):
    """The words and suffixes that have their own unit. One additional fallback unit covers all other words."""

    words: pa.Array
    endings: pa.Array

    @property
    def total(self) -> int:
        """The number of units."""
        return len(self.words) + len(self.endings) + 1

    def ending_of(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word's suffix, or ``len(self.endings)`` if the suffix is unknown."""
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS)
        return (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word's unit."""
        # Build the hash table from the input words, so its size does not grow with the vocabulary.
        encoded = words.dictionary_encode()
        units = len(self.words) + self.ending_of(encoded.dictionary)
        positions = pc.index_in(self.words, encoded.dictionary)
        units[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        return units[encoded.indices.to_numpy()]


class BroadcastTables(NamedTuple):
    """The part of the model that is broadcast to the tasks.

    Attributes:
        units: The vocabulary of clustering units.
        membership: The class of each unit.
        transitions: The probability of each class (column) given the previous class (row).
        unseen: For each class, the total pseudo-count of its unseen words.
        masses: For each class, its total word count plus ``unseen``; the denominator of its emission probabilities.
        frequent_words: The words whose counts are available without a join.
        frequent_counts: The counts of ``frequent_words``.
    """

    units: UnitVocabulary
    membership: np.ndarray
    transitions: np.ndarray
    unseen: np.ndarray
    masses: np.ndarray
    frequent_words: pa.Array
    frequent_counts: np.ndarray

    def partial_scores(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's partial sums from the broadcast tables, and the rare words whose counts need a join."""
        counts_or_zero = np.append(self.frequent_counts, 0)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            distinct, codes, lengths = _tokenize(chunk["text"])
            counts = counts_or_zero[
                pc.index_in(distinct, self.frequent_words).fill_null(-1).to_numpy()
            ]
            membership = self.membership[self.units.of(distinct)]
            is_frequent = counts > 0
            emissions = np.where(is_frequent, counts, 1) / self.masses[membership]
            classes = membership[codes]
            starts = run_offsets(lengths)[:-1]
            scores = np.log10(
                self.transitions[np.roll(classes, 1), classes] * emissions[codes]
            )
            log_counts = np.log10(np.where(is_frequent, counts + UNIGRAM_SMOOTHING, 1))

            is_rare = ~is_frequent[codes]
            rare_keys = np.sort(run_ids(lengths)[is_rare] << 32 | codes[is_rare])
            occurrences = run_lengths(rare_keys)
            text_idx, code = np.divmod(
                rare_keys[run_offsets(occurrences)[:-1]], 1 << 32
            )
            fields = [distinct.take(code), occurrences, self.unseen[membership[code]]]
            rare_words = pa.StructArray.from_arrays(fields, ["word", "uses", "unseen"])
            yield (
                chunk["id"],
                lengths,
                np.add.reduceat(~is_rare, starts, dtype=np.int64),
                np.add.reduceat(log_counts[codes], starts),
                np.add.reduceat(scores, starts),
                to_list_array(
                    rare_words, np.bincount(text_idx, minlength=len(lengths))
                ),
            )


@dataclasses.dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model: its broadcast tables, the persisted ``vocabulary`` (word, count), and training token counts."""

    tables: BroadcastTables
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score the full text of every document, tokenized into words (A-Z lowercased) and one end-of-text token.

        For each row, returns its id, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probability
        ``score``, the ``perplexity``, and ``base_score``, the log10 probability under an additively smoothed unigram
        model. A null or empty text has only the end-of-text token. Duplicate rows and rows with a null id are each
        scored on their own text. Other columns are ignored, and empty input returns an empty result.
        """
        texts = documents.select(
            F.col(id_column).cast("long").alias("id"),
            valid_utf8_text(text_column).alias("text"),
        )
        tables = documents.sparkSession.sparkContext.broadcast(self.tables)
        partial = map_batches(
            texts,
            lambda batches: tables.value.partial_scores(batches),
            _PARTIAL_SCORES_SCHEMA,
        )
        occurrences, count = F.col("uses"), F.col("count")
        terms = {
            "n_known": F.when(count.isNotNull(), occurrences).otherwise(0),
            "log_counts": occurrences
            * F.log10(F.coalesce(count, F.lit(0)) + UNIGRAM_SMOOTHING),
            "score": occurrences * F.log10(F.coalesce(count, F.col("unseen"))),
        }
        log_total = math.log10(
            self.train_tokens + UNIGRAM_SMOOTHING * (self.distinct_tokens + 1)
        )
        with scratch_space(documents.sparkSession) as persist_result:
            partial = keep(
                partial.withColumn("row", F.monotonically_increasing_id()),
                "partial_scores",
            )
            tables.destroy()
            rare_words = partial.select("row", F.inline("rare")).join(
                self.vocabulary, "word", "left"
            )
            rare_scores = rare_words.select(
                "row", *(term.alias(name) for name, term in terms.items())
            )
            by_row = (
                partial.drop("rare")
                .unionByName(rare_scores, allowMissingColumns=True)
                .groupBy("row")
            )
            sums = by_row.agg(
                F.max("id").alias("id"),
                *(F.sum(name).alias(name) for name in ("n_tokens", *terms)),
            )
            scored = sums.select(
                F.col("id").alias(id_column),
                "n_tokens",
                "n_known",
                (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
                    "base_score"
                ),
                "score",
                F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
            )
            return persist_result(scored, "text_scores")


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        chunk_counts = []
        for chunk in iter_text_chunks([batch], _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            chunk_counts.append(
                pa.table({"word": tokens.distinct, "uses": np.bincount(tokens.codes)})
            )
        totals = (
            pa.concat_tables(chunk_counts)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from ((rows["word"], rows["uses_sum"]) for rows in totals.to_batches())


def _count_unit_bigrams(
    texts: DataFrame, units: UnitVocabulary, train_tokens: int
) -> SparseBigrams:
    broadcast_units = texts.sparkSession.sparkContext.broadcast(units)

    def encode_units(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            yield broadcast_units.value.of(tokens.distinct)[tokens.codes]

    try:
        return count_bigrams(texts, encode_units, units.total, train_tokens)
    finally:
        broadcast_units.destroy()


def _initialize_classes(
    bigrams: SparseBigrams, units: UnitVocabulary, num_classes: int
) -> np.ndarray:
    """Assign each unit an initial class from a coarse model of the most frequent words and suffixes."""
    suffix_ids = np.concatenate(
        [units.ending_of(units.words), np.arange(len(units.endings) + 1)]
    )
    top_k = min(_INITIAL_GROUPS, len(units.words))
    group_ids = np.concatenate(
        [np.arange(top_k), top_k + np.minimum(suffix_ids[top_k:], _INITIAL_GROUPS - 1)]
    )
    return exchange_classes(
        bigrams.class_bigrams(group_ids, int(group_ids.max()) + 1), num_classes
    )[group_ids]


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    classes: int = 64,
    max_broadcast_words: int = 1 << 18,
) -> ClassLanguageModel:
    """Count words and unit bigrams in all texts, including duplicate rows, and cluster the units into ``classes``.

    Every word that occurs at least 8 times is a unit, as is every suffix whose rarer words reach that count in total.
    The units and their classes are broadcast; their bigram counts are never collected to the driver.

    Transitions use Witten-Bell smoothing. A class's pseudo-count for unseen words is the number of singleton words
    with its suffixes, plus one per suffix. The counts of at most ``max_broadcast_words`` frequent words are broadcast.
    The rest are looked up by a join, which avoids skew by excluding the frequent words; scores do not depend on this
    limit. A model fitted on empty input has an empty vocabulary and assigns every text a log probability of 0.
    """
    texts = documents.select(valid_utf8_text(text_column).alias("text"))
    with scratch_space(documents.sparkSession) as persist_result:
        by_word = map_batches(texts, _count_words, "word string, uses long").groupBy(
            "word"
        )
        vocabulary = persist_result(
            by_word.agg(F.sum("uses").alias("count")), "vocabulary"
        )
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word counts.
        count_histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        counts, words_with_count = np.array(count_histogram, np.int64).reshape(-1, 2).T
        train_tokens = int(counts @ words_with_count)
        count_cutoff = int(
            counts[np.cumsum(words_with_count) > max_broadcast_words].max(initial=0)
        )
        is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        frequent = (
            vocabulary.filter((F.col("count") > count_cutoff) & is_short)
            .toArrow()
            .sort_by("word")
        )

        is_unit = F.col("count") >= _MIN_UNIT_COUNT
        word_units = (
            vocabulary.filter(is_unit)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        by_suffix = vocabulary.filter(~is_unit).groupBy(
            F.right("word", F.lit(SUFFIX_CHARS)).alias("ending")
        )
        suffixes = by_suffix.agg(
            F.count_if(F.col("count") == 1).alias("once"), F.sum("count").alias("count")
        )
        suffixes = (
            suffixes.filter(is_unit)
            .toArrow()
            .sort_by([("count", "descending"), ("ending", "ascending")])
        )
        units = UnitVocabulary(
            word_units["word"].combine_chunks(), suffixes["ending"].combine_chunks()
        )
        bigrams = _count_unit_bigrams(texts, units, train_tokens)
        membership, class_bigrams = bigrams.exchange(
            _initialize_classes(bigrams, units, classes), classes
        )

    singletons = suffixes["once"].to_numpy()
    singletons = np.append(
        singletons, words_with_count[counts == 1].sum() - singletons.sum()
    )
    unseen = np.bincount(membership[len(units.words) :], singletons + 1, classes)
    masses = class_bigrams.sum(axis=0) + unseen
    smoothed = class_bigrams + np.outer(
        np.count_nonzero(class_bigrams, axis=1) + 1, masses / masses.sum()
    )
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    frequent_columns = frequent["word"].combine_chunks(), frequent["count"].to_numpy()
    tables = BroadcastTables(
        units, membership, transitions, unseen, masses, *frequent_columns
    )
    return ClassLanguageModel(
        tables, vocabulary, train_tokens, int(words_with_count.sum())
    )
