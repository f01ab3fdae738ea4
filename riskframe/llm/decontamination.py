"""Benchmark contamination detection using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of n characters and a substring within k edits of it share at least n + 1 - q(k + 1) character q-grams.
These lie on at most k + 1 adjacent diagonals, where a diagonal is the position in the text minus the position in the
item. Shared q-grams are counted in overlapping bands of diagonals, in a window that slides along the item one character
at a time, and only passages that reach the bound are aligned. This filter has no false negatives.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    run_offsets,
    run_ids,
    slices_by_weight,
    concat_ranges,
    run_lengths,
    iter_text_chunks,
)
from riskframe.llm.tables import (
    KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    materialize_join_side,
    scratch_space,
    with_document_key,
)
from riskframe.llm.text import (
    Characters,
    extend_hashes,
    normalize_characters,
    valid_utf8_text,
)
from riskframe.sources.parquet import keep

log = logging.getLogger(__name__)

_CHUNK_BYTES = 1 << 18
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 12
_BUCKET_BITS = 21
_PASSAGES_PER_SECTION = 1 << 12


@dataclasses.dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark passage in a document. Case, punctuation and spacing are ignored.

    Attributes:
        passage_chars: Length of the sliding window that splits an item into passages. A shorter item is one passage.
        min_chars: Shorter items require an exact whole-word match, since fuzzy matches occur by chance in clean text.
        error_rate: Edits allowed per passage character, capped so that the lemma still guarantees a shared q-gram.
        gram_chars: The q-gram length q.
    """

    passage_chars: int = 80
    min_chars: int = 32
    error_rate: float = 0.08
    gram_chars: int = 9

    def __post_init__(self) -> None:
        if (
            not 2 <= self.gram_chars <= self.min_chars <= self.passage_chars
            or not 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 2 <= gram_chars <= min_chars <= passage_chars, and an error rate from 0 to below 1"
            )

    def sections(self, item: str) -> list[str]:
        """Split a normalized item into overlapping sections of bounded length, with each passage in exactly one."""
        num_passages = max(1, len(item) - self.passage_chars + 1)
        length = _PASSAGES_PER_SECTION + self.passage_chars - 1
        return [
            item[start : start + length]
            for start in range(0, num_passages, _PASSAGES_PER_SECTION)
        ]

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for passages of the given lengths."""
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // self.gram_chars - 1,
        )


def _qgram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    hashes = codes
    for _ in range(length - 1):
        hashes = extend_hashes(hashes, codes)
    return hashes


class _Candidates(NamedTuple):
    """Candidate matches: passage section and start, text index, the band's lowest diagonal and its q-gram hit count."""

    section: np.ndarray
    start: np.ndarray
    text: np.ndarray
    diagonal: np.ndarray
    hits: np.ndarray


class PassageIndex:
    """A q-gram index over a bounded block of sections, for approximate matching of their passages in texts."""

    def __init__(self, sections: list[str], rule: MatchRule) -> None:
        self._rule = rule
        self._sizes = np.array([len(section) for section in sections])
        self._lengths = np.minimum(self._sizes, rule.passage_chars)
        self._budgets = rule.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - rule.gram_chars * (self._budgets + 1)
        self._slack = int(self._budgets.max())
        # A band spans two strips of diagonals, so that any `slack + 1` adjacent diagonals lie within one band.
        self._strip = self._slack + 1
        self._longest = int(self._sizes.max())
        self._codes = np.frombuffer("".join(sections).encode("utf-32-le"), np.uint32)
        self._borders = run_offsets(self._sizes)

        gram_counts = self._sizes - rule.gram_chars + 1
        section = run_ids(gram_counts)
        position = concat_ranges(0, gram_counts)
        hashes = _qgram_hashes(self._codes, rule.gram_chars)[
            self._borders[section] + position
        ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._section = section[order]
        self._position = position[order]
        bucket_sizes = np.bincount(
            hashes >> (32 - _BUCKET_BITS), minlength=1 << _BUCKET_BITS
        )
        self._occupied = bucket_sizes > 0
        self._bucket_starts = run_offsets(bucket_sizes).astype(np.int32)

    def search(
        self, texts: Characters
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text index, section index, edits). A match may repeat, possibly with more edits."""
        offsets = run_offsets(texts.counts)
        for candidates in self._candidates(texts.codes, offsets):
            pairs, pair_idx = np.unique(
                candidates.text << 32 | candidates.section, return_inverse=True
            )
            text, section = np.divmod(pairs, 1 << 32)
            min_edits = self._budgets[section] + 1
            # The lemma also bounds the edit distance from below, so a pair's best candidate usually prunes the rest.
            lower_bound = np.maximum(
                0,
                (self._lengths[candidates.section] - candidates.hits)
                // self._rule.gram_chars,
            )
            order = np.lexsort((-candidates.hits, pair_idx))
            pair_starts = run_offsets(np.bincount(pair_idx))[:-1]
            for indices in (order[pair_starts], np.delete(order, pair_starts)):
                for start in range(0, len(indices), _ALIGNMENTS_PER_BATCH):
                    batch = indices[start : start + _ALIGNMENTS_PER_BATCH]
                    if len(
                        batch := batch[lower_bound[batch] < min_edits[pair_idx[batch]]]
                    ):
                        to_align = _Candidates(
                            *(column[batch] for column in candidates)
                        )
                        np.minimum.at(
                            min_edits,
                            pair_idx[batch],
                            self._banded_edits(texts.codes, offsets, to_align),
                        )
            within_budget = min_edits <= self._budgets[section]
            yield text[within_budget], section[within_budget], min_edits[within_budget]

    def _candidates(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_Candidates]:
        """Yield the passages and bands whose shared q-gram count reaches the lemma's threshold."""
        hashes = _qgram_hashes(codes, self._rule.gram_chars)
        text_positions = np.flatnonzero(
            self._occupied.take(hashes >> (32 - _BUCKET_BITS))
        )
        buckets = hashes[text_positions] >> (32 - _BUCKET_BITS)
        bucket_starts = self._bucket_starts[buckets]
        counts = self._bucket_starts[buckets + 1] - bucket_starts
        # Shift each text's diagonals by this much more than the previous text's, so that no two texts share a band.
        gap = self._longest + 4 * self._strip
        shifts = gap * np.arange(1, len(offsets) + 1)
        shifted_positions = text_positions + np.repeat(
            shifts[:-1], np.diff(np.searchsorted(text_positions, offsets))
        )

        for batch in slices_by_weight(counts, _HITS_PER_BATCH):
            overlap_end = (
                text_positions[batch.stop - 1] + self._rule.passage_chars + self._slack
            )
            batch = slice(batch.start, np.searchsorted(text_positions, overlap_end))
            probe = batch.start + run_ids(counts[batch])
            gram = concat_ranges(bucket_starts[batch], counts[batch])
            is_match = hashes[text_positions[probe]] == self._hashes[gram]
            probe, gram = probe[is_match], gram[is_match]
            strips = (
                self._section[gram] << 40
                | (shifted_positions[probe] - self._position[gram]) // self._strip
            )
            order = np.argsort(strips)
            hits = run_lengths(strips[order])
            hit_starts = run_offsets(hits)[:-1]
            strips = strips[order[hit_starts]]
            hits[:-1] += np.where(np.diff(strips) == 1, hits[1:], 0)
            is_dense = hits >= self._needed[strips >> 40]
            section, strip = np.divmod(strips[is_dense], 1 << 40)
            text = (
                np.searchsorted(offsets + shifts - gap, strip * self._strip, "right")
                - 1
            )
            diagonal = strip * self._strip - shifts[text]
            hit_positions = self._position[
                gram[order[concat_ranges(hit_starts[is_dense], hits[is_dense])]]
            ]
            for band, start, window_hits in self._dense_windows(
                section, run_ids(hits[is_dense]), hit_positions
            ):
                yield _Candidates(
                    section[band], start, text[band], diagonal[band], window_hits
                )

    def _dense_windows(
        self, sections: np.ndarray, band: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (band, start, hit count) for passages with enough hits, given hit positions grouped by band."""
        section = sections[band]
        band_offset = band * self._longest
        hits = np.sort(band_offset + positions)
        span = self._lengths[section] - self._rule.gram_chars
        padded = np.concatenate([[-1], hits, [len(sections) * self._longest]])
        # Enumerate passages by their first hit: each starts after the previous hit and must cover enough later ones.
        last_required = padded.take(
            np.arange(len(hits)) + self._needed[section], mode="clip"
        )
        min_start = np.maximum.reduce(
            [band_offset, padded[:-2] + 1, last_required - span]
        )
        max_start = np.minimum(
            hits, band_offset + self._sizes[section] - self._lengths[section]
        )
        windows = np.maximum(0, max_start - min_start + 1)
        for batch in slices_by_weight(windows, _HITS_PER_BATCH):
            first = batch.start + run_ids(windows[batch])
            starts = concat_ranges(min_start[batch], windows[batch])
            yield band[first], starts - band_offset[first], np.searchsorted(
                hits, starts + span[first], "right"
            ) - first

    def _banded_edits(
        self, codes: np.ndarray, offsets: np.ndarray, candidates: _Candidates
    ) -> np.ndarray:
        """Compute each passage's semi-global edit distance to its text, within its band widened by the edit budget."""
        width = 2 * (self._strip + self._slack)
        lengths = self._lengths[candidates.section]
        steps = np.arange(lengths.max() + width)[:, None]
        positions = candidates.diagonal + candidates.start - self._slack + steps
        in_bounds = (offsets[candidates.text] <= positions) & (
            positions < offsets[candidates.text + 1]
        )
        substrings = np.where(in_bounds, codes.take(positions, mode="clip"), 0)
        passages = self._codes.take(
            self._borders[candidates.section] + candidates.start + steps[:-width],
            mode="clip",
        )
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(lengths)), np.int32)
        edits = np.zeros(len(lengths), np.int32)
        for row, characters in enumerate(passages):
            next_costs = costs + (substrings[row : row + width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            if (finished := lengths == row + 1).any():
                edits[finished] = costs[:, finished].min(axis=0)
        return edits


def _is_word_character(codes: np.ndarray) -> np.ndarray:
    """Flag digits and cased letters. Caseless scripts may also lack spaces, so a word can end anywhere in them."""
    characters = codes.view("U1")
    return np.strings.islower(characters) | np.strings.isdigit(characters)


class ShortItemIndex:
    """An index over a bounded block of distinct short items, for exact matching on word boundaries."""

    def __init__(self, items: list[str]) -> None:
        self._by_length = {}
        self._occupied = np.zeros(1 << _BUCKET_BITS, bool)
        entries = sorted((len(item), item, index) for index, item in enumerate(items))
        for length, group in itertools.groupby(entries, lambda entry: entry[0]):
            _, patterns, indices = map(np.array, zip(*group, strict=True))
            self._by_length[length] = patterns, indices
            self._occupied[
                _qgram_hashes(patterns.view(np.uint32), length)[::length]
                >> (32 - _BUCKET_BITS)
            ] = True

    def search(
        self, texts: Characters
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text index, item index, edits), where edits is always 0. A match may repeat."""
        codes = texts.codes
        hashes = texts.codes
        offsets = run_offsets(texts.counts)
        for length in range(1, max(self._by_length) + 1):
            if length in self._by_length:
                patterns, indices = self._by_length[length]
                positions = np.flatnonzero(
                    self._occupied.take(hashes >> (32 - _BUCKET_BITS))
                )
                for batch in slices_by_weight(
                    np.full(len(positions), length), _HITS_PER_BATCH
                ):
                    substrings = (
                        codes[positions[batch, None] + np.arange(length)]
                        .view(patterns.dtype)
                        .ravel()
                    )
                    slots = np.minimum(
                        np.searchsorted(patterns, substrings), len(patterns) - 1
                    )
                    is_match = patterns[slots] == substrings
                    starts = positions[batch][is_match]
                    matched_items = indices[slots[is_match]]
                    edge_is_word = _is_word_character(
                        codes[starts[:, None, None] + [[-1, 0], [length - 1, length]]]
                    )
                    pairs = (
                        np.searchsorted(offsets, starts, "right") - 1
                    ) << 32 | matched_items
                    text, item = np.divmod(
                        np.unique(pairs[~edge_is_word.all(axis=2).any(axis=1)]), 1 << 32
                    )
                    yield text, item, np.zeros_like(text)
            hashes = extend_hashes(hashes, codes)


def _split_into_sections(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per section, with its ``item_id``. An item without letters or digits has one empty section."""

    def split_items(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            codes, counts = normalize_characters(chunk["text"])
            texts = (
                item.tobytes().decode("utf-32-le").strip()
                for item in np.split(codes, run_offsets(counts)[1:-1])
            )
            yield chunk["item_id"], [rule.sections(item) for item in texts]

    section_lists = map_batches(
        items, split_items, "item_id long, sections array<string>"
    )
    return section_lists.select("item_id", F.explode("sections").alias("section"))


def _find_matches(texts: DataFrame, block: pa.Table, rule: MatchRule) -> DataFrame:
    sections = block["section"].to_pylist()
    section_ids = block["section_id"].combine_chunks()
    is_short = np.array([len(section) < rule.min_chars for section in sections])

    def search(batches: Batches) -> Iterator[Columns]:
        indexes = [
            (
                build_index(list(itertools.compress(sections, mask))),
                section_ids.filter(mask),
            )
            for build_index, mask in (
                (ShortItemIndex, is_short),
                (lambda items: PassageIndex(items, rule), ~is_short),
            )
            if mask.any()
        ]
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            normalized = normalize_characters(chunk["text"])
            for index, ids in indexes:
                for text, section, edits in index.search(normalized):
                    yield chunk["doc"].take(text), chunk["digest"].take(text), ids.take(
                        section
                    ), edits

    return map_batches(
        texts, search, "doc long, digest int, section_id long, edits int"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_passages: int = 20_000,
) -> DataFrame:
    """Search the full text of every document for passages of the ``benchmark`` items (item_id, text).

    For each input row, returns its columns in the struct ``row``, a ``contaminated`` flag, the sorted matching
    ``item_ids``, and ``edits``, the minimum edit distance of any match (null if there is none). A passage is attributed
    to every item that contains it. Each task holds about as much benchmark text as ``block_passages`` non-overlapping
    passages; a larger benchmark takes multiple passes.

    Null and empty documents are clean. Items without a letter or digit match nothing, and their count is logged; all
    others are searched regardless of length. An item with a null id still flags documents but is omitted from
    ``item_ids``. Duplicate rows and rows with a null id are each evaluated on their own text. An empty benchmark leaves
    all rows clean, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(
        *document_key(id_column, text_column),
        valid_utf8_text(text_column).alias("text"),
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text("text").alias("text")
    )
    with scratch_space(spark) as persist_result:
        item_sections = keep(_split_into_sections(items, rule), "item_sections")
        if num_blank := item_sections.filter("section = ''").count():
            log.warning(
                "%d benchmark items have no letter or digit to search for", num_blank
            )
        distinct_sections = (
            item_sections.filter("section != ''").select("section").distinct()
        )
        sections = keep(
            distinct_sections.withColumn("section_id", F.monotonically_increasing_id()),
            "sections",
        )
        item_lookup = materialize_join_side(
            item_sections.distinct().join(sections, "section").drop("section"),
            "section_items",
        )
        total_chars = sections.agg(F.sum(F.length("section"))).first()[0] or 0
        num_blocks = -(-total_chars // (block_passages * rule.passage_chars))
        matches = [
            texts.selectExpr(*KEY_COLUMNS, "0L AS section_id", "0 AS edits").limit(0)
        ]
        for block_id in range(num_blocks):
            if len(
                block := sections.filter(
                    F.pmod(F.xxhash64("section"), F.lit(num_blocks)) == block_id
                ).toArrow()
            ):
                matches.append(keep(_find_matches(texts, block, rule), "matches"))
        min_edits = F.min("edits").alias("edits")
        per_section = (
            functools.reduce(DataFrame.union, matches)
            .groupBy(*KEY_COLUMNS, "section_id")
            .agg(min_edits)
        )
        per_item = (
            per_section.join(item_lookup, "section_id")
            .groupBy(*KEY_COLUMNS, "item_id")
            .agg(min_edits)
        )
        per_item = persist_result(per_item, "contamination")

    item_ids = F.sort_array(F.collect_list("item_id")).alias("item_ids")
    per_document = per_item.groupBy(*KEY_COLUMNS).agg(item_ids, min_edits)
    per_document = broadcast_if_small(per_document, per_item.count())
    item_ids_or_empty = F.coalesce("item_ids", F.array().cast("array<long>")).alias(
        "item_ids"
    )
    joined = with_document_key(documents, id_column, text_column).join(
        per_document, KEY_COLUMNS, "left"
    )
    return joined.select(
        "row",
        F.col("edits").isNotNull().alias("contaminated"),
        item_ids_or_empty,
        "edits",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    flagged = find_contamination(documents, benchmark, rule, id_column, text_column)
    return flagged.filter("NOT contaminated").select("row.*")
