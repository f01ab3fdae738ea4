"""Exact set-similarity self-join using prefix, positional and length filters (Xiao, Wang, Lin and Yu, 2008).

For each set, the join checks whether any earlier set meets the Jaccard similarity threshold. One match is enough, so
the pairs within a large cluster of similar sets are never enumerated. Each pass checks a limited number of candidates
per set, and only unmatched sets with candidates remaining continue to the next pass, with a wider search range.

The filters alone leave many false positives. A token parity bitmap per set (Sandes, Teodoro and Melo, 2020) prunes
nearly all of them, with no false negatives, before any text is fetched.

Each set has one entry per prefix token, so entries are tiny and far outnumber sets. The first pass shuffles all of
them, packed into blocks; only the few needed by later passes are shuffled as individual rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    to_list_array,
    map_batches,
    map_groups,
    run_offsets,
    run_ids,
    slices_by_weight,
    concat_ranges,
    run_lengths,
    from_binary_array,
)
from riskframe.llm.tables import broadcast_if_small, materialize_join_side
from riskframe.llm.text import mix64_in_place
from riskframe.llm.tiles import find_skewed_buckets, with_slice_count
from riskframe.sources.parquet import keep

# Two long columns that identify a set and define the ordering between sets.
POSITION_COLUMNS = ["doc", "spot"]
SET_SCHEMA = (
    "set_hash long, size int, prefix array<int>, rare_tokens int, bitmap binary"
)

_CANDIDATES_SCHEMA = "doc long, spot long, distance long, earlier_doc long, earlier_spot long, unfinished boolean"
_SEARCH_RANGE_GROWTH = 64
_PAIRS_PER_BATCH = 1 << 16

# A set's bitmap is shuffled with each of its entries. This cap, in 64-bit words, keeps the cost linear in set size.
# Beyond the cap, bitmaps prune fewer candidates, so more of them have to be verified.
_MAX_BITMAP_WIDTH = 128

# Tiles are hash-partitioned into bundles, and each block holds entries from a single bundle.
_ENTRY_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("spot", "i8"),
        ("tile", "i4"),
        ("size", "i4"),
        ("position", "i4"),
        ("cut", "?"),
    ]
)
_BLOCKS_SCHEMA = "bundle long, entries binary, bitmaps binary"
_BLOCK_BYTES = 1 << 11
_BUNDLE_BYTES = 1 << 22
_MIN_BUNDLES = 1 << 12
_BATCHES_PER_CHUNK = 4

# Number of hash slots in the first pass's token-to-slice-count lookup table, which bounds its size in each task.
_SLOTS = 1 << 20


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(
        1 << np.ceil(np.log2(np.ceil(sizes / 64))).astype(np.int64), _MAX_BITMAP_WIDTH
    )


def compute_set_signatures(
    tokens: np.ndarray, is_rare: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Columns:
    """Compute the ``SET_SCHEMA`` columns for non-empty sets, given as consecutive runs of 64-bit token hashes.

    Each set's tokens must be ordered rarest first. Two sets that meet the threshold share at least one prefix token.
    Each bitmap has a power-of-two number of 64-bit words, and every token flips one bit. ``is_rare`` flags tokens
    whose sets are known to fit in a single slice.
    """
    starts = run_offsets(sizes)[:-1]
    prefix_sizes = sizes - _ceil_multiply(sizes, threshold) + 1
    prefixes = to_list_array(
        (tokens[concat_ranges(starts, prefix_sizes)] >> 32).astype(np.int32),
        prefix_sizes,
    )

    widths = _bitmap_widths(sizes)
    word_offsets = run_offsets(widths)
    bit_indices = (
        tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    ) + np.repeat(64 * word_offsets[:-1], sizes)
    words = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(words, bit_indices >> 6, 1 << (bit_indices & 63))
    rare_counts = np.add.reduceat(is_rare, starts, dtype=np.int32)
    return (
        np.add.reduceat(tokens, starts).view(np.int64),
        sizes,
        prefixes,
        rare_counts,
        to_binary_array(words, widths),
    )


class _Bitmaps:
    """Parity bitmaps that give lower bounds on the size of the symmetric difference of two sets."""

    def __init__(self, bitmaps: pa.Array) -> None:
        self.widths = pc.binary_length(bitmaps).to_numpy().astype(np.int64) // 8
        self._starts = run_offsets(self.widths)[:-1]
        self._words = from_binary_array(bitmaps, np.uint64)
        self._folded = np.bitwise_xor.reduceat(self._words, self._starts)

    def rough_distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the lower bound from bitmaps XOR-folded to a single word."""
        return np.bitwise_count(self._folded[left] ^ self._folded[right])

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the lower bound from bitmaps XOR-folded to the narrower width in each pair."""
        min_widths = np.minimum(self.widths[left], self.widths[right])
        offsets = run_offsets(min_widths)
        xor_words = np.zeros(offsets[-1], np.uint64)
        for side in (left, right):
            pair_idx = run_ids(self.widths[side])
            word_idx = concat_ranges(0, self.widths[side])
            folded_idx = offsets[pair_idx] + (word_idx & (min_widths[pair_idx] - 1))
            np.bitwise_xor.at(
                xor_words,
                folded_idx,
                self._words[self._starts[side][pair_idx] + word_idx],
            )
        return np.diff(run_offsets(np.bitwise_count(xor_words))[offsets])


def _candidates(
    rows: pa.RecordBatch, threshold: Fraction, reach: int
) -> Iterator[Columns]:
    """Yield up to ``reach`` candidates per probe row (flagged by ``asks``), preferring small bitmap distances.

    Candidates are earlier rows in the same tile that pass all filters.
    """
    rows = rows.take(
        np.argsort(
            rows["tile"].to_numpy().astype(np.int64) << 32 | rows["size"].to_numpy()
        )
    )
    column_names = ("tile", "size", *POSITION_COLUMNS, "position")
    tile, size, doc, spot, position = (
        rows[name].to_numpy().astype(np.int64) for name in column_names
    )
    bitmaps = _Bitmaps(rows["bitmap"])
    suffix_size = size - position
    overlap_ratio = threshold / (1 + threshold)

    # The length filter and the probe-side positional filter narrow the candidates to a contiguous range of rows.
    tile_base = run_ids(run_lengths(tile)) << 32
    max_size = suffix_size * overlap_ratio.denominator // overlap_ratio.numerator - size
    range_start = np.searchsorted(
        tile_base + size, tile_base + _ceil_multiply(size, threshold)
    )
    range_length = (
        np.searchsorted(tile_base + size, tile_base + max_size, "right") - range_start
    )
    # The distance between similar sets is at most the sum of their slacks. This check is cheapest, so it runs first.
    slack = np.minimum(_ceil_multiply(size, 1 - 2 * overlap_ratio), 64).astype(np.uint8)

    def filter_pairs(probe: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        within_slack = np.flatnonzero(
            bitmaps.rough_distance(probe, candidate) <= slack[probe] + slack[candidate]
        )
        probe = probe[within_slack]
        candidate = candidate[within_slack]
        total_size = size[probe] + size[candidate]
        min_overlap = _ceil_multiply(total_size, overlap_ratio)
        passed = (suffix_size[candidate] >= min_overlap) & (
            bitmaps.rough_distance(probe, candidate) <= total_size - 2 * min_overlap
        )
        probe = probe[passed]
        candidate = candidate[passed]
        max_distance = (total_size - 2 * min_overlap)[passed]
        is_earlier = np.where(
            doc[candidate] == doc[probe],
            spot[candidate] < spot[probe],
            doc[candidate] < doc[probe],
        )
        probe = probe[is_earlier]
        candidate = candidate[is_earlier]
        max_distance = max_distance[is_earlier]
        distance = bitmaps.distance(probe, candidate)
        return np.stack([probe, distance, candidate])[:, distance <= max_distance]

    pair_cost = 1 + bitmaps.widths // 4
    pairs = [np.zeros((3, 0), np.int64)]
    counts = np.zeros(len(rows), np.int64)
    active = np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False))
    scanned = 0
    stride = 16
    while len(
        active := active[(range_length[active] > scanned) & (counts[active] <= reach)]
    ):
        scan_lengths = np.minimum(range_length[active] - scanned, stride)
        for chunk in slices_by_weight(
            scan_lengths * pair_cost[active], _PAIRS_PER_BATCH
        ):
            candidate_idx = concat_ranges(
                range_start[active[chunk]] + scanned, scan_lengths[chunk]
            )
            pairs.append(
                filter_pairs(
                    np.repeat(active[chunk], scan_lengths[chunk]), candidate_idx
                )
            )
            np.add.at(counts, pairs[-1][0], 1)
        scanned, stride = scanned + stride, 2 * stride

    pairs = np.concatenate(pairs, axis=1)
    probe, distance, candidate = pairs[
        :, np.lexsort(pairs[::-1])[concat_ranges(0, counts) < reach]
    ]
    yield doc[probe], spot[probe], distance, doc[candidate], spot[candidate], counts[
        probe
    ] > reach


def _build_entry_blocks(
    batches: Batches, slots: pa.Table, bundles: int
) -> Iterator[Columns]:
    """Pack entries into blocks, assigning each to one slice of its token and setting ``cut`` if there are several."""
    slices_by_slot = np.ones(_SLOTS, np.uint32)
    slices_by_slot[slots["slot"].to_numpy()] = slots["slices"].to_numpy()
    for sets in map(pa.concat_batches, itertools.batched(batches, _BATCHES_PER_CHUNK)):
        doc, spot, size = (
            sets[name].to_numpy() for name in (*POSITION_COLUMNS, "size")
        )
        words = from_binary_array(sets["bitmap"], np.uint64)
        widths = _bitmap_widths(size)
        word_offsets = run_offsets(widths)
        prefix_sizes = pc.list_value_length(sets["prefix"]).to_numpy()
        tile = np.array(sets["prefix"].flatten())
        set_idx = run_ids(prefix_sizes)
        position = concat_ranges(0, prefix_sizes)

        slice_counts = slices_by_slot.take(tile & (_SLOTS - 1))
        is_split = slice_counts > 1
        salts = mix64_in_place(
            mix64_in_place(doc[set_idx[is_split]].view(np.uint64))
            + (spot[set_idx[is_split]] ^ tile[is_split]).view(np.uint64)
        )
        tile[is_split] ^= mix64_in_place(salts % slice_counts[is_split]).astype(
            np.int32
        )

        bundle = tile.view(np.uint32) % bundles
        order = np.argsort(bundle)
        entry_bytes = (_ENTRY_DTYPE.itemsize + words.itemsize * widths)[set_idx[order]]
        for chunk in slices_by_weight(entry_bytes, _BUNDLE_BYTES):
            entry_idx = order[chunk]
            chunk_set_idx = set_idx[order[chunk]]
            fields = [
                doc[chunk_set_idx],
                spot[chunk_set_idx],
                tile[entry_idx],
                size[chunk_set_idx],
                position[entry_idx],
                is_split[entry_idx],
            ]
            block_lengths = run_lengths(
                bundle[entry_idx] + run_offsets(entry_bytes[chunk])[:-1] // _BLOCK_BYTES
            )
            block_starts = run_offsets(block_lengths)[:-1]
            yield (
                bundle[entry_idx[block_starts]].astype(np.int64),
                to_binary_array(
                    np.asarray(np.rec.fromarrays(fields, _ENTRY_DTYPE)), block_lengths
                ),
                to_binary_array(
                    words[
                        concat_ranges(
                            word_offsets[chunk_set_idx], widths[chunk_set_idx]
                        )
                    ],
                    np.add.reduceat(widths[chunk_set_idx], block_starts),
                ),
            )


def _search_blocks(blocks: pa.RecordBatch, threshold: Fraction) -> Iterator[Columns]:
    """Find up to one candidate per entry in complete bundles, marking entries of split tokens as unfinished."""
    blocks_per_bundle = run_lengths(blocks["bundle"].to_numpy())
    bundle_offsets = run_offsets(blocks_per_bundle)
    for chunk in slices_by_weight(blocks_per_bundle, _BUNDLE_BYTES // _BLOCK_BYTES):
        chunk_blocks = blocks[bundle_offsets[chunk.start] : bundle_offsets[chunk.stop]]
        entries = from_binary_array(chunk_blocks["entries"], _ENTRY_DTYPE)
        columns = {name: entries[name].copy() for name in _ENTRY_DTYPE.names}
        bitmaps = to_binary_array(
            from_binary_array(chunk_blocks["bitmaps"], np.uint64),
            _bitmap_widths(columns["size"]),
        )
        rows = pa.record_batch(
            {**columns, "bitmap": bitmaps, "asks": np.ones(len(entries), bool)}
        )
        yield from _candidates(rows, threshold, reach=1)
        split_rows = rows.filter(rows["cut"])
        nulls = pa.nulls(len(split_rows), pa.int64())
        yield split_rows["doc"], split_rows["spot"], nulls, nulls, nulls, split_rows[
            "cut"
        ]


def _first_pass(sets: DataFrame, crowded: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidates for all sets, searching only each entry's own slice."""
    slot = F.col("token").bitwiseAND(_SLOTS - 1).alias("slot")
    slots = crowded.groupBy(slot).agg(F.max("slices").alias("slices")).toArrow()
    set_bytes = (F.col("size") * float(1 - threshold) + 1) * (
        F.length("bitmap") + _ENTRY_DTYPE.itemsize
    )
    num_bundles = max(
        _MIN_BUNDLES, int(sets.agg(F.sum(set_bytes)).first()[0] or 0) // _BUNDLE_BYTES
    )
    build_blocks = functools.partial(
        _build_entry_blocks, slots=slots, bundles=num_bundles
    )
    blocks = map_batches(sets.drop("rare_tokens"), build_blocks, _BLOCKS_SCHEMA)
    return map_groups(
        blocks,
        "bundle",
        functools.partial(_search_blocks, threshold=threshold),
        _CANDIDATES_SCHEMA,
    )


def _explode_prefix_tokens(sets: DataFrame, crowded: DataFrame) -> DataFrame:
    """Return one row per prefix token, with the token's slice count (``slices``) and the row's assigned ``slice``."""
    entries = sets.select(
        *POSITION_COLUMNS,
        "size",
        "bitmap",
        F.posexplode("prefix").alias("position", "token"),
    )
    entries = entries.join(crowded, "token", "left").fillna({"slices": 1})
    return entries.withColumn(
        "slice", F.pmod(F.hash("token", *POSITION_COLUMNS), "slices")
    )


def _build_expanded_tiles(
    entries: DataFrame,
    probe_entries: DataFrame,
    threshold: Fraction,
    reach: int,
    slice_rows: int,
) -> DataFrame:
    """Build tiles of bounded size that pair each probe entry with up to ``reach`` slices of its token."""
    slice_offset = F.explode(
        F.sequence(F.lit(0), F.least("slices", F.lit(reach)).cast("int") - 1)
    )
    probes = probe_entries.withColumn("step", slice_offset).withColumn(
        "slice", (F.col("slice") + F.col("step")) % F.col("slices")
    )
    probes = keep(
        probes.withColumn("bucket", F.xxhash64("token", "slice")).drop("slices"),
        "visits",
    )
    probes = with_slice_count(probes, "bucket", slice_rows)
    probes = probes.withColumns(
        {
            "tile": F.hash("bucket", F.pmod(F.hash(*POSITION_COLUMNS), "slices")),
            "asks": F.lit(True),
        }
    )
    min_sizes = probes.groupBy("bucket", "tile").agg(F.min("size").alias("smallest"))
    candidates = entries.withColumn("bucket", F.xxhash64("token", "slice")).join(
        materialize_join_side(min_sizes, "visited"), "bucket"
    )
    # Avoid shuffling entries that fail the length or positional filter for every probe in the tile.
    numerator, denominator = threshold.as_integer_ratio()
    candidates = candidates.filter(f"size * {denominator}L >= smallest * {numerator}L")
    candidates = candidates.filter(
        f"(size - position) * {numerator + denominator}L >= (size + smallest) * {numerator}L"
    )
    return probes.unionByName(
        candidates.withColumn("asks", F.lit(False)), allowMissingColumns=True
    )


def _run_expanded_search(
    entries: DataFrame,
    probe_entries: DataFrame,
    threshold: Fraction,
    reach: int,
    slice_rows: int,
) -> DataFrame:
    """Find candidates in up to ``reach`` slices per probe entry, marking entries with more slices as unfinished."""
    tiles = _build_expanded_tiles(entries, probe_entries, threshold, reach, slice_rows)
    tiles = tiles.select(
        "tile", *POSITION_COLUMNS, "size", "position", "bitmap", "asks"
    )
    candidates = map_groups(
        tiles,
        "tile",
        functools.partial(_candidates, threshold=threshold, reach=reach),
        _CANDIDATES_SCHEMA,
    )
    unfinished = probe_entries.filter(F.col("slices") > reach).select(
        *POSITION_COLUMNS, F.lit(True).alias("unfinished")
    )
    return candidates.unionByName(unfinished, allowMissingColumns=True)


def find_near_duplicate_sets(
    sets: DataFrame,
    threshold: Fraction,
    verify: Callable[[DataFrame], DataFrame],
    slice_rows: int,
) -> DataFrame:
    """Return the ``POSITION_COLUMNS`` of each set that is similar to an earlier one.

    ``sets`` must be a materialized table of distinct sets. ``verify`` receives materialized pairs
    (doc, spot, earlier_doc, earlier_spot) and returns those that actually meet the threshold. Sets that share a prefix
    token are split into slices of about ``slice_rows`` rows. The result is backed by tables in the caller's scratch
    space.
    """
    frequent_tokens = sets.select(
        F.explode(F.slice("prefix", F.col("rare_tokens") + 1, F.size("prefix"))).alias(
            "token"
        )
    )
    skewed_tokens = find_skewed_buckets(frequent_tokens, "token", slice_rows)
    candidates, reach, matches = _first_pass(sets, skewed_tokens, threshold), 1, []

    while True:
        candidate = F.when(
            F.col("distance").isNotNull(),
            F.struct("distance", "earlier_doc", "earlier_spot"),
        )
        ranked_candidates = F.sort_array(F.collect_set(candidate))
        candidates_by_set = candidates.groupBy(*POSITION_COLUMNS)
        unfinished = (F.max("unfinished") | (F.size(ranked_candidates) > reach)).alias(
            "unfinished"
        )
        candidates_by_set = keep(
            candidates_by_set.agg(
                F.filter(ranked_candidates, lambda _, rank: rank < reach).alias(
                    "partners"
                ),
                unfinished,
            ),
            "tried",
        )

        pairs = candidates_by_set.select(*POSITION_COLUMNS, F.inline("partners")).drop(
            "distance"
        )
        matches.append(
            keep(verify(pairs).select(*POSITION_COLUMNS).distinct(), "matches")
        )
        unresolved = keep(
            candidates_by_set.filter("unfinished")
            .select(*POSITION_COLUMNS)
            .join(matches[-1], POSITION_COLUMNS, "left_anti"),
            "unsettled",
        )
        if not (num_unresolved := unresolved.count()):
            return functools.reduce(DataFrame.union, matches)
        probe_entries = keep(
            _explode_prefix_tokens(
                sets.join(
                    broadcast_if_small(unresolved, num_unresolved),
                    POSITION_COLUMNS,
                    "left_semi",
                ),
                skewed_tokens,
            ),
            "asking",
        )
        reach *= _SEARCH_RANGE_GROWTH
        candidates = _run_expanded_search(
            _explode_prefix_tokens(sets, skewed_tokens),
            probe_entries,
            threshold,
            reach,
            slice_rows,
        )
