"""SimHash near-duplicate detection using a grid join on the per-segment bit counts of fingerprints.

Counting the set bits in each segment maps a fingerprint to a point. Flipping a bit moves that point by one step along
one axis, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance.

The range join for radius r uses r + 1 staggered grids, and each boundary between adjacent counts belongs to exactly one
grid. A path of r steps crosses at most r boundaries, so two points within the radius share a cell in at least one grid.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    Columns,
    map_groups,
    map_texts,
    run_ids,
    slices_by_weight,
    concat_ranges,
    run_lengths,
)
from riskframe.llm.components import connected_components, union_sets
from riskframe.llm.tables import (
    KEY_COLUMNS,
    document_key,
    skew_join,
    scratch_space,
    with_document_key,
)
from riskframe.llm.text import valid_utf8_text
from riskframe.llm.tiles import assign_tiles
from riskframe.sources.parquet import keep

BITS = 64
HASH_SEED = 42

_PAIRS_PER_BATCH = 1 << 19


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        return np.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()], np.int64
        )

    return map_texts(valid_utf8_text(text).cast("binary"), compute_fingerprints, "long")


def segment_counts(fingerprints: Column, num_segments: int) -> Column:
    """Map a fingerprint to a point by replacing each segment with its unary-encoded count of set bits.

    Each bit of the result indicates which side of one boundary the point lies on, so the Manhattan distance between
    two points equals the Hamming distance between their encodings.
    """
    width = BITS // num_segments
    point = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    for start in range(0, BITS, width):
        count = F.bit_count(
            F.shiftrightunsigned(fingerprints, start).bitwiseAND((1 << width) - 1)
        )
        point = point.bitwiseOR(
            F.shiftleft(F.call_function("shiftleft", one, count) - 1, start)
        )
    return point


def staggered_grids(
    num_segments: int, radius: int, num_points: int, cell_rows: int
) -> list[int]:
    """Build grids, as boundary bitmasks, such that any two points within ``radius`` share a cell in at least one.

    Two points in the same cell can only differ at boundaries their grid does not use. Those boundaries are split
    recursively into finer grids while a random point is expected to share a cell with more than ``cell_rows`` others.
    """
    width = BITS // num_segments
    cdf = list(
        itertools.accumulate(
            math.comb(width, count) / 2**width for count in range(width)
        )
    )
    same_side_probs = [prob**2 + (1 - prob) ** 2 for prob in cdf]

    def refine(used: list[int], unused: list[int]) -> Iterator[int]:
        expected_neighbours = num_points * math.prod(
            same_side_probs[boundary % width] for boundary in used
        )
        if len(unused) <= radius or (used and expected_neighbours <= cell_rows):
            yield sum(1 << boundary for boundary in used)
            return
        for offset in range(radius + 1):
            selected = unused[offset :: radius + 1]
            yield from refine(
                used + selected,
                [boundary for boundary in unused if boundary not in selected],
            )

    boundaries = [
        (axis + count) % num_segments * width + count
        for count in range(width)
        for axis in range(num_segments)
    ]
    return (
        np.array(sorted(set(refine([], boundaries))), np.uint64).view(np.int64).tolist()
    )


def _spanning_edges(rows: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    """Compare fingerprints within each tile and yield only the edges needed to connect each component."""
    rows = rows.sort_by(
        [("tile", "ascending"), ("side", "ascending"), ("fingerprint", "ascending")]
    )
    tile, side, points, fingerprints = (
        rows[name].to_numpy() for name in ("tile", "side", "point", "fingerprint")
    )
    tile_side_key = 3 * run_ids(run_lengths(tile)) + side
    roots = np.arange(len(rows))
    candidate_starts = np.where(
        side == 0, roots + 1, np.searchsorted(tile_side_key, tile_side_key, "right")
    )
    candidate_counts = np.searchsorted(tile, tile, "right") - candidate_starts

    for chunk in slices_by_weight(candidate_counts, _PAIRS_PER_BATCH):
        left = chunk.start + run_ids(candidate_counts[chunk])
        right = concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        for codes in (points, fingerprints):
            within_radius = (
                np.bitwise_count((codes[left] ^ codes[right]).view(np.uint64)) <= radius
            )
            left = left[within_radius]
            right = right[within_radius]
        union_sets(roots, left, right)
    is_non_root = fingerprints != fingerprints[roots]
    yield fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_segments: int = 32,
    slice_rows: int = 1024,
) -> DataFrame:
    """Add a ``root`` column holding the smallest fingerprint in each row's connected component.

    The input must be a materialized table of distinct ``fingerprint`` values. Two fingerprints are connected if they
    differ in at most ``max_distance`` bits. The result is exact regardless of ``num_segments``; more segments give a
    tighter bound and sparser cells. Cells with more than ``slice_rows`` fingerprints are compared in tiles. The result
    is backed by tables in the caller's scratch space.
    """
    if num_segments < 2 or BITS % num_segments or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16, 32 or 64, and max_distance may not be negative"
        )
    grids = staggered_grids(
        num_segments, max_distance, fingerprints.count(), slice_rows
    )
    points = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint"), num_segments).alias("point")
    )
    grid_points = points.withColumn("grid", F.explode(F.lit(grids).cast("array<long>")))
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    tiles = assign_tiles(
        grid_points.select(*points.columns, cell.alias("cell")),
        "cell",
        "fingerprint",
        slice_rows,
    )
    find_edges = functools.partial(_spanning_edges, radius=max_distance)
    edges = map_groups(tiles.drop("cell"), "tile", find_edges, "one long, other long")
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _materialize_fingerprints(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    """Materialize each row's ``fingerprint`` with a ``member`` struct holding its document key and id."""
    member = F.struct(
        *document_key(id_column, text_column), F.col(id_column).cast("long").alias("id")
    )
    fingerprints = documents.select(
        member.alias("member"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return keep(fingerprints, "fingerprints")


def _assign_component_roots(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` member, row count (``copies``) and component ``root``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("first"), F.count("*").alias("copies")
    )
    return fingerprint_components(keep(distinct, "distinct_fingerprints"), radius)


def _component_representatives(components: DataFrame) -> DataFrame:
    """Return each component's smallest member (``leader``) and distinct fingerprint count (``copies``)."""
    return components.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("copies")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, :func:`fingerprint` and ``component_id``, the smallest id in its connected component.

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits, so all null and empty texts
    share a group. Duplicate rows are preserved. Rows with a null id are matched as usual; a group with only null ids
    has a null ``component_id``. Texts are not truncated, and other columns are ignored. Empty input produces empty
    output.
    """
    with scratch_space(documents.sparkSession) as materialize_result:
        fingerprints = _materialize_fingerprints(
            documents, id_column, text_column, shingle_words
        )
        components = keep(
            _assign_component_roots(fingerprints, max_distance), "rooted_fingerprints"
        )
        fingerprint_counts = components.select(
            "root", "fingerprint", F.col("copies").alias("rows")
        )
        representatives = skew_join(
            fingerprint_counts,
            keep(_component_representatives(components), "leaders"),
            ["root"],
        )
        representatives = keep(
            representatives.select(
                "fingerprint", "leader", F.col("rows").alias("copies")
            ),
            "led_fingerprints",
        )
        rows = skew_join(fingerprints, representatives, ["fingerprint"])
        ids = F.col("member.id").alias(id_column)
        return materialize_result(
            rows.select(ids, "fingerprint", F.col("leader.id").alias("component_id")),
            "near_copies",
        )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    with scratch_space(documents.sparkSession) as materialize_result:
        components = _assign_component_roots(
            _materialize_fingerprints(documents, id_column, text_column, shingle_words),
            max_distance,
        )
        representatives = materialize_result(
            _component_representatives(components).select(
                "leader.doc", "leader.digest"
            ),
            "kept",
        )
    keyed = with_document_key(documents, id_column, text_column)
    return (
        keyed.dropDuplicates(KEY_COLUMNS)
        .join(representatives, KEY_COLUMNS, "left_semi")
        .select("row.*")
    )
