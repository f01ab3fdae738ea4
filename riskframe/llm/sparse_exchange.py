"""Distributed exchange clustering over a full vocabulary (based on Uszkoreit and Brants, 2008).

Bigram counts are stored in a sparse table, where each row holds all neighbour counts for one bucket of vocabulary
units. Tasks find each unit's best move using the small class bigram matrix, and only the moves and that matrix are
collected to the driver.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    run_offsets,
    run_lengths,
)
from riskframe.llm.word_classes import MIN_GAIN, log_likelihood, move_gains
from riskframe.sources.parquet import keep

_MIN_TOKENS_PER_LOT = 1 << 15
_MAX_TOKENS_PER_LOT = 1 << 20
_CELLS_PER_BATCH = 1 << 20
_UNITS_PER_BATCH = 1 << 10
_DIRECTIONS = ("after", "ahead")
_BUCKETS_SCHEMA = "lot int, after binary, ahead binary"

Counts = tuple[np.ndarray, np.ndarray]


def _compress_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress ascending cell ids and their counts. Deltas and counts are small, so byte planes compress well."""
    columns = np.diff(cells, prepend=0), counts
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        column.view(np.uint8)[byte::8]
        for column, n in zip(columns, widths, strict=True)
        for byte in range(n)
    ]
    payload = pa.compress(
        b"".join(plane.copy().data for plane in planes), "zstd", asbytes=True
    )
    return np.array([len(cells), *widths], np.uint32).tobytes() + payload


def _decompress_counts(compressed: bytes) -> Counts:
    header = np.frombuffer(compressed, np.uint32, 3)
    size, *widths = header.tolist()
    payload = pa.decompress(compressed[header.nbytes :], size * sum(widths), "zstd")
    planes = iter(np.frombuffer(payload, np.uint8).reshape(sum(widths), size))
    columns = np.zeros((2, size), np.int64)
    for column, width in zip(columns, widths, strict=True):
        for byte in range(width):
            column.view(np.uint8)[byte::8] = next(planes)
    return np.cumsum(columns[0], out=columns[0]), columns[1]


def _sum_counts(partial_counts: list[Counts]) -> Counts:
    cells, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(cells)
    run_starts = run_offsets(run_lengths(cells[order]))[:-1]
    return cells[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _merge_buckets(batches: Batches) -> Iterator[Columns]:
    for bucket, rows in itertools.groupby(_iter_rows(batches), lambda row: row["lot"]):
        partial_counts, buffered_cells = {direction: [] for direction in _DIRECTIONS}, 0
        for row in rows:
            for direction in _DIRECTIONS:
                partial_counts[direction].append(_decompress_counts(row[direction]))
                buffered_cells += len(partial_counts[direction][-1][0])
            if buffered_cells > _CELLS_PER_BATCH:
                partial_counts, buffered_cells = {
                    direction: [_sum_counts(partial_counts[direction])]
                    for direction in _DIRECTIONS
                }, 0
        yield [bucket], *(
            [_compress_counts(*_sum_counts(partial_counts[direction]))]
            for direction in _DIRECTIONS
        )


@dataclasses.dataclass(frozen=True)
class SparseBigrams:
    """Sparse bigram counts in a materialized ``table`` with one row per bucket; ``lots`` is the number of buckets.

    Unit u has local index u // lots in bucket u % lots. A cell id packs the local index into the high bits and a
    neighbour id into the low ``bits`` bits. The ``after`` column holds successors and ``ahead`` holds predecessors.
    Self-transitions use the vocabulary size as a sentinel neighbour id.
    """

    table: DataFrame
    lots: int
    bits: int

    def _scan(
        self,
        directions: Iterable[str],
        membership: np.ndarray,
        num_classes: int,
        func: Callable,
        schema: str,
    ) -> list[np.ndarray]:
        """Apply ``func`` to each partition's buckets and collect the resulting columns.

        Each bucket is a tuple of its id, its units' classes and, per direction, its cells' local indices, neighbour
        classes and counts. Self-transitions use the sentinel class ``num_classes``.
        """
        sc = self.table.sparkSession.sparkContext
        num_buckets = self.lots
        bits = self.bits
        membership_bc = sc.broadcast(
            np.append(membership, num_classes).astype(np.min_scalar_type(num_classes))
        )

        def decode_counts(
            compressed: bytes,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cells, counts = _decompress_counts(compressed)
            return (
                cells >> bits,
                membership_bc.value.take(cells & (1 << bits) - 1),
                counts,
            )

        def decode_bucket(row: dict) -> tuple:
            unit_classes = membership_bc.value[row["lot"] : -1 : num_buckets].astype(
                np.int64
            )
            return (
                row["lot"],
                unit_classes,
                *(decode_counts(row[direction]) for direction in directions),
            )

        def scan_partition(batches: Batches) -> Iterable[Columns]:
            return func(map(decode_bucket, _iter_rows(batches)))

        try:
            rows = self.table.select("lot", *directions).coalesce(sc.defaultParallelism)
            return [
                column.to_numpy()
                for column in map_batches(rows, scan_partition, schema)
                .toArrow()
                .columns
            ]
        finally:
            membership_bc.destroy()

    def class_bigrams(self, membership: np.ndarray, num_classes: int) -> np.ndarray:
        """Return the matrix of class-to-class bigram counts."""
        width = num_classes + 1

        def count_transitions(buckets: Iterable[tuple]) -> Iterator[Columns]:
            cell_counts = np.zeros(num_classes * width, np.int64)
            for _, unit_classes, (local_idx, next_class, counts) in buckets:
                np.add.at(
                    cell_counts,
                    (unit_classes * width).take(local_idx) + next_class,
                    counts,
                )
            nonzero_cells = np.flatnonzero(cell_counts)
            yield nonzero_cells, cell_counts[nonzero_cells]

        cells, counts = self._scan(
            ["after"], membership, num_classes, count_transitions, "cell int, uses long"
        )
        transitions = (
            np.bincount(cells, counts, num_classes * width)
            .reshape(num_classes, width)
            .astype(float)
        )
        return transitions[:, :-1] + np.diag(transitions[:, -1])

    def best_moves(
        self, membership: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the units whose move alone would improve the likelihood, sorted by id, and their best classes."""
        num_buckets = self.lots
        num_classes = len(transitions)
        width = len(transitions) + 1

        def build_context_counts(
            sparse_counts: tuple, start: int, size: int
        ) -> np.ndarray:
            rows = slice(*np.searchsorted(sparse_counts[0], [start, start + size]))
            local_idx, neighbour_class, counts = (
                column[rows] for column in sparse_counts
            )
            return np.bincount(
                (local_idx - start) * width + neighbour_class, counts, size * width
            ).reshape(size, width)

        def propose_moves(buckets: Iterable[tuple]) -> Iterator[Columns]:
            for bucket, unit_classes, *neighbour_counts in buckets:
                for start in range(0, len(unit_classes), _UNITS_PER_BATCH):
                    current_classes = unit_classes[start : start + _UNITS_PER_BATCH]
                    next_counts, prev_counts = (
                        build_context_counts(sparse_counts, start, len(current_classes))
                        for sparse_counts in neighbour_counts
                    )
                    gains = move_gains(
                        transitions,
                        current_classes,
                        next_counts[:, :-1],
                        prev_counts[:, :-1],
                        next_counts[:, -1],
                    )
                    improving_idx = np.flatnonzero(gains.max(axis=1) > MIN_GAIN)
                    yield (start + improving_idx) * num_buckets + bucket, gains[
                        improving_idx
                    ].argmax(axis=1)

        units, targets = self._scan(
            _DIRECTIONS, membership, num_classes, propose_moves, "unit long, target int"
        )
        order = np.argsort(units)
        return units[order], targets[order]

    def exchange(
        self, membership: np.ndarray, num_classes: int, max_sweeps: int = 12
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exchange clustering and return the class assignments and class bigram counts.

        Stops when no unit moves or after ``max_sweeps`` sweeps. Each sweep finds the best move for every unit. Moving
        neighbours simultaneously can make them oscillate between classes, so after the first sweep a seeded random
        half of the moves is deferred. Class bigrams are then recounted, and the set of moves is halved until the
        likelihood improves.
        """
        transitions = self.class_bigrams(membership, num_classes)
        rng = np.random.default_rng(0)
        for sweep in range(max_sweeps):
            units, targets = self.best_moves(membership, transitions)
            selected = rng.permutation(len(units))[:: 2 if sweep else 1]
            while len(selected):
                new_membership = membership.copy()
                new_membership[units[selected]] = targets[selected]
                new_transitions = self.class_bigrams(new_membership, num_classes)
                if log_likelihood(new_transitions) > log_likelihood(transitions):
                    membership = new_membership
                    transitions = new_transitions
                    break
                selected = selected[1::2]
            if not len(selected):
                break
        return membership, transitions


def count_bigrams(
    texts: DataFrame,
    to_sequences: Callable[[Batches], Iterable[np.ndarray]],
    num_units: int,
    num_tokens: int,
) -> SparseBigrams:
    """Count and materialize all bigrams in the cyclic unit id sequences produced by ``to_sequences``.

    ``num_tokens`` is the total length of those sequences.
    """
    num_buckets = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-num_tokens // _MAX_TOKENS_PER_LOT),
    )
    num_buckets, bits = (
        min(num_buckets, 1 + num_tokens // _MIN_TOKENS_PER_LOT, num_units),
        num_units.bit_length(),
    )
    cell_bits = bits + (num_units // num_buckets).bit_length()

    def count_by_bucket(units: np.ndarray, neighbours: np.ndarray) -> list[bytes]:
        local_idx, bucket = np.divmod(units.astype(np.int64), num_buckets)
        cells = np.sort(
            bucket << cell_bits
            | local_idx << bits
            | np.where(units == neighbours, num_units, neighbours)
        )
        counts = run_lengths(cells)
        cells = cells[run_offsets(counts)[:-1]]
        offsets = np.searchsorted(cells, np.arange(num_buckets + 1) << cell_bits)
        cells &= (1 << cell_bits) - 1
        return [
            _compress_counts(cells[start:stop], counts[start:stop])
            for start, stop in itertools.pairwise(offsets)
        ]

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for sequence in to_sequences(batches):
            previous = np.roll(sequence, 1)
            yield np.arange(num_buckets), count_by_bucket(
                previous, sequence
            ), count_by_bucket(sequence, previous)

    partial_counts = (
        map_batches(texts, count_partition, _BUCKETS_SCHEMA)
        .repartition("lot")
        .sortWithinPartitions("lot")
    )
    return SparseBigrams(
        keep(map_batches(partial_counts, _merge_buckets, _BUCKETS_SCHEMA), "bigrams"),
        num_buckets,
        bits,
    )
