"""Harmonic bin packing of tokenized documents into fixed-capacity sequences (Lee and Lee, 1985).

A piece longer than 1/(j + 1) of the capacity and at most 1/j of it belongs to size class j, and a sequence of that
class holds exactly j pieces. Placing a piece therefore requires no search and no coordination between workers.
"""

from __future__ import annotations

import dataclasses
import itertools
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import Batches, Columns, map_batches, iter_text_chunks
from riskframe.llm.tables import broadcast_if_small
from riskframe.llm.text import valid_utf8_text
from riskframe.llm.tokenizing import Encoder
from riskframe.sources.parquet import keep

ID_BYTES = 4

_CHUNK_BYTES = 8 << 20
_PIECES_PER_BATCH = 2048
_PIECES_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    """A slice of a document's token ids, from ``start`` (inclusive) to ``stop`` (exclusive)."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    stop: int


@dataclasses.dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents into pieces and packs them into sequences.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        classes: Number of size classes. The last class holds all pieces of at most ``capacity / classes`` tokens.
        max_padding: Maximum fraction of its slot that a piece may leave empty. A piece over this limit is split to fill
            a slot of the next class, and the remainder is packed the same way. At 1, only the capacity forces a split.
    """

    capacity: int = 2048
    classes: int = 32
    max_padding: float = 0.04

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "capacity must be positive, classes at least 2, and max_padding from 0 to 1"
            )

    def cut(self, num_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document of ``num_tokens`` tokens."""
        while num_tokens:
            length = min(num_tokens, self.capacity)
            size_class = self.capacity // length
            if size_class < self.classes and length < (1 - self.max_padding) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield length
            num_tokens -= length

    def pack(
        self, documents: Iterable[tuple[int | None, np.ndarray]]
    ) -> Iterator[list[Piece]]:
        """Pack documents into sequences, keeping one open sequence per size class.

        The last class has no fixed piece count. Its pieces, followed by those left in incomplete sequences, are
        concatenated and split at sequence boundaries.
        """
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        mixed_sequence: list[Piece] = []
        remaining_capacity = self.capacity

        def append_to_mixed(piece: Piece) -> Iterator[list[Piece]]:
            nonlocal mixed_sequence, remaining_capacity
            if piece.stop - piece.start >= remaining_capacity:
                yield [
                    *mixed_sequence,
                    piece._replace(stop=piece.start + remaining_capacity),
                ]
                piece, mixed_sequence, remaining_capacity = (
                    piece._replace(start=piece.start + remaining_capacity),
                    [],
                    self.capacity,
                )
            if piece.stop > piece.start:
                mixed_sequence.append(piece)
                remaining_capacity -= piece.stop - piece.start

        for doc_id, token_ids in documents:
            for start, stop in itertools.pairwise(
                itertools.accumulate(self.cut(len(token_ids)), initial=0)
            ):
                piece, size_class = Piece(
                    doc_id, token_ids, start, stop
                ), self.capacity // (stop - start)
                if size_class >= self.classes:
                    yield from append_to_mixed(piece)
                else:
                    open_sequences[size_class].append(piece)
                    if len(open_sequences[size_class]) == size_class:
                        yield open_sequences.pop(size_class)
        for piece in itertools.chain.from_iterable(open_sequences.values()):
            yield from append_to_mixed(piece)
        if mixed_sequence:
            yield mixed_sequence


def _salt_duplicate_rows(duplicates: DataFrame) -> DataFrame:
    """Salt ``draw`` so each duplicate gets its own hash. Rows are counted, then exploded back out in two stages."""
    counts = (
        duplicates.groupBy("id", "text", "draw")
        .count()
        .withColumn("run", F.ceil(F.sqrt("count")))
    )
    runs = counts.selectExpr(
        "*", "explode(sequence(0, count - 1, run)) AS start"
    ).repartition("draw", "start")
    copies = runs.selectExpr(
        "*", "explode(sequence(start, least(start + run, count) - 1)) AS copy"
    )
    return copies.select("id", "text", F.xxhash64("draw", "copy").alias("draw"))


def assign_buckets(texts: DataFrame, lot_bytes: int) -> DataFrame:
    """Add a row hash (``draw``) and a bucket id (``lot``) to each (id, text) row, targeting ``lot_bytes`` per bucket.

    Duplicate rows share a bucket unless their total size exceeds ``lot_bytes``, in which case they are salted.
    """
    hashed = texts.withColumn("draw", F.xxhash64("id", "text"))
    key_stats = hashed.groupBy("draw").agg(
        F.count("*").alias("copies"), F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > lot_bytes)
    total_bytes, num_skewed_keys = key_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_skewed)
    ).first()
    if num_skewed_keys:
        skewed_keys = broadcast_if_small(
            keep(key_stats.filter(is_skewed).select("draw"), "repeated_rows"),
            num_skewed_keys,
        )
        salted = _salt_duplicate_rows(hashed.join(skewed_keys, "draw", "left_semi"))
        hashed = hashed.join(skewed_keys, "draw", "left_anti").unionByName(salted)
    return hashed.withColumn("lot", F.pmod("draw", F.lit(1 + total_bytes // lot_bytes)))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
    id_column: str = "doc_id",
    text_column: str = "text",
    lot_bytes: int = 1 << 20,
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and pack the tokens into sequences.

    Returns one row per piece: the document id, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``offset`` within the sequence ``sequence_id``, and ``token_ids`` as little-endian unsigned 32-bit integers.

    Documents are hashed into buckets of about ``lot_bytes`` of text, which are packed independently. The result
    therefore depends only on the rows, not on the file layout or cluster. Sequence ids have gaps between buckets.
    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are each packed. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = np.array([end_id], "<u4")

    def tokenize(batches: Batches) -> Iterator[tuple[int, int | None, np.ndarray]]:
        encoder = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids = encoder.encode(chunk["text"])
            yield from zip(
                chunk["lot"].to_pylist(),
                chunk["id"].to_pylist(),
                token_ids,
                strict=True,
            )

    def iter_piece_rows(batches: Batches) -> Iterator[tuple]:
        for bucket_id, bucket_docs in itertools.groupby(
            tokenize(batches), operator.itemgetter(0)
        ):
            sequences = packer.pack(
                (doc_id, np.concatenate([token_ids, end_token]))
                for _, doc_id, token_ids in bucket_docs
            )
            for sequence_id, sequence in enumerate(sequences, bucket_id << 32):
                offset = 0
                for doc_id, token_ids, start, stop in sequence:
                    yield doc_id, start, stop - start, len(
                        token_ids
                    ), sequence_id, offset, token_ids[start:stop].tobytes()
                    offset += stop - start

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(zip(*rows, strict=True))
            for rows in itertools.batched(iter_piece_rows(batches), _PIECES_PER_BATCH)
        )

    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        valid_utf8_text(text_column).alias("text"),
    )
    sorted_texts = (
        assign_buckets(texts, lot_bytes)
        .repartition("lot")
        .sortWithinPartitions("lot", "draw", "id")
    )
    return map_batches(sorted_texts, pack_partition, _PIECES_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``, with ``token_ids`` padded to ``capacity`` and the piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("token_ids"),
        F.col("parts.length").alias("lengths"),
    )
