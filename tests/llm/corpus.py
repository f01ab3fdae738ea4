"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "ven", "dor", "é", "üb", "ich", "pa")
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=length)
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "doc",
        "digest",
        "id",
        "score",
        "draw",
        "size",
        "label",
        "lines",
        "kept",
        "blank",
        "spot",
        "member",
    ),
    *(
        "fingerprint",
        "root",
        "node",
        "leader",
        "item_id",
        "edits",
        "contaminated",
        "lot",
        "start",
        "length",
        "offset",
    ),
    *(
        "shard",
        "slot",
        "record",
        "order",
        "index",
        "copy",
        "_slice",
        "word",
        "count",
        "part",
        "chosen",
        "with.dot",
    ),
)


def prose(draw: random.Random, words: int) -> str:
    """Generate random text with the given word count and a heavily skewed word distribution."""
    return " ".join(WORDS[int(len(WORDS) ** draw.random()) - 1] for _ in range(words))


def with_changed_words(draw: random.Random, text: str, changes: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``changes`` words replaced at random."""
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = prose(draw, 1)
    return " ".join(words)


def generate_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Generate null, empty, blank, special-character and very long texts, duplicate rows, and duplicate, null,
    negative and very large IDs."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 40)
    null_id_text = prose(rng, 30)
    long_text = "\n".join(" ".join(rng.choices(WORDS, k=100)) for _ in range(1500))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two WORDS É ß 😀\x00\x1c <|endoftext|>"),
        *[(6, duplicate_text)] * 3,
        (7, duplicate_text),
        (8, prose(rng, 25)),
        (8, prose(rng, 35)),
        *[(None, null_id_text)] * 2,
        (None, prose(rng, 20)),
        (None, None),
        (-9, prose(rng, 15)),
        (1 << 61, long_text),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding the conflicting columns if ``clashing`` is set."""
    documents = create_df(spark, "doc_id long, text string", rows)
    return with_conflicting_columns(documents) if clashing else documents


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column from ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def sample_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    rows = pq.read_table(
        f"{input_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
