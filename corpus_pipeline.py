"""Five-stage pipeline that turns raw documents into packed training sequences, materializing each stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``labels`` and
``benchmark``. All but the last preserve their input columns, regardless of column names. Every stage treats null text
as empty, processes text without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.line_dedup import deduplicate_document_lines
from riskframe.llm.quality import drop_low_quality
from riskframe.llm.queries import (
    LINE_SIMILARITY,
    MAX_BIT_DISTANCE,
    SCORE_THRESHOLD,
    SHINGLE_WORDS,
    read_corpus_table,
    train_quality_classifier,
    pack_for_training,
)
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.llm.tables import scratch_space
from riskframe.session import get_spark
from riskframe.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop low-quality rows. Keep all rows if there are no labels."""
    return drop_low_quality(
        docs,
        train_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels")),
        SCORE_THRESHOLD,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, then documents with no lines left. Duplicate rows get the same result."""
    return deduplicate_document_lines(docs, LINE_SIMILARITY, length_column="n_chars")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning one row per segment with its token ids and sequence position."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the first ``num_stages`` stages, deleting each intermediate output once the next is written."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    with scratch_space(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir), name
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet to the shared directory for the next to read."""
    return _run_stages(len(STAGES), spark, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    spark = get_spark()
    if files.exists(spark, arguments.output):
        parser.error(f"{arguments.output} already exists")
    with scratch_space(spark):
        run(spark, arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
