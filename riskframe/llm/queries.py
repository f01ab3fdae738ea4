"""Queries that run the operators with production parameters over the full tables in a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.embedding_dedup import near_duplicate_vectors
from riskframe.llm.language_model import fit_language_model
from riskframe.llm.line_dedup import remove_duplicate_lines
from riskframe.llm.packing import HarmonicPacker, pack_documents
from riskframe.llm.quality import QualityModel, fit_quality_model
from riskframe.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from riskframe.llm.simhash import near_duplicate_groups
from riskframe.llm.tables import scratch_space
from riskframe.llm.toxicity import fit_toxicity_model
from riskframe.llm.training import sample_examples

SCORE_THRESHOLD = 0.3
MIN_COSINE = 0.98
LINE_SIMILARITY = 0.8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout set, meaning its id hashes to ``fold`` or is null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(True),
    )


def _predictions(documents: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out 20% of the labels."""
    return fit_quality_model(
        sample_examples(documents, labels.filter(~held_out(5, 0)), "quality")
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's quality."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    model = train_quality_classifier(
        documents, read_corpus_table(spark, corpus_dir, "labels")
    )
    return _predictions(documents, held_out(5, 0), model.score("text"))


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 25% of the labels from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = held_out(4, 2)
    examples = sample_examples(
        documents,
        read_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out),
        "toxic",
    )
    return _predictions(
        documents, is_held_out, fit_toxicity_model(examples).score("text")
    )


def document_log_probabilities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a class-based language model, holding out 10% of the documents from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = held_out(10, 0)
    with scratch_space(spark) as materialize_result:
        model = fit_language_model(documents.filter(~is_held_out))
        scores = materialize_result(model.score(documents), "log_probabilities")
    count_columns = (
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return near_duplicate_vectors(
        read_corpus_table(spark, corpus_dir, "embeddings"),
        MIN_COSINE,
        group_column="label",
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate lines removed, plus counts of kept and removed lines."""
    documents = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    return remove_duplicate_lines(documents, LINE_SIMILARITY).select(
        "row.*", "lines_kept", "lines_removed"
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "row.doc_id", "contaminated", "item_ids", "edits"
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, returning one row per piece.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        documents, tokenizer_file, END_ID, HarmonicPacker(SEQUENCE_TOKENS)
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents and return the pieces with a checksum in place of their token ids."""
    pieces = pack_for_training(read_corpus_table(spark, corpus_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    groups = near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after resharding to ``SHARDS + 1``."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    digests = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", size, checksum
    )
    assignments = assign_shards(
        digests, "doc_id", equal_shard_weights(SHARDS), ties=["size", "text_crc32"]
    )
    shard_after_resharding = shard_for_key(
        "record.doc_id", equal_shard_weights(SHARDS + 1)
    ).alias("grown_shard")
    return assignments.select(
        "record.*", F.lit("key").alias("law"), "shard", "slot", shard_after_resharding
    )
