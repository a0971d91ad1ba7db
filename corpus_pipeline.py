"""Turn raw documents into packed training sequences: quality filtering, deduplication, source mixing and packing.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes all rows of `docs`. All
stages but the last preserve the input columns, regardless of their names. Empty input yields empty output, null text
is treated as an empty string, and rows with a null id are never treated as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rowkeep.llm import exact_dedup, mixing, near_dedup, packing, quality
from rowkeep.llm.frames import save, temporary_checkpoints
from rowkeep.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, tokenize_with_checksums
from rowkeep.llm.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rejected rows. Without labels, keep all rows."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_select_with_original_row(docs, "text"), model)
        .filter("predicted = 1")
        .select("original.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id, even if that row is itself duplicated."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return (
        near_dedup.find_near_duplicates(
            _select_with_original_row(docs, "doc_id", "text")
        )
        .filter("kept")
        .select("original.*")
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents (at most 3x) so that each source's share of words matches its weight."""
    mixed_df = mixing.mix_sources(
        _select_with_original_row(docs, "doc_id", "text", "source"),
        SOURCE_WEIGHTS,
        mixing.word_count(),
    )
    return mixing.explode_copies(mixed_df).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk of each input row, with its `ids` and its position in a training sequence."""
    return packing.pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", resample_by_source_weight),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_checkpoints(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return save(final_stage(spark, docs, sf_dir))


def _select_with_original_row(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns, plus the full row as an `original` struct so added columns cannot overwrite it."""
    return docs.select(*required_columns, struct("*").alias("original"))
