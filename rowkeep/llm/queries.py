"""Report queries that run each operator on a corpus directory with production settings, hashing long outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from rowkeep.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    tokens,
)
from rowkeep.llm.frames import save, text_or_empty
from rowkeep.llm.tables import in_fold, read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def query_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of lines dropped for appearing in 3 or more documents, and a hash of the rest."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, sf_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def query_repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of bytes removed as repeats of earlier 100-byte substrings, and a hash of the rest."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), window_bytes=100
    )
    removed_bytes = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def query_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and an alignment similarity of at least 0.8."""
    docs = read_table(spark, sf_dir, "documents")
    return near_dedup.find_near_duplicates(docs, shingle_words=5, threshold=0.8).select(
        "doc_id", "class_id", "kept"
    )


def query_similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's count of same-label neighbors at cosine similarity >= 0.98, and its connected component."""
    linked = embedding_dedup.find_similar_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98
    )
    return linked.select("vec_id", "n_links", "component_id", "kept", "audited_recall")


def query_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = save(docs.select("doc_id", "source", mixing.word_count().alias("size")))
    mixed = mixing.mix_sources(
        sizes, SOURCE_WEIGHTS, col("size"), budget_share=1.0, max_copies=3
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def query_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of its email, IP address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
    return pii.detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def query_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty("text"), 256)
    )
    return exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def query_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in a 4,096-token training sequence, and a checksum of its token ids."""
    pieces = tokenize_with_checksums(read_table(spark, sf_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces and add `ids_crc32`. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    pieces = tokens.tokenize_documents(
        docs, path, piece_tokens=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def query_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language. A quarter of the documents are held out from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(2, 4))
    models = language.train_language_models(docs.filter("NOT held_out"))
    return language.identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def query_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality. A third of the labels are held out from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(1, 3))
    model = quality.train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )
