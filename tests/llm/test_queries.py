"""Tests for the report queries and the pipeline, run against the sample corpus and an empty corpus."""

import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowkeep.llm import queries
from rowkeep.llm.frames import save
from rowkeep.llm.tables import read_table
from tests.llm.support import make_docs, with_conflicting_columns
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support.compare import assert_rows, collect_row_counts, read_stored_rows

ALL_QUERIES = [
    queries.query_common_lines,
    queries.query_repeated_substrings,
    queries.query_near_duplicates,
    queries.query_similar_embeddings,
    queries.query_source_mix,
    queries.query_pii,
    queries.query_exact_duplicates,
    queries.query_packed_sequences,
    queries.query_languages,
    queries.query_quality_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def documents(sample_dir):
    return sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.query_common_lines, queries.COMMON_LINES_SQL),
        (queries.query_exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["common lines", "exact copies"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(query(spark, sample_dir), connection.sql(statement).fetchall())


def test_repeated_substrings_match_brute_force(spark, sample_dir, documents):
    reference_results = reference_substring_dedup(
        [row["text"] for row in documents], 100
    )
    expected = []
    for row, (spans, kept_bytes) in zip(documents, reference_results, strict=True):
        num_bytes = len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.query_repeated_substrings(spark, sample_dir), expected)


def test_pii_query_matches_reference_regexes(spark, sample_dir, documents):
    expected = []
    for row in documents:
        spans = reference_pii_spans(row["text"])
        serialized_spans, entity_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        counts = (
            entity_counts[entity_type]
            for entity_type in ("email", "ip", "card", "phone")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(queries.query_pii(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "prediction", "table", "truth", "fold"),
    [
        (queries.query_languages, "lang_pred", "documents", "lang", (2, 4)),
        (queries.query_quality_scores, "predicted", "labels", "quality", (1, 3)),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, prediction, table, truth, fold):
    labels = {row["doc_id"]: row[truth] for row in read_stored_rows(sample_dir, table)}
    result_rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in result_rows
    )
    is_correct = [
        row[prediction] == labels[row.doc_id]
        for row in result_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_empty_result(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_applies_and_handles_edge_cases(
    spark, sample_dir, documents
):
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    long_texts = [
        row["text"]
        for row in documents
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 3000
    ]
    reversed_texts = [" ".join(reversed(text.split(" "))) for text in long_texts]
    injected = {
        -1: reversed_texts[0],
        -2: reversed_texts[0],
        -3: reversed_texts[1] + " tail",
        -4: reversed_texts[1],
        -5: reversed_texts[2],
        -6: "\n".join(reversed_texts),
        None: reversed_texts[3],
    }
    # Add deliberately corrupted synthetic text, plus null and empty text.
    injected |= {-7: reversed_texts[4].replace(" ", "$$$ "), -8: None, -9: ""}
    injected_df = make_docs(spark, [*injected.items(), (-5, reversed_texts[2])])
    docs = read_table(spark, sample_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    stage_dfs = [with_conflicting_columns(docs, "kept", "score", "copies", "original")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], sample_dir)))

    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_row_counts(df) for df in stage_dfs[:-1]
    )
    assert (
        raw > filtered > exact_deduped > near_deduped
        and set(near_deduped) > set(mixed)
        and max(mixed.values()) in (2, 3)
    )
    assert Counter(
        row[0] for row in near_deduped.elements() if injected.get(row[0])
    ) == Counter([-1, -4, -5, -6, None])
    assert collect_row_counts(stage_dfs[-1].filter("piece = 0"), "doc_id") == Counter(
        row[:1] for row in mixed.elements()
    )


def test_readme_examples_run(spark, sample_dir):
    namespace = {"spark": spark, "corpus": sample_dir}
    readme = Path(queries.__file__).with_name("README.md").read_text()
    exec("".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    assert not any(
        namespace[name].isEmpty()
        for name in ("good", "distinct", "without_boilerplate", "masked", "sequences")
    )
