import random

import pytest
from pyspark.sql.functions import col, expr

from rowkeep.llm.mixing import mix_sources, explode_copies, word_count
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SCHEMA = "doc_id long, source string, tokens long"


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    doc_counts = {"a": 30, "B": 900, "hot": 6000, "é": 400, "z": 5, None: 700}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(0, 99)) for doc_id, source in enumerate(sources)
    ]
    return make_docs(spark, rows, SCHEMA)


def reference_token_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        tokens_per_weight = (budget - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if weights[source] * tokens_per_weight > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * tokens_per_weight
                for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets


def get_copy_counts(mixed_df):
    return dict(mixed_df.select("doc_id", "copies").collect())


def test_sampled_tokens_are_within_half_a_document_of_source_target(docs):
    mixed_df = mix_sources(docs, (5, 2, 1), col("tokens"))
    agg_exprs = (
        "sum(tokens) size",
        "sum(tokens * copies) taken",
        "max(copies) most",
        "min(copies) fewest",
    )
    source_stats = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    weights = {"B": 5, "a": 2, "hot": 1, "z": 5, "é": 2, None: 1}
    targets = reference_token_targets(
        {row.source: row.size for row in source_stats}, weights
    )
    assert {row.source: row.target for row in source_stats} == pytest.approx(targets)
    for row in source_stats:
        assert row.source_size == row.size and abs(row.taken - row.target) <= 50
        assert row.most <= min(row.fewest + 1, 3)
    assert not uses_python_udf(mixed_df)


def test_sampling_is_deterministic_and_monotonic_in_budget(docs):
    weights = {"hot": 1, "B": 1, None: 0.5}
    small_sample, repartitioned_sample, large_sample = (
        get_copy_counts(mix_sources(df, weights, col("tokens"), budget_share=share))
        for df, share in ((docs, 0.1), (docs.repartition(7), 0.1), (docs, 0.4))
    )
    assert small_sample == repartitioned_sample != large_sample
    assert all(small_sample[doc_id] <= large_sample[doc_id] for doc_id in small_sample)
    assert not any(large_sample[doc_id] for doc_id in range(30))


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t", "empty"),
        (None, "a\u00a0b c", None),
        *[(3, "w " * 300_000, "x")] * 2,
    ]
    docs = with_conflicting_columns(
        make_docs(spark, rows, "doc_id long, text string, source string"),
        "copies",
        "target",
    )
    mixed_df = mix_sources(docs, (1,), word_count())
    expected = [
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (None, 2, 6.0, 3),
        *[(3, 600_000, 599_996.0, 1)] * 2,
    ]
    assert_rows(mixed_df, expected, "doc_id", "source_size", "target", "copies")
    assert_rows(
        explode_copies(mixed_df),
        [(None, 0), (None, 1), (None, 2), (3, 0), (3, 0)],
        "doc_id",
        "copy",
    )
    assert_input_columns_preserved(mixed_df.collect())
