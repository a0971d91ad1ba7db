import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowkeep.llm.boosting import Booster
from rowkeep.llm.quality import train_quality_model, score_quality
from rowkeep.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_statistics_match_expected_values():
    text_stats, empty_stats = compute_text_statistics(
        pa.array(["Go on, go on\nGo on, go on\n12 $$.", ""])
    )
    expected = {
        "bytes": 32,
        "upper_case_share": 2 / 32,
        "symbol_share": 2 / 32,
        "words": 10,
        "distinct_word_share": 0.6,
        "top_triple_share": 2 / 8,
        "lines": 3,
        "closed_line_share": 1 / 3,
        "top_line_share": 2 / 3,
    }
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any()


@settings(deadline=None)
@given(st.lists(st.text("ab é.\n", max_size=30), min_size=1, max_size=6))
def test_statistics_are_independent_of_batching(texts):
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)


def test_booster_learns_feature_interaction_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 5))
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)
    model = Booster().fit(features[:4000], (labels ^ (rng.random(6000) < 0.05))[:4000])
    assert np.mean((model.predict(features[4000:]) >= 0.5) == labels[4000:]) > 0.97


def test_classifies_held_out_clean_and_corrupted_text(spark):
    # Deliberately corrupt synthetic text to create low-quality examples.
    corruptions = (
        lambda text: text.replace(" ", "$$$ "),
        str.upper,
        lambda text: text[:25] * 30,
    )
    rows = [
        (doc_id, make_text(doc_id, 40 + doc_id % 200), int(doc_id % 5 > 0))
        for doc_id in range(900)
    ]
    docs = make_docs(
        spark,
        [
            (doc_id, text if is_clean else corruptions[doc_id % 3](text))
            for doc_id, text, is_clean in rows
        ],
    )
    model = train_quality_model(
        docs,
        make_docs(spark, [row[::2] for row in rows[:600]], LABEL_SCHEMA),
        max_examples=300,
    )
    held_out_df = score_quality(docs, model).filter("doc_id >= 600")
    assert_rows(held_out_df, [row[::2] for row in rows[600:]], "doc_id", "predicted")


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, make_text(1, 300_000)),
    ]
    docs = with_conflicting_columns(make_docs(spark, rows), "score", "label", "quality")
    labels_df = make_docs(
        spark,
        [(1, 0), (2, None), (None, 1), (3, 1), (3, 1), (4, 7), (9, 1)],
        LABEL_SCHEMA,
    )
    scored_rows = score_quality(docs, train_quality_model(docs, labels_df)).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(rows)
        and 0 <= scores[1] == scores[2] < 0.5 < scores[3] <= 1
    )
    assert_input_columns_preserved(scored_rows)
    assert_rows(
        score_quality(docs, train_quality_model(docs, labels_df.limit(0))),
        [(0.5, 1)] * 6,
        "score",
        "predicted",
    )
