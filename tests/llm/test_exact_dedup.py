import random

import pytest

from rowkeep.llm import exact_dedup
from rowkeep.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text or "", []).append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "bucket_bits", [0, 24], ids=["every hash collides", "ordinary hashes"]
)
def test_groups_documents_by_exact_text_match(spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(exact_dedup, "_BUCKET_BITS", bucket_bits)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé", [9, 1], k=rng.randint(0, 12))) for _ in range(600)
    ]
    texts += ["a hot text"] * 300 + ["a hot test", "a hot", None]
    result_df = find_exact_duplicates(make_docs(spark, enumerate(texts)), block_bytes=3)
    assert_rows(result_df, reference_exact_dedup(texts), *RESULT_COLUMNS)


def test_long_texts_are_compared_in_full(spark):
    long_text = make_text(1, 200_000)
    texts = [
        long_text,
        long_text + " ",
        long_text[:-1] + "!",
        long_text,
        long_text.upper(),
        None,
        "",
    ]
    result_df = find_exact_duplicates(
        make_docs(spark, enumerate(texts)), block_bytes=1 << 16
    )
    assert_rows(result_df, reference_exact_dedup(texts), *RESULT_COLUMNS)
    assert not uses_python_udf(result_df)


def test_handles_edge_cases(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (-5, "b")]
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_docs(spark, rows), "kept", "KEEP_ID")
    )
    expected = [
        (1, 2, 2, False),
        (1, 2, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (None, None, 1, True),
    ]
    assert_rows(result_df, [*expected, (-5, 1, 2, False)], *RESULT_COLUMNS)
    assert_input_columns_preserved(result_df.collect())
