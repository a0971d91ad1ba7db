import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowkeep.llm.anchors import split_into_segments
from rowkeep.llm.batches import flatten_texts
from rowkeep.llm.burrows_wheeler import merge_bwts, build_bwt
from rowkeep.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    with_conflicting_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=14
).map(b"".join)
byte_string_lists = st.lists(
    repetitive_bytes | st.binary(max_size=30), min_size=1, max_size=5
)


def flat(texts):
    return flatten_texts(pa.array(texts, pa.binary()))


def reference_substring_dedup(texts, window):
    """Return the removed spans and remaining bytes of each text, processing the texts in order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append((spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()))
    return results


def get_spans_and_bytes(row):
    return [list(span) for span in row.removed_spans], bytes(row.kept_bytes)


@settings(deadline=None)
@given(byte_string_lists)
def test_bwt_matches_naive_suffix_sort(texts):
    suffixes = sorted(
        (text[start:], text_index, text[start - 1] + 1 if start else 0)
        for text_index, text in enumerate(texts)
        for start in range(len(text) + 1)
    )
    assert build_bwt(*flat(texts)).last.tolist() == [
        prev_symbol for _, _, prev_symbol in suffixes
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(byte_string_lists, min_size=1, max_size=4), st.integers(1, 60))
def test_merged_bwt_intervals_group_duplicate_windows(shards, window):
    expected = {}
    for text_index, text in enumerate(text for shard in shards for text in shard):
        for start in range(len(text) - window + 1):
            expected.setdefault(text[start : start + window], set()).add(
                (text_index, start)
            )
    actual = {}
    for interval, *position in zip(
        *merge_bwts([build_bwt(*flat(shard)) for shard in shards], window), strict=True
    ):
        actual.setdefault(interval, set()).add(tuple(position))
    assert list(actual.values()) == [
        positions for _, positions in sorted(expected.items()) if len(positions) > 1
    ]


@pytest.mark.parametrize(("window", "anchor"), [(100, 32), (20, 3), (9, 9), (1, 1)])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor
):
    long_text = make_text(1, 9000).encode()
    texts = [long_text, b"", b"short", b"a" * 700, long_text[77:], b"abc" * 300]
    anchor_by_window, positions = {}, []
    for text_index, offset, num_windows, segment_anchor, may_repeat in zip(
        *split_into_segments(*flat(texts), window, anchor), strict=True
    ):
        distinct_windows = {
            texts[text_index][start : start + window]
            for start in range(offset, offset + num_windows)
        }
        assert all(
            anchor_by_window.setdefault(content, segment_anchor) == segment_anchor
            for content in distinct_windows
        )
        assert may_repeat or len(distinct_windows) == num_windows
        positions += [
            (text_index, start) for start in range(offset, offset + num_windows)
        ]
    assert positions == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (100, {}),
        (100, {"crowded_segments": 2, "group_segments": 30}),
        (12, {"crowded_segments": 9}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, window, options):
    rng = random.Random(2)
    passage = make_text(0, 120)
    long_text = make_text(1, 30_000)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 1000,
        "é😀" * 200,
        long_text,
        long_text[:90_000] + "!" + long_text[90_000:],
    ]
    for seed in range(2, 60):
        start = rng.randrange(30)
        texts.append(
            make_text(seed, 30)
            + passage[start : start + rng.randint(80, 130)]
            + make_text(100 + seed, 30)
        )
    texts += [passage] * 40 + [f"{passage} {passage}"]
    result_df = remove_duplicate_substrings(
        make_docs(spark, enumerate(texts)), window_bytes=window, **options
    ).orderBy("doc_id")
    assert [
        get_spans_and_bytes(row) for row in result_df.collect()
    ] == reference_substring_dedup(texts, window)


def test_handles_edge_cases(spark):
    text = make_text(1, 50)
    other_text = make_text(2, 70)
    rows = [
        (-1, text),
        (-1, text),
        (None, text),
        (2, text),
        (2, other_text),
        (3, text[:60]),
        (4, text[60:120]),
    ]
    result_rows = remove_duplicate_substrings(
        with_conflicting_columns(make_docs(spark, rows), "removed_spans", "kept_bytes")
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        fully_removed = ([[0, len(text.encode())]], b"")
        assert get_spans_and_bytes(row) == (
            fully_removed
            if (row.doc_id, row.text) == (2, text)
            else ([], row.text.encode())
        )
    assert_input_columns_preserved(result_rows)
