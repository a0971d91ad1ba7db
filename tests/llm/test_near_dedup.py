import random
from bisect import bisect_left
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowkeep.llm import components
from rowkeep.llm.frames import save
from rowkeep.llm.near_dedup import find_near_duplicates
from rowkeep.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    count_banded_matches,
    word_kmers,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    find_connected_components,
    with_conflicting_columns,
    make_words,
)
from tests.support.compare import assert_rows


def lcs_length(left, right):
    positions, tails = {}, []
    for position, item in reversed(list(enumerate(right))):
        positions.setdefault(item, []).append(position)
    for position in (position for item in left for position in positions.get(item, ())):
        length = bisect_left(tails, position)
        tails[length : length + 1] = [position]
    return len(tails)


def is_similar(left, right):
    matches = lcs_length(left, right)
    return Fraction(matches, len(left) + len(right) - matches) >= Fraction(4, 5)


def reference_near_dedup(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if is_similar(*(shingles[doc_id] for doc_id in pair))
    ]
    return find_connected_components(range(len(texts)), edges).items()


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = make_words(
            rng.random(), rng.randint(0, 1)
        )
    return edited


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 700), st.sampled_from([3, 40, 10_000]))
def test_banded_alignment_matches_full_alignment(seed, size, alphabet_size):
    rng = np.random.default_rng(seed)
    left = rng.integers(alphabet_size, size=size)
    right = np.where(rng.random(size) < rng.random() / 8, -1, left)
    right = np.roll(right, rng.integers(size // 8 + 1))[rng.integers(size // 10 + 1) :]
    assert count_banded_matches(left, right, size) == lcs_length(left, right)
    assert are_similar(left.view(np.uint64), right.view(np.uint64), 0.8) == is_similar(
        left, right
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [make_text(seed, 200) for seed in range(20)]
    texts = [
        " ".join(sequence)
        for sequence in (blocks, [*blocks, "tail"], blocks[::-1], blocks * 3)
    ]
    base_sketch, *variant_sketches = (
        OrderMinHash(200, 3).sketch(kmers) for kmers in word_kmers(pa.array(texts), 5)
    )
    extended, reordered, repeated = (
        np.mean(base_sketch == sketch) for sketch in variant_sketches
    )
    assert extended > 0.95 and reordered < 0.1 and repeated < 0.1


@pytest.mark.parametrize("tile_texts", [256, 8])
def test_clusters_match_all_pairs_reference(spark, tile_texts):
    rng = random.Random(3)
    base_words = make_words(0, 120)
    edit_chain = [make_words(1, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(base_words, rng.randint(0, 6), rng) for _ in range(120)
    ]
    shared_prefix_docs = [
        [*base_words[:60], *make_words(seed, rng.randint(3, 30))]
        for seed in range(10, 50)
    ]
    texts = [
        " ".join(words)
        for words in (
            *edit_chain,
            *variants,
            *shared_prefix_docs,
            [*base_words[60:], *base_words[:60]],
        )
    ]
    texts += [
        None,
        "",
        " \n",
        "two words",
        "Two  WORDS",
        "two other words",
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_docs(spark, enumerate(texts)), tile_texts=tile_texts
    )
    assert_rows(result_df, reference_near_dedup(texts), "doc_id", "class_id")


def test_handles_edge_cases(spark):
    long_doc = make_words(1, 100_000)
    near_duplicate = apply_random_edits(long_doc, 500, random.Random(1))
    shared_prefix_doc = [*long_doc[:60_000], *make_words(2, 40_000)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in (
            (1, long_doc),
            (2, near_duplicate),
            (3, shared_prefix_doc),
        )
    ]
    rows += [(4, "a b"), (4, "a b"), (5, "a b"), (5, "c"), (6, "c"), (None, "a b")]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_docs(spark, rows), "class_id", "kept")
    )
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        *[(4, 4, True), (5, 4, False)] * 2,
        (6, 4, False),
    ]
    assert_rows(
        result_df, [*expected, (None, None, True)], "doc_id", "class_id", "kept"
    )
    assert_input_columns_preserved(result_df.collect())


def test_finds_connected_components_across_partitions(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 10)
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((999, node) for node in nodes[100:]),
        (nodes[70], nodes[70]),
    ]
    expected = [
        pair
        for pair in find_connected_components([*nodes, 999], edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        components.connected_components(
            make_docs(spark, edges, components.EDGE_SCHEMA), save
        ),
        expected,
    )
