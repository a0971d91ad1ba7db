import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from rowkeep.llm import tokens
from rowkeep.llm.packing import assemble_sequences, best_fit, pack_bins, pack_pieces
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    with_conflicting_columns,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_decreasing(lengths, capacity):
    return best_fit(
        sorted(range(len(lengths)), key=lambda item: -lengths[item]), lengths, capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=60))
def test_packing_is_valid_and_no_worse_than_best_fit_decreasing(lengths):
    bins = pack_bins(lengths, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert all(
        sum(lengths[item] for item in bin_items) <= 50 or len(bin_items) == 1
        for bin_items in bins
    )
    assert len(bins) <= len(best_fit_decreasing(lengths, 50))


def test_swaps_reduce_bin_count_below_best_fit_decreasing():
    assert (
        len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)),
        len(pack_bins([4, 4, 3, 3, 3, 3], 10)),
    ) == (3, 2)
    lengths = np.random.default_rng(1).integers(800, 1900, 3000).tolist()
    assert (
        len(pack_bins(lengths, 4096))
        < 1.02 * sum(lengths) / 4096
        < 0.98 * len(best_fit_decreasing(lengths, 4096))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("joins_words", [False, True])
def test_encoder_ids_match_tokenizer(monkeypatch, name, joins_words):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    if joins_words:
        tokenizer.normalizer = normalizers.Replace(" ", "")
    encoder = tokens.Encoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *" \n\t.,!'sAéΣİ7😀\0\u0301\u00a0\u2003\u0085\u0338",
        " the",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(doc_id, make_text(doc_id, doc_id % 40)) for doc_id in range(300)]
    rows += [
        (300, make_text(0, 20_000)),
        (301, None),
        (302, "a " * 63),
        (303, "a " * 64),
        (None, "no id"),
        rows[7],
    ]
    pieces_df = tokens.tokenize_documents(
        make_docs(spark, rows), tokenizer_path(), piece_tokens=64, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 64, group_pieces=500)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ]

    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    total_tokens = sum(len(piece[3]) for piece in expected)
    assert (
        max(map(len, sequences.values())) <= 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= 1.01 * total_tokens / 64


def test_handles_edge_cases(spark):
    pieces_df = with_conflicting_columns(
        make_docs(spark, [(None,), (5,), (5,), (99,)], "length int"), "offset", "piece"
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert sorted((row.length or 0, row.sequence_id) for row in packed_rows) == [
        (0, 1),
        (5, 1),
        (5, 1),
        (99, 0),
    ]
    assert_input_columns_preserved(packed_rows)
