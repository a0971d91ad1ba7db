"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rowkeep import storage
from rowkeep.llm.batches import (
    to_binary_array,
    make_byte_mask,
    flatten_texts,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from rowkeep.llm.frames import limit_arrow_batch_size, column, text_or_empty

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_CHUNK_BYTES = 1 << 21
_TOKENIZER_CALL_BYTES = 1 << 15
_REMEMBERED_BYTES = 1 << 24

_IS_LETTER = make_byte_mask(string.ascii_letters)
_IS_PUNCTUATION = make_byte_mask("!#$%&*,.:;?")
_PROBE_TEXT = " It's a  Café,\tisn't it?!\n\nYes: 12,345.6 $ (naïve) \r\n don't...end. some thing in to , ! . . "


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    piece_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row's text, append `end_id`, and split the ids into pieces of at most `piece_tokens` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only `end_id`. Every row is encoded, including duplicates
    and rows without an id. `tokenizer_path` is a Hugging Face `tokenizers` file and is only read on the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = storage.read_bytes(tokenizer_path).decode()
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][chunk]
                )
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    piece_tokens,
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // piece_tokens)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        sizes[doc_indices] - piece_indices * piece_tokens, piece_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * piece_tokens,
            "length": lengths,
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
            ),
        }
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word, producing the same ids several times faster.

    Caching requires that no token extends from a word into the following whitespace or punctuation. If the tokenizer
    fails this check on a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = self._ask(self._words)
        probe = pa.array([_PROBE_TEXT])
        self._keeps_words_apart = np.array_equal(
            self._by_word(probe)[0], self._ask(probe).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._keeps_words_apart:
            return self._by_word(texts)
        ids = self._ask(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ask(self, texts: pa.Array) -> pa.LargeListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        # Tokenizer output takes about 100x the memory of its input, so encode in small chunks.
        for chunk in iter_chunk_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = [
                text.decode(errors="replace")
                for text in texts[chunk].cast(pa.binary()).to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_texts(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _recall(self, distinct_words: pa.Array) -> pa.LargeListArray:
        """Look up token ids, encoding cache misses. A full cache keeps its earliest words, which tend to be common."""
        num_retained = np.searchsorted(
            flatten_texts(self._words)[1][1:], _REMEMBERED_BYTES
        )
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._ask(distinct_words.take(misses))]
        )
        return self._ids.take(cache_indices)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: between texts, at a space or newline after a visible character, and at punctuation after a letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    candidates = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40))
    is_boundary[candidates + 1] = (
        _IS_LETTER[data[candidates]] & _IS_PUNCTUATION[data[candidates + 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
