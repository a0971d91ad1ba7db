"""Identify languages by Ziv-Merhav cross-parsing, an estimator of cross-entropy.

A text is greedily split into the longest phrases that occur in a language's training text, which a suffix automaton
finds in one transition per byte. The predicted language is the one that encodes the phrases in the fewest bits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    when,
)

from rowkeep.llm.batches import (
    make_byte_mask,
    flatten_texts,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from rowkeep.llm.frames import (
    Save,
    limit_arrow_batch_size,
    column,
    hash_fraction,
    temporary_checkpoints,
    text_or_empty,
)

UNDETERMINED = "und"
PASSAGE_CHARACTERS = 128
MAX_LANGUAGES = 512

_CHUNK_BYTES = 1 << 22
# Texts are split into lanes of this length for vectorized parsing. A lane boundary ends a phrase in every language.
_LANE_BYTES = 512
_TABLE_CACHE_BYTES = 1 << 27
_IS_LETTER = make_byte_mask([*string.ascii_letters.encode(), *range(0x80, 0x100)])


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton that accepts exactly the substrings of a training text.

    Attributes:
        edges: One (state, byte, next state) row per transition; state 0 is the initial state.
        phrase_bits: Bits needed to encode a phrase as an offset into the training text and a length. This makes phrase
            counts comparable across training texts of different sizes.
    """

    edges: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        ]
        return cls(
            np.array(edges, np.int32).reshape(-1, 3),
            math.log2((len(text) + 1) * _LANE_BYTES),
        )

    def parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-column lookup and a flat transition table in which a missing transition starts a new phrase.

        Each entry is twice the offset of the next state's row, plus 1 if a phrase starts. Column 0 is for bytes absent
        from the training text, each of which is its own phrase. Column 1 is for padding, which adds no phrases.
        """
        state, byte, target = self.edges.T
        alphabet = np.unique(byte)
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
        byte_to_column[0] = 1
        num_columns = len(alphabet) + 2
        fallback_row = np.ones(num_columns, np.int32)
        fallback_row[byte_to_column[byte[state == 0]]] += (
            2 * num_columns * target[state == 0]
        )
        fallback_row[1] = 0
        transition_table = np.tile(fallback_row, (target.max(initial=0) + 1, 1))
        transition_table[state, byte_to_column[byte]] = 2 * num_columns * target + (
            state == 0
        )
        return byte_to_column, transition_table.ravel()


def train_language_models(
    docs: DataFrame,
    *,
    passages: int = 512,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, SuffixAutomaton]:
    """Train one automaton per language on up to `passages` sampled passages of at most `PASSAGE_CHARACTERS` characters.

    The passages are distinct and are sampled by content hash from any position in about as many documents.
    Rows with a null language or no letters are ignored. If no rows remain, the result is empty.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    all_passages = regexp_extract_all(
        "text", lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), 0
    )
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        candidates = checkpoint(
            _sample_per_language(labelled_df, passages, checkpoint).select(
                "lang", explode(all_passages).alias("text")
            )
        )
        sampled_passages = F.slice(
            array_sort(collect_set(struct("draw", "text")))["text"], 1, passages
        )
        training_texts = (
            _sample_per_language(candidates, 2 * passages, checkpoint)
            .groupBy("lang")
            .agg(array_join(sampled_passages, " "))
            .collect()
        )
    return {
        lang: SuffixAutomaton.of(_normalize_texts(pa.array([text]))[0].tobytes())
        for lang, text in sorted(training_texts)
    }


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, checkpoint: Save
) -> DataFrame:
    """Sample about `sample_size` distinct texts per language. A threshold on the added `draw` hash avoids a sort."""
    hashed_df = labelled_df.withColumn("draw", hash_fraction("text", lit(sample_size)))
    counts = checkpoint(
        hashed_df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"No more than {MAX_LANGUAGES} languages can be learned")
    return hashed_df.join(broadcast(counts), "lang").filter(
        col("draw") * col("texts") < sample_size
    )


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton], *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and `score`, its probability among the trained languages by code length.

    The prediction uses the full text and no other column. Ties go to the language whose name sorts first. A text that
    is null or has no letters gets `und` with a score of 0, as does every text if `automata` is empty.
    """
    if not automata:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    limit_arrow_batch_size(docs.sparkSession)
    languages = sorted(automata)
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [vars(automata[lang]) for lang in languages]
    )

    @arrow_udf("struct<lang: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _CodeLengthScorer(
            [SuffixAutomaton(**fields) for fields in broadcast_automata.value]
        )
        for texts in batches:
            bits = np.hstack(
                [
                    scorer.measure(texts[chunk])
                    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
                ]
            )
            score = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            yield pa.StructArray.from_arrays(
                [pa.array(languages).take(bits.argmin(axis=0)), score],
                ["lang", "score"],
            )

    text = text_or_empty(text_col)
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    prediction = when(
        text.rlike(r"\p{L}"), predict_language(make_valid_utf8(text))
    ).otherwise(undetermined)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


class _CodeLengthScorer:
    """Scores texts against every language. Caches transition tables up to `_TABLE_CACHE_BYTES` and rebuilds the rest."""

    def __init__(self, automata: list[SuffixAutomaton]):
        self._automata = automata
        self._parsers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits for each language (row) and text (column)."""
        lanes, text_indices = to_lanes(*_normalize_texts(texts))
        bits = np.empty((len(self._automata), len(texts)))
        for i, automaton in enumerate(self._automata):
            parser = self._parsers.get(i) or automaton.parser()
            if (
                sum(table.nbytes for _, table in (*self._parsers.values(), parser))
                <= _TABLE_CACHE_BYTES
            ):
                self._parsers[i] = parser
            bits[i] = automaton.phrase_bits * np.bincount(
                text_indices, count_phrases(lanes, *parser), len(texts)
            )
        return bits


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse the separators between words to one space. Return the bytes and text offsets."""
    data, offsets = flatten_texts(pc.utf8_lower(texts))
    is_letter = _IS_LETTER[data]
    follows_letter = np.concatenate(([False], is_letter))
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    new_offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], new_offsets


def to_lanes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into zero-padded lanes. Return a matrix with one column per lane, and each lane's text index."""
    sizes = np.diff(offsets)
    lane_counts = -(-sizes // _LANE_BYTES)
    padded = np.zeros(lane_counts.sum() * _LANE_BYTES, np.uint8)
    padded[concat_ranges(sizes_to_offsets(lane_counts)[:-1] * _LANE_BYTES, sizes)] = (
        data
    )
    return np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T), np.repeat(
        np.arange(len(sizes)), lane_counts
    )


def count_phrases(
    lanes: np.ndarray, byte_to_column: np.ndarray, transition_table: np.ndarray
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each lane."""
    entries, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
    for current_bytes in lanes:
        entries = transition_table.take(
            (entries >> 1) + byte_to_column.take(current_bytes)
        )
        phrase_counts += entries & 1
    return phrase_counts
