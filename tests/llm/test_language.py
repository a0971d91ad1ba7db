import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowkeep.llm.batches import flatten_texts
from rowkeep.llm.language import (
    SuffixAutomaton,
    count_phrases,
    identify_languages,
    train_language_models,
    to_lanes,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    make_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages that share an alphabet.
SYLLABLES = {
    "aa": ("ta", "ri", "no", "ke", "su"),
    "bb": ("tir", "ona", "ek", "us", "ra"),
    "cc": ("kri", "sto", "eu", "an"),
}


def reference_match_phrases(text, training_text):
    phrase_count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in training_text
        )
        phrase_count, text = phrase_count + 1, text[max(match_length, 1) :]
    return phrase_count


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1, max_size=4),
)
def test_count_phrases_uses_greedy_longest_match(training_text, texts):
    lanes, _ = to_lanes(*flatten_texts(pa.array(texts)))
    phrase_counts = count_phrases(
        lanes, *SuffixAutomaton.of(training_text.encode()).parser()
    )
    assert phrase_counts.tolist() == [
        reference_match_phrases(text, training_text) for text in texts
    ]


def test_identifies_held_out_texts_with_imbalanced_training_data(spark):
    def make_rows(first_id, doc_counts, num_words):
        langs = [lang for lang, count in doc_counts.items() for _ in range(count)]
        indexed_langs = enumerate(langs, first_id)
        return [
            (doc_id, make_text(doc_id, num_words, syllables=SYLLABLES[lang]), lang)
            for doc_id, lang in indexed_langs
        ]

    training_rows = make_rows(0, {"aa": 900, "bb": 40, "cc": 2}, 80)
    training_rows += [(None, "t", "tiny"), (1, None, "none"), (2, "ta ri", None)]
    automata = train_language_models(make_docs(spark, training_rows, SCHEMA))
    assert sorted(automata) == ["aa", "bb", "cc", "tiny"]
    mostly_bb = f"{make_text(1, 3000, syllables=SYLLABLES['aa'])} {make_text(2, 100_000, syllables=SYLLABLES['bb']).upper()}"
    held_out_rows = [
        *make_rows(1000, dict.fromkeys(SYLLABLES, 50), 12),
        (None, mostly_bb, "bb"),
    ]
    result_df = identify_languages(make_docs(spark, held_out_rows, SCHEMA), automata)
    assert_rows(
        result_df,
        [(lang, True) for _, _, lang in held_out_rows],
        "lang_pred",
        "lang_pred = lang AND score > 0.9",
    )


def test_handles_edge_cases(spark):
    identical_models = dict.fromkeys(["yy", "xx"], SuffixAutomaton.of(b"same text"))
    docs = make_docs(
        spark, [(1, None), (2, ""), (3, "12 — 😀"), (4, "text"), (4, "text"), (5, "字")]
    )
    result_df = identify_languages(
        with_conflicting_columns(docs, "score"), identical_models
    )
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "xx", 0.5),
        (4, "xx", 0.5),
        (5, "xx", 0.5),
    ]
    assert_rows(result_df, expected, "doc_id", "lang_pred", "score")
    assert_input_columns_preserved(result_df.collect())
    assert_rows(identify_languages(docs, {}), [("und", 0.0)] * 6, "lang_pred", "score")
