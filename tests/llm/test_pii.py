"""PII detection tests. All addresses and card, account and phone numbers are synthetic or published test values."""

import random
import re

from rowkeep.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_valid_card_number(match):
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"@.+- _(😀\n07a", "1.2.", "255", "256", "0" * 12]
    fragments += ["a@b.c", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    result_df = detect_pii(
        make_docs(spark, enumerate(texts)), recognizers=HIGH_CONFIDENCE_RECOGNIZERS
    )
    spans = [
        [span[:3] for span in row.spans]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert spans == list(map(reference_pii_spans, texts))
    assert not uses_python_udf(result_df)


def test_additional_entity_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": "pay to <iban> now",
        "pay to GB83 WEST 1234 5698 7654 32 now": None,
        "Amex 3782 822463 10005": "Amex <short_card>",
        "Amex 3782 822463 10006": None,
        "part 3782 822463 10005": None,
        "Téléphone: (212) 555-0100.": "Téléphone: <local_phone>.",
        "call about order 212-555-0100": None,
        "SSN 123-45-6789": "SSN <ssn>",
        "SSN 000-45-6789": None,
        "\ufeff😀 ann@example.org\ufeff, +1 212 555 0100@example.org!": "\ufeff😀 <email>\ufeff, <phone>!",
    }
    result_df = detect_pii(make_docs(spark, enumerate(cases)))
    assert_rows(
        result_df,
        [(text, masked or text) for text, masked in cases.items()],
        "text",
        "masked_text",
    )


def test_context_adjusts_score_without_dropping_high_confidence_spans(spark):
    result_df = detect_pii(
        make_docs(
            spark, enumerate(["version 10.0.0.1", "at 10.0.0.1", "host 10.0.0.1"])
        )
    )
    penalized_score, base_score, boosted_score = (
        row.spans[0].score for row in result_df.orderBy("doc_id").collect()
    )
    assert penalized_score < base_score < boosted_score <= 1


def test_handles_edge_cases(spark):
    long_runs = "a" * 300_000 + " @ " + "7" * 300_000 + " x@y" + ".z" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, long_runs),
        (5, "é a@b.c " * 30_000),
    ]
    result_df = detect_pii(
        with_conflicting_columns(make_docs(spark, rows), "spans", "masked_text")
    )
    expected = [
        (1, 0, ""),
        (2, 0, ""),
        (None, 1, "<email>"),
        *[(3, 1, "<email>")] * 2,
        (4, 1, "7 <email>"),
    ]
    assert_rows(
        result_df,
        [*expected, (5, 30_000, " <email> ")],
        "doc_id",
        "size(spans)",
        "right(masked_text, 9)",
    )
    assert_input_columns_preserved(result_df.drop("spans", "masked_text").collect())
