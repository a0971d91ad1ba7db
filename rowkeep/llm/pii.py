"""Detect and mask PII using only column expressions, so no data is shuffled or leaves the JVM.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums filter them, and context
words raise or lower their scores.
"""

from __future__ import annotations

import codecs
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rowkeep.llm.expressions import slices_outside_spans, let, prefix_scan
from rowkeep.llm.frames import text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    Attributes:
        kind: Entity type reported in the spans.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        confirms: Validator for a match. Invalid matches are dropped and their substrings are not retried.
        score: Base score of a valid match, before context adjustments.
        context: Words that raise the score when they appear near the match.
        sign: Cheap prefilter regex that every match contains, so most texts can skip the full search.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    sign: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN: with the first four characters moved last and letters mapped to 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: when(
        _digit_count_validator(min_digits, max_digits)(match),
        passes_luhn(_extract_digits(match)),
    )


def _is_valid_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)

# Entity types identifiable by format alone: they score at least 0.5 in any context. The possessive quantifiers and
# lookbehinds do not affect matches; they prevent quadratic time and deep recursion in Java's regex engine on long runs.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.75,
        ("address", "client", "host", "ip"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)

# IBANs, plus entity types prone to false positives, which reach 0.5 only near one of their context words.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        passes_mod97,
        0.65,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda match: ~_extract_digits(match).rlike("^[01]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.3,
        ("social security", "ssn"),
    ),
)


def detect_pii(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `spans`, the PII matches scoring at least `min_score`, and `masked_text`, with each replaced by `<kind>`.

    A span has `kind`, `start`, `end` (0-based code point offsets, end exclusive) and `score`. Spans are ordered by
    recognizer, then by start. Spans of different kinds may overlap, and are then masked together with the first one's
    tag. Each row is processed independently, regardless of its other columns; null or empty texts have no spans.
    """
    text = text_or_empty(text_col)
    candidate_spans = concat(
        *(_find_spans(text, recognizer) for recognizer in recognizers)
    )
    passes_prefilter = text.rlike(
        "|".join(dict.fromkeys(recognizer.sign for recognizer in recognizers))
    )
    spans = when(
        passes_prefilter,
        F.filter(candidate_spans, lambda span: span["score"] >= min_score),
    ).otherwise(_empty_spans())
    return docs.withColumn("spans", spans).withColumn(
        "masked_text", _mask_spans(text, col("spans"))
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_SCHEMA)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's validated, scored spans.

    Splitting on the pattern yields the gaps between matches, which provide both the offsets and the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context_size = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ",
                F.right(gaps[index], context_size),
                F.left(gaps[index + 1], context_size),
            )
            fields = (
                lit(recognizer.kind),
                end - length(matches[index]),
                end,
                _score_match(context, recognizer),
            )
            return when(recognizer.confirms(matches[index]), struct(*fields))

        ends = prefix_scan(
            transform(
                matches, lambda match, index: length(gaps[index]) + length(match)
            ),
            operator.add,
        )
        return F.filter(
            transform(ends, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return coalesce(
        when(text.rlike(recognizer.sign), let(candidates, locate_matches)),
        _empty_spans(),
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b").cast(
                "int"
            )
            if words
            else lit(0)
        )

    adjustment = (
        contains_any(recognizer.context) * CONTEXT_BONUS
        - contains_any(_NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
    )
    return least(adjustment + recognizer.score, lit(1.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_replacements(sorted_spans: Column, max_ends: Column) -> Column:
        """Extend each span to the running maximum end. A span that starts inside an earlier one gets an empty tag."""

        def build_replacement(span: Column, index: Column) -> Column:
            tag = when(span["start"] < get(max_ends, index - 1), "").otherwise(
                format_string("<%s>", span["kind"])
            )
            return struct(
                span["start"].alias("start"),
                max_ends[index].alias("end"),
                tag.alias("tag"),
            )

        return transform(sorted_spans, build_replacement)

    def apply_replacements(replacements: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning the preceding text.
        parts = transform(
            slices_outside_spans(encode(text, "UTF-32"), replacements, unit=4),
            _decode_utf32,
        )
        return array_join(
            zip_with(
                parts,
                replacements,
                lambda part, replacement: concat_ws("", part, replacement["tag"]),
            ),
            "",
        )

    def resolve_overlaps(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: build_replacements(sorted_spans, max_ends),
        )

    spans_by_start = array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return when(
        size(spans) > 0, let(let(spans_by_start, resolve_overlaps), apply_replacements)
    ).otherwise(text)


def _decode_utf32(part: Column) -> Column:
    """Decode UTF-32 bytes. The decoder strips a leading byte order mark, so prepend one to preserve any in the text."""
    return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")
