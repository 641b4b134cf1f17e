"""Candidate span generation and feature extraction for PII detection.

Generators overlap on purpose: the same digit sequence, or part of it, may be a candidate for both
a card and a phone number. Patterns use anchors and possessive quantifiers wherever that doesn't
change the matches, so they run in linear time and don't overflow the stack on long sequences of
digits or letters.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)

from hashpulse.llm.spans import let, find_matches_with_context

KINDS = ("email", "ip", "card", "phone")
MAX_CARD_DIGITS = 19


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` applied to texts that pass the prefilter named by ``sign``.

    If ``strict`` is set, matches that pass validation are always treated as PII.
    """

    kind: str
    strict: bool
    sign: str
    pattern: str


PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "spelled": r"[\[( ](?:at[\])]|AT[\])]|dot |DOT )",
}
_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        True,
        "at",
        rf"(?:\G|(?<!{_LOCAL_PART_PATTERN})){_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", True, "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", True, "digit", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", True, "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidateGenerator(
        "email",
        False,
        "spelled",
        rf"(?i)(?<!{_LOCAL_PART_PATTERN}){_LOCAL_PART_PATTERN}++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", False, "digit", r"\b\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}\b"
    ),
    CandidateGenerator("card", False, "digit", r"\d(?<!\d\d)\d{11,18}(?!\d)"),
    CandidateGenerator(
        "card", False, "digit", r"\d(?<!\d\d)\d{3}(?:[ .-]\d{4,6}){2,3}(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        False,
        "digit",
        r"(?=[\d+(])(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,5}[ ./-]?)"
        r"\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator("phone", False, "digit", r"0(?<!\d0)\d(?:[ .-]\d\d){4}(?!\d)"),
)
# Shorter matches, such as years and amounts, can't be PII. The shortest valid value is "a@b.c".
MIN_LENGTH = 5

# Context features: patterns matched against the text just before a span.
CUES_BEFORE = {
    "mail": r"(?i)\b(e-?mail|mail|write|contact|reach|correo|courriel)\b",
    "network": r"(?i)\b(ip|ipv6|address|host|client|server|login)\b",
    "payment": r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "call": r"(?i)\b(phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    "catalogue": r"(?i)\b(order|invoice|isbn|serial|ticket|tracking|ref|id|part|sku|patent)\b",
    "measure": r"(?i)\b(version|build|time|timestamp|date|total|years?|population)\b|[$€£] ?$",
    "attached": r"[\p{L}\d_/=#]$|\d[.,-]$",
    "number": r"\d $",
}
# Context features: patterns matched against the text just after a span.
CUES_AFTER = {
    "unit": r"(?i)^ ?([%$€£]|(bytes|ms|km|kg|usd|eur|views|people|utc)\b)",
    "attached": r"^([\p{L}\d_/]|[.,-]\d)",
    "number": r"^ \d",
}


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _is_valid(kind: Column, value: Column) -> Column:
    """Check a value against the validation rule for its PII kind."""
    digits = extract_digits(value)
    octet_over_255 = r"(?:^|\.)0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
    is_card = length(digits).between(12, MAX_CARD_DIGITS) & (
        luhn_remainder(digits) == 0
    )
    return (
        when(kind == "ip", ~value.rlike(octet_over_255))
        .when(kind == "card", is_card)
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _extract_features(kind: Column, match: Column, is_valid: Column) -> Column:
    value = match.value
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        " ",
        r"\.",
        "-",
        ":",
        r"[(\[]",
        r"\+",
        "::",
        r"(?i)\bdot\b",
    )
    format_features = [
        *[kind == name for name in KINDS],
        is_valid,
        length(value),
        *[regexp_count(value, lit(pattern)) for pattern in count_patterns],
        F.ascii(extract_digits(value)),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
    ]
    context_features = [
        *[match.before.rlike(cue) for cue in CUES_BEFORE.values()],
        *[match.after.rlike(cue) for cue in CUES_AFTER.values()],
    ]
    return array(
        *[feature.cast("double") for feature in (*format_features, *context_features)]
    )


def candidates(text: Column) -> Column:
    """Return all PII candidates in a non-null text as structs of ``span`` and ``features``."""

    def generate_candidates(generator: Column) -> Column:
        def build_candidate(match: Column, is_valid: Column) -> Column:
            span = struct(
                generator.kind.alias("kind"),
                match.start.alias("start"),
                (match.start + length(match.value)).alias("end"),
                (generator.strict & is_valid).alias("by_rule"),
            )
            features = _extract_features(generator.kind, match, is_valid)
            return struct(span.alias("span"), features.alias("features"))

        def validate_and_build(match: Column) -> Column:
            return let(
                _is_valid(generator.kind, match.value),
                lambda is_valid: build_candidate(match, is_valid),
            )

        matches = find_matches_with_context(text, generator.pattern)
        eligible_matches = F.filter(
            matches, lambda match: length(match.value) >= MIN_LENGTH
        )
        return transform(eligible_matches, validate_and_build)

    def to_struct(generator: CandidateGenerator) -> Column:
        return struct(
            *[lit(value).alias(name) for name, value in generator._asdict().items()]
        )

    generators = array(*map(to_struct, CANDIDATE_GENERATORS))
    prefilter_hits = array(
        *[
            when(text.rlike(pattern), name)
            for name, pattern in PREFILTER_PATTERNS.items()
        ]
    )
    active_generators = let(
        prefilter_hits,
        lambda hits: F.filter(generators, lambda g: array_contains(hits, g.sign)),
    )
    return flatten(transform(active_generators, generate_candidates))
