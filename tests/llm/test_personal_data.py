"""Tests for PII detection and redaction. All addresses and numbers are fake test data."""

import random
import re
from hashlib import sha256

import pytest

from hashpulse.llm.personal_data.candidates import KINDS
from hashpulse.llm.personal_data.detector import train_pii_detector
from hashpulse.llm.personal_data.surrogates import generate_synthetic_sentences
from hashpulse.llm.queries import personal_data_report
from tests.comparing import collect_rows, stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    parse_spans,
    with_clashing_columns,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_pii_detector(generate_synthetic_sentences(spark))


def detect_spans(spark, detector, texts) -> list[list]:
    spans_df = make_documents(spark, texts).select(
        "doc_id", detector.spans().alias("spans")
    )
    return [row.spans for row in sorted(spans_df.collect())]


def test_report_includes_rule_spans_and_ignores_plain_prose(spark, corpus_dir):
    texts = {row.doc_id: row.text for row in stored_rows(corpus_dir, "documents")}
    report = personal_data_report(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().simpleString()
    )
    actual = collect_rows(report)
    assert len(actual) == len(texts)
    for row in actual:
        expected = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in KINDS
        ]
        assert set(parse_spans(row.spans)) >= set(expected)
        assert not row.spans or re.search(
            "[0-9]{4}|@|[0-9][.][0-9]+[.][0-9]", texts[row.doc_id]
        )


def test_rule_spans_match_reference_on_edge_cases(spark, detector):
    rng = random.Random(1)
    numbers = ["1", "25", "255.", "256.", "007.", "4111", "1111", "00"]
    fragments = [*"..@@+- ()_é😀\n", "a", "b.c", *numbers]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000001.2.3.4",
        "😀 4111 1111 1111 1111 and +1 (202) 555-0100.",
        *["".join(rng.choices(fragments, k=rng.randint(5, 60))) for _ in range(600)],
    ]
    for text, spans in zip(texts, detect_spans(spark, detector, texts)):
        assert sorted(span[:3] for span in spans if span.by_rule) == sorted(
            reference_spans(text)
        ), text


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark, detector):
    texts = [
        "7" * 200_000,
        "a" * 300_000 + " x@y.z",
        "u@v" + ".w" * 50_000,
        "é a@b.cd " * 20_000,
    ]
    actual = detect_spans(spark, detector, texts)
    assert list(map(len, actual)) == [0, 1, 1, 20_000]
    assert actual[3][-1][:3] == ("email", 9 * 19_999 + 2, 9 * 19_999 + 8)


def test_model_detects_pii_missed_by_rules_without_false_positives(spark, detector):
    expected = {
        "Please call (202) 555-0143 after lunch.": "Please call [PHONE] after lunch.",
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "login from 2001:db8:85a3:11:22ab:8a2e:370:7334 failed": "login from [IP] failed",
        "my card 5500.0000.0000.0004 expired": "my card [CARD] expired",
        "both 4111111111111111 4012888888881881 work": "both [CARD] [CARD] work",
        "😀 +1 (202) 555-0100 10.20.30.40 é": "😀 [PHONE] [IP] é",
    }
    non_pii_texts = [
        "Your order 202-5550143 has shipped.",
        "It weighs 1234567890 bytes at 12:30:45.",
        "The years 1990 1995 2000 2005 were dry.",
        "Licensed under version 2.0, look at example.com",
    ]
    expected |= {
        text: text
        for text in [*non_pii_texts, *EDGE_CASE_TEXTS]
        if not reference_spans(text)
    }
    redacted = detector.redact(make_documents(spark, expected))
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_high_recall_and_precision_on_held_out_sentences(spark, detector):
    held_out = generate_synthetic_sentences(spark, 7_500).offset(6_000)
    true_spans, predicted_spans = set(), set()
    for index, row in enumerate(
        held_out.withColumn("found", detector.spans()).collect()
    ):
        true_spans |= {(index, span.start, span.end) for span in row.spans}
        predicted_spans |= {
            (index, span.start, span.end, span.by_rule) for span in row.found
        }
    assert (
        len(true_spans & {span[:3] for span in predicted_spans}) / len(true_spans)
        >= 0.9
    )
    rows_with_pii = {index for index, *_ in true_spans}
    model_hits = [
        index in rows_with_pii
        for index, _, _, by_rule in predicted_spans
        if not by_rule
    ]
    assert sum(model_hits) / len(model_hits) >= 0.95


def test_redaction_preserves_rows_and_columns(spark, detector):
    docs = with_clashing_columns(documents(spark, [(None, "a@b.cd")] * 2))
    redacted = detector.redact(docs)
    assert redacted.columns == docs.columns
    assert [(row.text, row.spans) for row in redacted.collect()] == [
        ("[EMAIL]", "extra")
    ] * 2
    assert detector.redact(documents(spark, [])).count() == 0


def test_training_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="too few"):
        train_pii_detector(generate_synthetic_sentences(spark, 0))
