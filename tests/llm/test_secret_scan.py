"""Tests for secret detection and redaction. All keys and passwords are fake test data."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hashpulse.llm.queries import secrets_report
from hashpulse.llm.secret_scan import ALLOWLIST_PATTERNS, secret_spans, window_entropies
from hashpulse.llm.spans import redact_spans
from tests.comparing import collect_rows, stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    parse_spans,
    with_clashing_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zk2Vx9LmB4tRw8Hy3NcJ6dPf5GsU1e"


def rule_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options) -> list[list]:
    spans_df = make_documents(spark, texts).select(
        "doc_id", secret_spans(**options).alias("spans")
    )
    return [row.spans for row in sorted(spans_df.collect())]


@given(st.text("abcd", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, width):
    window_counts = [
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    ]
    expected = [
        -sum(n / width * log2(n / width) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-9)


def test_report_includes_rule_spans_and_ignores_plain_prose(spark, corpus_dir):
    texts = {row.doc_id: row.text for row in stored_rows(corpus_dir, "documents")}
    actual = collect_rows(secrets_report(spark, corpus_dir))
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        expected = rule_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert set(parse_spans(row.spans)) >= set(expected)
        assert bool(row.spans) == bool(expected)


def test_rule_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    words = ["Password", "api_KEY", "token", "toKen", "ſecret", "AKIA", "Q7ZK2VX9"]
    fragments = [*"==: \"'é😀\n", *words, "0123456789ab", "abc"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=30)) for _ in range(800)],
    ]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [span[:3] for span in spans if span.by_rule] == rule_spans(text), text


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.digits + "ABCDEF",
    ],
)
def test_detects_random_keys_by_entropy(spark, alphabet):
    rng = random.Random(2)
    actual = detect_spans(
        spark, [f"é use {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)]
    )
    assert sum(spans == [("entropy", 6, 46, False)] for spans in actual) >= 0.97 * len(
        actual
    )


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    (spans,) = detect_spans(spark, ["z" * 500 + RANDOM_KEY + "z" * 500])
    assert spans == [("entropy", 0, 1_032, False)]


def test_allowlist_suppresses_entropy_matches_but_not_rule_matches(spark):
    non_secrets = [
        "id 3f2b8c1d-9e4a-47b6-a5d0-7c18e2f9b364",
        f'integrity="sha384-{RANDOM_KEY}"',
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown_fox/v2/jumping-wizards2024",
        f"{RANDOM_KEY}EXAMPLE",
        string.ascii_lowercase + string.digits,
    ]
    assert detect_spans(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(detect_spans(spark, non_secrets[1:], allowed=()))
    actual = detect_spans(
        spark,
        [RANDOM_KEY, f"token={RANDOM_KEY}"],
        allowed=(*ALLOWLIST_PATTERNS, r"q7Z\w+"),
    )
    assert actual == [[], [("assign", 0, 38, True)]]


def test_long_texts_are_fully_scanned(spark):
    texts = [
        "word " * 1_000_000 + RANDOM_KEY,
        "Ab" * 100_000 + "0_" * 50_000 + RANDOM_KEY,
    ]
    assert [spans[-1].end for spans in detect_spans(spark, texts)] == list(
        map(len, texts)
    )


def test_spans_align_with_rows_across_batch_chunks(spark):
    texts = [f"{'é ' * (300_000 + number)}token=value{number}" for number in range(12)]
    actual = (
        make_documents(spark, texts)
        .coalesce(1)
        .select(secret_spans().alias("spans"))
        .collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(rule_spans, texts)
    )


def test_redaction_handles_duplicate_rows_and_extra_columns(spark):
    text = f"😀 secret: {'0af3' * 8} and {RANDOM_KEY}!"
    docs = with_clashing_columns(
        documents(spark, [(None, text), (None, text), (1, None)])
    )
    redacted = docs.withColumn("text", redact_spans(col("text"), secret_spans()))
    assert [row.text for row in redacted.collect()] == [
        *["😀 [ASSIGN] and [ENTROPY]!"] * 2,
        None,
    ]
    assert detect_spans(spark, []) == []
