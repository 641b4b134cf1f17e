"""Secret detection using regex rules and Shannon entropy.

A candidate is a long run of characters commonly used in keys. Within it, each run of a character
class is scanned with a sliding window and flagged as a secret if the entropy of any window reaches
that class's threshold. The scan is a single map over the texts, with no shuffle.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hashpulse.llm.spans import SPANS_SCHEMA
from hashpulse.llm.texts import map_texts

Span = tuple[str, int, int, bool]


class SecretRule(NamedTuple):
    """A rule that flags ``pattern`` matches capturing at least ``min_length`` characters."""

    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A set of ``characters`` with its sliding ``window`` size and entropy threshold in bits."""

    characters: str
    window: int
    min_bits: float


RULES = {
    "assign": SecretRule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretRule("(AKIA[A-Z0-9]+)", 20),
    "hex": SecretRule("([0-9a-f]{24,})", 24),
}
ENTROPY_KIND = "entropy"
KINDS = (*RULES, ENTROPY_KIND)
# Broadest class first. About 90% of random windows reach their class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_-", 24, 4.05),
    CharacterClass("A-Z0-9", 20, 3.6),
    CharacterClass("a-z0-9", 20, 3.6),
    CharacterClass("0-9A-Fa-f", 16, 2.95),
)
CANDIDATE_PATTERN = f"[{CHARACTER_CLASSES[0].characters}]{{{min(char_class.window for char_class in CHARACTER_CLASSES)},}}"
# Known false positives. A high-entropy range is ignored if one of these matches fully covers it.
ALLOWLIST_PATTERNS = (
    # Words, numbers, and identifiers or paths composed of them.
    r"(?<![A-Za-z0-9])(?:(?:[A-Z]{0,5}[a-z]{2,}+|[A-Z]++|[a-z])(?:[A-Z]{1,5}[a-z]{2,}+)*+"
    r"[0-9]{0,4}+(?:[/_+-]++|\b)|[0-9]++(?:[/_+-]++|\b)|[/_+-]++)++",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Published checksums and embedded files.
    r"(?i)(?:sha(?:1|256|384|512)[-:=]|md5[-:=]|;base64,)[A-Za-z0-9+/]++",
    # Placeholders and alphabets.
    r"(?i)(?<![\w+/-])[\w+/-]*?(?:example|placeholder|xxxxxx|abcdefgh|01234567)[\w+/-]*+",
)


def window_entropies(string: str, window_size: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, in O(1) time per step.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts
    ``c``, and each step updates only two counts.
    """
    terms = [count * log2(count) if count else 0.0 for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for end, char_in in enumerate(string, 1):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if end >= window_size:
            yield log2(window_size) - total / window_size
            char_out = string[end - window_size]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def _filter_uncovered_ranges(
    ranges: list[tuple], covering_ranges: list[tuple]
) -> list[tuple]:
    """Return the ``(start, end)`` ranges not contained in any of ``covering_ranges``."""
    covering_ranges = sorted(covering_ranges)
    starts = [start for start, _ in covering_ranges]
    max_ends = list(accumulate((end for _, end in covering_ranges), max, initial=0))
    return [
        (start, end)
        for start, end in ranges
        if max_ends[bisect_right(starts, start)] < end
    ]


def _find_high_entropy_ranges(text: str) -> list[tuple]:
    ranges = []
    for candidate in re.finditer(CANDIDATE_PATTERN, text):
        candidate_ranges = []
        for characters, window, min_bits in CHARACTER_CLASSES:
            runs = re.compile(f"[{characters}]{{{window},}}").finditer(
                text, *candidate.span()
            )
            candidate_ranges += [
                (start, end)
                for start, end in _filter_uncovered_ranges(
                    [run.span() for run in runs], candidate_ranges
                )
                if any(
                    bits >= min_bits
                    for bits in window_entropies(text[start:end], window)
                )
            ]
        ranges += candidate_ranges
    return ranges


def _find_secrets(text: str, allowed: Sequence[str]) -> list[Span]:
    rule_spans = [
        (kind, *match.span(), True)
        for kind, rule in RULES.items()
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    entropy_ranges = _filter_uncovered_ranges(
        _find_high_entropy_ranges(text), [span[1:3] for span in rule_spans]
    )
    if entropy_ranges:
        allowed_ranges = [
            match.span()
            for pattern in allowed
            for match in re.finditer(pattern, text, re.ASCII)
        ]
        entropy_ranges = _filter_uncovered_ranges(entropy_ranges, allowed_ranges)
    spans = [
        *rule_spans,
        *[(ENTROPY_KIND, start, end, False) for start, end in entropy_ranges],
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_spans(
    text: Column | str = "text", allowed: Sequence[str] = ALLOWLIST_PATTERNS
) -> Column:
    """Return the secret spans in each full text, sorted by start. Null and empty texts have none.

    Matches from ``RULES`` are always kept. An ``entropy`` span is added unless it is covered by a
    rule-based span or a match of an ``allowed`` pattern. The result depends only on the text, so
    duplicate rows get the same spans and other columns are ignored. Use ``spans.redact_spans`` to
    redact the secrets.
    """
    prefilter_pattern = "|".join(
        [CANDIDATE_PATTERN, *[rule.pattern for rule in RULES.values()]]
    )
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_rule": pa.bool_(),
    }

    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        # Most texts have no candidates, so prefilter them in a single pass over the Arrow buffer.
        flagged = zip(
            texts, pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        )
        spans = [
            _find_secrets(value.as_py(), allowed) if has_candidate else []
            for value, has_candidate in flagged
        ]
        return pa.array(spans, pa.list_(pa.struct(fields)))

    return map_texts(scan_for_secrets, SPANS_SCHEMA, text)
