"""Arrays of spans in a text, handled with built-in functions only and without leaving the row.

A span is a struct of ``kind``, ``start``, ``end`` and ``by_rule``, which says that a fixed rule
found it. Positions count code points from 0, and the end is exclusive.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
SCAN_BLOCK = 64
CONTEXT_CHARS = 32

MergeFunction = Callable[[Column, Column], Column]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``use`` refers to it, even inside other lambdas."""
    return transform(array(value), lambda bound: use(bound))[0]


def exclusive_scan(values: Column, merge: MergeFunction) -> Column:
    """For each element of an array of integers, those before it merged into one, starting at 0.

    Working in blocks keeps this fast for arrays of a hundred thousand elements.
    """

    def fold(items: Column, start: Column) -> Column:
        return aggregate(items, start, lambda so_far, item: merge(so_far, item))

    def scan(items: Column, start: Column) -> Column:
        return transform(items, lambda _, index: fold(F.slice(items, 1, index), start))

    def in_blocks(items: Column) -> Column:
        firsts = sequence(lit(1), size(items) + 1, lit(SCAN_BLOCK))
        blocks = transform(firsts, lambda first: F.slice(items, first, SCAN_BLOCK))
        totals = transform(blocks, lambda block: fold(block, lit(0)))
        return flatten(
            zip_with(blocks, let(totals, lambda sums: scan(sums, lit(0))), scan)
        )

    return let(values, in_blocks)


def find_matches_with_context(text: Column, pattern: Column) -> Column:
    """The leftmost matches that don't overlap, as ``value``, ``start``, ``before`` and ``after``.

    The last two are the text next to a match, as far as the neighbouring match at most.
    """

    def locate(cut: Column) -> Column:
        strides = transform(
            cut.found, lambda value, at: length(cut.gaps[at]) + length(value)
        )
        return transform(
            exclusive_scan(strides, add),
            lambda passed, at: struct(
                cut.found[at].alias("value"),
                (passed + length(cut.gaps[at])).alias("start"),
                substring(cut.gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(cut.gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    found = regexp_extract_all(text, pattern, 0)
    gaps = split(text, pattern, -1)
    return let(struct(found.alias("found"), gaps.alias("gaps")), locate)


def _sort_spans(spans: Column, keys: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(spans, lambda span: struct(*keys(span), span.alias("span")))
    return sort_array(keyed)["span"]


def _with_previous_max_end(spans: Column) -> Column:
    """Each ``span``, outer ones first, with the furthest end, ``reached``, of those before it."""

    def pair(ordered: Column) -> Column:
        return zip_with(
            ordered,
            exclusive_scan(ordered["end"], greatest),
            lambda span, reached: struct(span.alias("span"), reached.alias("reached")),
        )

    return let(
        _sort_spans(spans, lambda span: [span.start, -span.end, ~span.by_rule]), pair
    )


def drop_nested_spans(spans: Column) -> Column:
    """Drop the spans that lie inside another, unless a rule found them."""
    paired = _with_previous_max_end(spans)
    return F.filter(
        paired, lambda one: one.span.by_rule | (one.span.end > one.reached)
    )["span"]


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans, by start and then as in ``kinds``, joined by commas."""
    order = array(*map(lit, kinds))
    ordered = _sort_spans(
        spans, lambda span: [span.start, array_position(order, span.kind)]
    )
    names = transform(
        ordered, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(names, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span. Spans that overlap become one; null stays."""

    def rebuild(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(parts.chars, start + 1, end - start), "")

        def up_to(one: Column) -> Column:
            marker = concat(lit("["), upper(one.span.kind), lit("]"))
            plain = between(one.reached, one.span.start)
            return when(one.span.start >= one.reached, concat(plain, marker))

        rest = between(array_max(parts.spans["span"]["end"]), size(parts.chars))
        return concat(array_join(transform(parts.spans, up_to), ""), rest)

    def apply(found: Column) -> Column:
        # A substring has to walk the text from its start, but a slice of its characters doesn't.
        chars = regexp_extract_all(text, lit("(?s)."), 0)
        parts = struct(
            chars.alias("chars"), _with_previous_max_end(found).alias("spans")
        )
        return when(size(found) > 0, let(parts, rebuild)).otherwise(text)

    return let(spans, apply)
