"""Python reference implementations of queries SQL can't express. Times are epoch microseconds."""

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations, permutations

import numpy as np
import regex

from tests.comparing import stored_rows

SECOND = 1_000_000
MINUTE = 60 * SECOND


def tags_in(text: str | None) -> list[str]:
    return [token for token in (text or "").split(" ") if token.startswith("#")]


def entity_tags(post) -> set[str]:
    return {entity.lower() for entity in post.hashtag_entities or [] if entity}


def decoded(body: bytes | None) -> str | None:
    return None if body is None else body.decode("utf-8", "replace")


def first_posts(data_dir: str) -> list:
    latest_first = sorted(stored_rows(data_dir, "posts"), key=lambda post: -post.ts)
    return list({post.post_id: post for post in latest_first}.values())


def source_uses(data_dir: str) -> dict[str, list[tuple[int, str]]]:
    texts_by_source = {
        "posts": [(row.ts, row.text) for row in stored_rows(data_dir, "posts")],
        "flume_events": [
            (row.ts, decoded(row.body)) for row in stored_rows(data_dir, "flume_events")
        ],
        "messages": [
            (row.ts, row.msg_value) for row in stored_rows(data_dir, "messages")
        ],
    }
    return {
        source: [(ts, tag) for ts, text in rows for tag in tags_in(text)]
        for source, rows in texts_by_source.items()
    }


def post_uses(data_dir: str) -> list[tuple[int, str]]:
    return [
        (post.ts, tag) for post in first_posts(data_dir) for tag in tags_in(post.text)
    ]


def window_counts(occurrences, length: int, slide: int) -> dict[int, Counter]:
    """Count tags by window end, assigning each occurrence to every window that contains it."""
    windows = defaultdict(Counter)
    for ts, tag in occurrences:
        for offset in range(slide, length + 1, slide):
            windows[(ts // SECOND // slide * slide + offset) * SECOND][tag] += 1
    return windows


def top_ten(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda tag: (-counts[tag], tag))[:10]


def reports(occurrences, lengths=(60, 10), slide: int = 5) -> list[tuple]:
    return [
        (length, end, rank, tag, counts[tag], len(counts))
        for length in lengths
        for end, counts in window_counts(occurrences, length, slide).items()
        for rank, tag in enumerate(top_ten(counts), 1)
    ]


def popular_tags_from_events(data_dir: str):
    return reports(source_uses(data_dir)["flume_events"])


def board_console_output(data_dir: str):
    interval = 5 * SECOND
    texts_by_batch = defaultdict(list)
    for row in sorted(
        stored_rows(data_dir, "flume_events"), key=lambda e: (e.ts, e.event_id)
    ):
        text = "null" if row.body is None else decoded(row.body)
        texts_by_batch[row.ts // interval * interval + interval].append(text)
    occurrences = source_uses(data_dir)["flume_events"]
    windows = {length: window_counts(occurrences, length, 5) for length in (60, 10)}
    for end in range(min(texts_by_batch), max(texts_by_batch) + 1, interval):
        lines = texts_by_batch[end][:10]
        for length, counts in windows.items():
            lines.append(
                f"Popular topics in last {length} seconds ({len(counts[end])} total):"
            )
            lines += [
                f"{tag} ({counts[end][tag]} tweets)" for tag in top_ten(counts[end])
            ]
        lines.append(f"Received {len(texts_by_batch[end])} flume events.")
        yield from ((end, line_no, line) for line_no, line in enumerate(lines, 1))


def decode_event_bodies(data_dir: str):
    for event_id, ts, body in stored_rows(data_dir, "flume_events"):
        yield event_id, ts, decoded(body), (
            None if body is None else decoded(body).encode() == body
        )


def merged_sources_top_tags(data_dir: str):
    occurrences = source_uses(data_dir)
    source_windows = [window_counts(rows, 60, 10) for rows in occurrences.values()]
    for _, end, rank, tag, n, total in reports(sum(occurrences.values(), []), [60], 10):
        yield end, rank, tag, n, *(
            windows[end][tag] for windows in source_windows
        ), total


def source_agreement(data_dir: str):
    minute_counts = {
        source: window_counts(rows, 60, 60)
        for source, rows in source_uses(data_dir).items()
    }
    for a, b in combinations(sorted(minute_counts), 2):
        for end in {*minute_counts[a], *minute_counts[b]}:
            top_a, top_b = (
                top_ten(minute_counts[source].get(end, {})) for source in (a, b)
            )
            overlap = len({*top_a} & {*top_b})
            yield end - MINUTE, a, b, len(top_a), len(top_b), overlap, top_a[
                :1
            ] == top_b[:1]


def trend_lead_times(data_dir: str):
    rankings = defaultdict(lambda: defaultdict(list))
    for source, occurrences in source_uses(data_dir).items():
        for end, counts in window_counts(occurrences, 60, 60).items():
            for rank, tag in enumerate(top_ten(counts), 1):
                rankings[tag][source].append((end - MINUTE, rank))
    for tag, sources in rankings.items():
        earliest = min(minute for entries in sources.values() for minute, _ in entries)
        for source, entries in sources.items():
            minutes, ranks = zip(*entries)
            lag_minutes = (min(minutes) - earliest) // MINUTE
            if len(sources) > 1:
                yield tag, source, min(minutes), len(minutes), min(
                    ranks
                ), lag_minutes, len(sources)


def _parse_json_object(line: str | None) -> dict | None:
    try:
        value = json.loads(line)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _get_json_field(value, kind: type, *path: str):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    is_valid = type(value) is kind and (kind is not int or -(2**63) <= value < 2**63)
    return value if is_valid else None


def _parse_timestamp(text: str | None) -> int | None:
    try:
        return (
            int(
                datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
                .replace(tzinfo=UTC)
                .timestamp()
            )
            * SECOND
        )
    except (TypeError, ValueError):
        return None


def ingest_feed_lines(data_dir: str):
    for line_id, ts, line in stored_rows(data_dir, "feed_lines"):
        payload = _parse_json_object(line)
        required_fields = [
            _get_json_field(payload, int, "id"),
            _get_json_field(payload, str, "text"),
        ]
        if not (line or "").strip(" \t\n\v\f\r"):
            yield line_id, ts, "blank", *[None] * 5
        elif payload is None:
            yield line_id, ts, "malformed", *[None] * 5
        elif payload.keys() & {"delete", "limit", "scrub_geo", "warning"}:
            yield line_id, ts, "notice", *[None] * 5
        elif None in required_fields:
            yield line_id, ts, "invalid", *[None] * 5
        else:
            raw_tags = _get_json_field(payload, list, "entities", "hashtags")
            entities = raw_tags and [
                text
                for tag in raw_tags
                if (text := _get_json_field(tag, str, "text")) is not None
            ]
            created_at = _parse_timestamp(_get_json_field(payload, str, "created_at"))
            yield line_id, ts, "post", *required_fields, _get_json_field(
                payload, int, "user", "id"
            ), created_at, entities


def merge_feed_into_archive(data_dir: str):
    deliveries = defaultdict(list)
    for post in stored_rows(data_dir, "posts"):
        deliveries[post.post_id].append((post.ts, "posts", post.text))
    for _, ts, line in sorted(stored_rows(data_dir, "feed_lines")):
        post_id = _get_json_field(_parse_json_object(line), int, "id")
        text = _get_json_field(_parse_json_object(line), str, "text")
        if post_id is not None and text is not None:
            deliveries[post_id].append((ts, "feed_lines", text))
    for post_id, rows in deliveries.items():
        rows.sort(key=lambda row: row[0])
        yield post_id, rows[0][0], rows[-1][0], *rows[0][1:]


def tag_spelling_variants(data_dir: str):
    variants = defaultdict(Counter)
    for _, tag in post_uses(data_dir):
        lowered = unicodedata.normalize("NFKC", tag).lower().lstrip("#")
        variants[regex.match(r"[\p{L}\p{M}\p{N}_]*", lowered).group()][tag] += 1
    variants.pop("", None)
    for normalized_tag, counts in variants.items():
        yield normalized_tag, counts.total(), len(counts), top_ten(counts)[0], max(
            counts.values()
        )


def tag_surge_alerts(data_dir: str):
    windows = window_counts(source_uses(data_dir)["posts"], 60, 5)
    open_alerts = {}
    for end in sorted({*windows, *(end + 5 * SECOND for end in windows)}):
        counts, total = windows[end], windows[end].total()
        for tag, (opened_at, peak) in list(open_alerts.items()):
            if counts[tag] == 0 or 50 * counts[tag] < total:
                del open_alerts[tag]
                yield tag, opened_at, end, peak
            else:
                open_alerts[tag] = opened_at, max(peak, counts[tag])
        for tag, n in counts.items():
            if n >= 5 and 20 * n >= total:
                open_alerts.setdefault(tag, (end, n))


def decayed_tag_scores(data_dir: str):
    states = {}
    for ts, tag in sorted(source_uses(data_dir)["posts"]):
        last_ts, score, peak = states.get(tag, (ts, 0.0, 0.0))
        score = score * 0.5 ** ((ts - last_ts) / MINUTE) + 1
        states[tag] = ts, score, max(peak, score)
    return [(tag, *state) for tag, state in states.items()]


def tag_weights(
    data_dir: str, per_post=lambda num_tags: 1
) -> tuple[list[str], np.ndarray]:
    """Return the tags that co-occur with another in a post, and their weighted adjacency matrix."""
    tag_sets = [
        tags for tags in map(entity_tags, first_posts(data_dir)) if len(tags) > 1
    ]
    tag_index = {tag: i for i, tag in enumerate(sorted(set().union(*tag_sets)))}
    weights = np.zeros((len(tag_index), len(tag_index)))
    for tags in tag_sets:
        for a, b in permutations(tags, 2):
            weights[tag_index[a], tag_index[b]] += per_post(len(tags))
    return list(tag_index), weights


def tag_centrality(data_dir: str):
    tags, weights = tag_weights(data_dir)
    strengths = weights.sum(axis=0)
    coefficients = np.eye(len(tags)) - 0.85 * weights / strengths
    scores = np.linalg.solve(coefficients, np.full(len(tags), 0.15) / len(tags))
    return zip(tags, strengths.astype(int).tolist(), scores.tolist())
