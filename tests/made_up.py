"""Small test tables. All posts, accounts and corrupt bytes here are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# 2024-03-14 23:00:00 UTC. Times in tests are offsets in seconds from this timestamp.
BASE_EPOCH_SECONDS = 1_710_457_200

TIME = pa.timestamp("us", "UTC")
LONG = pa.int64()
TEXT = pa.string()
PLACE_TYPE = pa.struct({"lat": pa.float64(), "lon": pa.float64()})
COLUMNS = {
    "posts": {
        "post_id": LONG,
        "ts": TIME,
        "text": TEXT,
        "hashtag_entities": pa.list_(TEXT),
        "created_at": TIME,
        "user_id": LONG,
        "lang": TEXT,
        "repost_of": LONG,
        "geo": PLACE_TYPE,
    },
    "messages": {
        "topic": TEXT,
        "partition_id": LONG,
        "msg_offset": LONG,
        "ts": TIME,
        "msg_key": TEXT,
        "msg_value": TEXT,
    },
    "flume_events": {"event_id": LONG, "ts": TIME, "body": pa.binary()},
    "feed_lines": {"line_id": LONG, "ts": TIME, "raw_line": TEXT},
    "feed_notices": {
        "notice_id": LONG,
        "ts": TIME,
        "kind": TEXT,
        "connection_id": LONG,
        "post_id": LONG,
        "user_id": LONG,
        "withheld": LONG,
        "percent_full": pa.int32(),
    },
    "consumer_offsets": {
        "consumer_group": TEXT,
        "topic": TEXT,
        "partition_id": LONG,
        "next_offset": LONG,
        "committed_at": TIME,
    },
    "track_rules": {"rule_id": LONG, "topic": TEXT, "phrase": TEXT},
    "post_labels": {"post_id": LONG, "sentiment": TEXT},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "#",
    "# #",
    "#a  #a",
    "#A #a, ##a #a#b x#a (#a) &#a",
    "#a\n#b #c\t#d #e\N{NO-BREAK SPACE}#f",
    "#café #café #CAFÉ! #ﬁn #1 #_ #1x",
    "#～ #\U0001f525 ＃wide \U0001d400#glued #\U0001d400",
    "Rain\vSUN http://example.invalid/#part @someone rain",
]
EDGE_CASE_BYTES = [
    b"\xff #a",
    b"#caf\xe9 #a",
    b"\xef\xbb\xbf#a #b",
    b"#cut\xe3\x81",
    b"#a\0#b \xed\xa0\x80",
]
EDGE_CASE_LINES = [
    None,
    "",
    " \t\v\r\n",
    "7",
    "null",
    '[{"id": 1, "text": "in an array"}]',
    '{"id": 1, "text": "cut',
    '{"id": 1, "text": "trailing"} x',
    '{"id": 1, "text": "two"},{"id": 2, "text": "objects"}',
    '{"id": 1, "text": "closed early"}]',
    "{'id': 1, 'text': 'single quotes'}",
    '{"id": 01, "text": "leading zero"}',
    "{}",
    '{"ID": 1, "text": "capitals"}',
    '{"id": "1", "text": "id is a string"}',
    '{"id": 1.0, "text": "id is a fraction"}',
    '{"id": 9223372036854775808, "text": "id is too large"}',
    '{"id": 1, "text": 7}',
    '{"id": 1, "text": null}',
    '{"delete": null}',
    '{"limit": {"track": 3}}',
    '{"id": 9001, "text": "a post and a notice", "warning": 1}',
    ' {"text": "", "id": -9223372036854775808, "quoted": {"delete": 1}} ',
    '{"id": 9002, "text": "\\u0023\\ud83d\\udd25\\n", "user": "withheld", '
    '"entities": {"hashtags": 1}}',
    '{"id": 9003, "text": "x", "user": {"id": "2"}, "created_at": "2024-02-30T00:00:00Z"}',
    '{"id": 9004, "text": "x", "created_at": "2024-03-14 23:00:00", "entities": {"hashtags": []}}',
    '{"id": 9005, "text": "x", "created_at": "2024-03-14T24:00:00Z"}',
    '{"id": 9006, "text": "x", "entities": {"hashtags": [{"text": "a"}, {"text": 1}, {}, 2]}}',
]
EDGE_CASE_PLACES = [
    (0.0, 0.0),
    (-0.5, 0.0),
    (90.0, -180.0),
    (91.0, 3.0),
    (None, 3.0),
    (48.1, 11.6),
]


def at(seconds: float) -> int:
    """Convert an offset in seconds from BASE_EPOCH_SECONDS to epoch microseconds."""
    return BASE_EPOCH_SECONDS * 1_000_000 + round(seconds * 1_000_000)


def post(
    post_id: int, seconds: float, text: str | None = None, entities=None, **overrides
) -> dict:
    defaults = {
        "created_at": at(int(seconds)),
        "user_id": post_id,
        "hashtag_entities": entities,
    }
    return {
        "post_id": post_id,
        "ts": at(seconds),
        "text": text,
        **defaults,
        **overrides,
    }


def message(offset: int, seconds: float, value: str | None = None, **overrides) -> dict:
    position = {"topic": "trends", "partition_id": 0, "msg_offset": offset}
    return {
        **position,
        "ts": at(seconds),
        "msg_key": str(offset),
        "msg_value": value,
        **overrides,
    }


def notice(notice_id: int, seconds: float, kind: str, **overrides) -> dict:
    return {
        "notice_id": notice_id,
        "ts": at(seconds),
        "kind": kind,
        "connection_id": 1,
        **overrides,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table])), staging_path)
    staging_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in COLUMNS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _random_time(rng: random.Random) -> float:
    """Return a time in one of several bursts (one spans midnight), often on a window boundary."""
    second = rng.choice([0, 0, 330, 1500, 3540, 3540]) + rng.randrange(120)
    return rng.choice([second // 10 * 10, second, second + 1e-6, second + rng.random()])


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    tags = [f"#t{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(5))]
    return " ".join(rng.sample(["rain", "Sun,", "goal", "Ünï", "the", "кот"], 2) + tags)


def _random_posts(rng: random.Random) -> list[dict]:
    posts = []
    for post_id in [*range(1, 401), *rng.sample(range(1, 401), 40)]:
        text, seconds = _random_text(rng), _random_time(rng)
        entities = [
            token[1:] for token in (text or "").split(" ") if token.startswith("#")
        ]
        posts.append(
            post(
                post_id,
                seconds,
                text,
                rng.choice([entities] * 6 + [None, [], [*entities, None, "", "T1"]]),
                created_at=at(
                    int(seconds)
                    - rng.choice([0, 0, 0, 1, 10, 30, 31, 70, 9000, -5, -900])
                ),
                user_id=rng.choice([1, 1, rng.randrange(2, 30)]),
                lang=rng.choice(["en", "EN", "en-gb", "de", "", "-x", None]),
                repost_of=rng.choice(
                    [None, None, post_id - 1, post_id - 1, post_id, post_id + 1, 1, -7]
                ),
                geo=rng.choice([None, *EDGE_CASE_PLACES]),
            )
        )
    # Add two posts with many tags, plus tag occurrences exactly and just over a minute apart.
    many_tags = [f"t{i}" for i in range(1, 60)]
    posts += [
        post(501, 40, " ".join(f"#{tag}" for tag in many_tags), many_tags),
        post(502, 41, "", many_tags[10:]),
    ]
    posts += [
        post(503 + n, time, "#spell")
        for n, time in enumerate([700.5, 760.5, 820.500001])
    ]
    posts = list({(row["post_id"], row["ts"]): row for row in posts}.values())
    return posts + rng.choices(posts, k=30)


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    partitions = [
        ("trends", 0),
        ("trends", 1),
        ("sports", 0),
        ("Trends", 0),
        ("a/b=ü 007", 0),
        ("", 0),
    ]
    for topic, partition in partitions:
        offset, key = rng.choice([-3, 5, 2**40 - 9]), 0
        for seconds in sorted(_random_time(rng) for _ in range(70)):
            offset += rng.choice([1] * 8 + [2, 40_000])
            key = rng.choice([key + 1] * 8 + [key, 0])
            record = message(
                offset,
                seconds - rng.choice([0] * 12 + [200, 700]),
                _random_text(rng),
                topic=topic,
                partition_id=partition,
                msg_key=rng.choice(
                    [str(key)] * 12 + [None, "", f" {key}", f"{key}\n", "9" * 19, "٣"]
                ),
            )
            messages += [record] * rng.choice([1, 1, 1, 2, 3])
    return messages


def _generate_notices(rng: random.Random, posts: list[dict]) -> list[dict]:
    notices = []
    for notice_id in range(160):
        target = rng.choice(posts)
        kind = rng.choice(["delete", "delete", "scrub_geo", "limit", "stall", "other"])
        notices.append(
            {
                **notice(notice_id, 0, kind, connection_id=rng.randrange(3)),
                "ts": target["ts"]
                + rng.choice([-60_000_001, -60_000_000, 0, 600_000_000, 600_000_001]),
                "post_id": rng.choice([target["post_id"]] * 4 + [1, None, 99_999]),
                "user_id": rng.choice([target["user_id"], None]),
                "withheld": rng.choice([None, -4, rng.randrange(500)]),
                "percent_full": rng.choice([None, rng.randrange(100)]),
            }
        )
    return notices


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, conflicting redeliveries, ties, gaps and boundary times."""
    rng = random.Random(seed)
    posts = _random_posts(rng)
    messages = _generate_messages(rng)
    bodies = [
        *EDGE_CASE_BYTES * 3,
        *((text := _random_text(rng)) and text.encode() for _ in range(150)),
    ]
    feed_payloads = [
        {
            "id": row["post_id"] + rng.choice([0, 1000]),
            "text": f"line {i}",
            "created_at": "2024-03-14T23:00:07Z",
            "user": {"id": row["user_id"]},
        }
        for i, row in enumerate(rng.choices(posts[:30], k=60))
    ]
    lines = [*EDGE_CASE_LINES, *map(json.dumps, feed_payloads)]
    phrases = [
        "RAIN sun",
        " #t2 ",
        "ÜNÏ",
        "t2",
        "",
        None,
        "#!",
        "nothing",
        "goal the t1",
        "КОТ",
    ]
    tables = {
        "posts": posts,
        "messages": messages,
        "feed_notices": _generate_notices(rng, posts),
        "flume_events": [
            {"event_id": event_id, "ts": at(_random_time(rng)), "body": body}
            for event_id, body in enumerate(bodies)
        ],
        "feed_lines": [
            {"line_id": line_id, "ts": rng.choice(posts[:30])["ts"], "raw_line": line}
            for line_id, line in enumerate(lines)
        ],
        "consumer_offsets": [
            {
                "consumer_group": rng.choice(["tag_board", "other"]),
                "topic": record["topic"],
                "partition_id": rng.choice([0, 0, 9]),
                "next_offset": record["msg_offset"]
                + rng.choice([0, 0, 0, 0, 1, -(10**6), 10**6]),
                "committed_at": at(rng.choice([-5000, 0, 600, 600, 1300, 3599, 9000])),
            }
            for record in rng.choices(messages, k=70)
        ],
        "track_rules": [
            {
                "rule_id": rule_id,
                "topic": rng.choice(["trends", "trends", "Trends", "a/b=ü"]),
                "phrase": phrase,
            }
            for rule_id, phrase in enumerate(phrases * 2)
        ],
        "post_labels": [
            {
                "post_id": post_id,
                "sentiment": rng.choice(["negative", "positive", "Positive", None]),
            }
            for post_id in range(0, 400, 3)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
