"""Tests for tag and entity extraction, word tokenization and keyword matching."""

import random

import pytest
from pyspark.sql import functions as F

from hashpulse.functions import text
from hashpulse.operators.keywords import build_keyword_filter
from hashpulse.plans.ingestion.raw import unpack_event_bodies
from hashpulse.plans.ingestion.tags import repair_truncated_tags
from tests.brute_force import tags_in
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.made_up import at, post, write_tables


def apply_column_function(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def generate_random_texts(fragments: list[str]) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]


def test_tags_are_space_delimited_tokens_starting_with_hash(spark):
    texts = generate_random_texts([*"##  aB,\n\t", "\N{NO-BREAK SPACE}", "\N{FIRE}"])
    assert apply_column_function(spark, text.hashtags, [*texts, None]) == [
        *map(tags_in, texts),
        None,
    ]


def test_extracts_hashtag_entities(spark):
    expected = {
        "(#a), #B_2 #a": ["a", "B_2", "a"],
        "#1 #_ #1x": ["1x"],
        "x#a &#a ##b #c#d": ["b", "c"],
        "#кот #cafe\N{COMBINING ACUTE ACCENT}": ["кот", "cafe"],
    }
    assert apply_column_function(spark, text.entities_in, expected) == list(
        expected.values()
    )


def test_tokenizes_text_into_lowercase_words(spark):
    expected = {
        None: [],
        "#!": [],
        "It's\vWELL-known @Ünï": ["it", "s", "well", "known", "ünï"],
    }
    assert apply_column_function(spark, text.words, expected) == list(expected.values())


def test_removes_entire_tokens_containing_markers(spark):
    markers, texts = ["#", "@", "://"], generate_random_texts(
        [*"#@:/   aab\n", "://", "\N{FIRE}"]
    )
    results = apply_column_function(
        spark, lambda col: text.remove_tokens_containing(col, markers), texts
    )
    for original, cleaned in zip(texts, results):
        expected = [
            token
            for token in original.split(" ")
            if not any(m in token for m in markers)
        ]
        assert cleaned.split() == " ".join(expected).split()


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    # Synthetic byte strings with many truncated, overlong and surrogate sequences.
    rng, pool = (
        random.Random(5),
        b"#a \x00\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe3\xed\xef\xf0\xf4\xff",
    )
    bodies = [bytes(rng.choices(pool, k=rng.randrange(8))) for _ in range(5000)]
    expected = [body.decode("utf-8", "replace") for body in bodies]
    assert apply_column_function(spark, text.decode_utf8, bodies, "binary") == expected


def test_event_bodies_are_unpacked_and_repaired(spark, tmp_path):
    # Synthetic event bodies, deliberately corrupted.
    expected = {
        None: [],
        b"": [],
        b"\0\xfe": [],
        "#кот\n\ufffd".encode(): [("#кот\n\ufffd", None)],
        "#a".encode("utf-8-sig"): [("#a", None)],
        "#café au lait".encode("latin-1"): [("#café au lait", "latin1")],
        "#кот".encode()[:-1]: [("#ко", "cut")],
        b"\xff " + "#кот".encode(): [("\ufffd #кот", "garbled")],
        b"\x01\0\x85\x02one\t#a\0\xfe\x90\x02#b": [
            ("one\t#a", "framed"),
            ("#b", "framed"),
        ],
    }
    events = [
        {"event_id": n, "ts": at(0), "body": body} for n, body in enumerate(expected)
    ]
    assert_same_rows(
        unpack_event_bodies(spark, write_tables(tmp_path, flume_events=events)),
        [
            (event_id, at(0), part_no, *part)
            for event_id, parts in enumerate(expected.values())
            for part_no, part in enumerate(parts)
        ],
    )


def test_recovered_text_round_trips_to_original_bytes(spark, data_dirs):
    bodies = {
        row.event_id: row.body
        for row in stored_rows(data_dirs["medium"], "flume_events")
    }
    rows = collect_rows(unpack_event_bodies(spark, data_dirs["medium"]))
    assert {row.fault for row in rows} >= {None, "framed", "cut", "latin1"}
    for row in rows:
        body = bodies[row.event_id]
        if row.fault is None:
            assert row.text == body.decode("utf-8-sig")
        elif row.fault != "garbled":
            assert (
                row.text.encode("latin-1" if row.fault == "latin1" else "utf-8") in body
            )


def test_truncated_tag_is_repaired_only_on_unique_entity_match(spark, tmp_path):
    # Synthetic post texts, deliberately truncated.
    entities = [
        ["rain", "rain", "sun", None],
        ["rain"],
        ["rain", "rail"],
        ["Rain"],
        [],
        None,
    ]
    posts = [
        post(post_id, 0, "wet #ra…", tags) for post_id, tags in enumerate(entities)
    ]
    posts += [
        posts[0],
        post(7, 0, "#ra… on", ["rain"]),
        post(8, 0, "#…", ["кот"]),
        post(9, 0),
    ]
    repairs_df = repair_truncated_tags(spark, write_tables(tmp_path, posts=posts))
    assert_same_rows(
        repairs_df, [("#ra…", "#rain", 2), ("#ra…", None, 4), ("#…", "#кот", 1)]
    )


TEXTS = [None, "", "Heavy #RAIN!", "rain, sun", "rainy", "sun"]


@pytest.mark.parametrize(
    "keywords, kept",
    [
        (["rain"], ["Heavy #RAIN!", "rain, sun"]),
        ([" SUN  #rain", "rainy", None], ["rain, sun", "rainy"]),
        (["sun heavy"], []),
        ([None, "", "#!"], TEXTS),
        ([], TEXTS),
    ],
)
def test_keyword_filter(spark, keywords, kept):
    df = spark.createDataFrame([(value,) for value in TEXTS], "text string")
    assert_same_rows(
        build_keyword_filter(spark, keywords)(df), [(text,) for text in kept]
    )


def test_keywords_must_be_a_list(spark):
    with pytest.raises(TypeError):
        build_keyword_filter(spark, "rain")
