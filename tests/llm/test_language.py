import random
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashpulse.llm.language.automata import (
    LANE_BYTES,
    count_phrases,
    build_suffix_automaton,
)
from hashpulse.llm.language.identify import (
    filter_identified_languages,
    train_language_model,
)
from hashpulse.llm.queries import document_languages
from hashpulse.llm.texts import Lists
from tests.comparing import collect_rows, stored_rows
from tests.llm.corpora import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

ALPHABETS = {"xa": "abcdef", "xb": "uvwxyz", "xc": "абвгде"}


def reference_phrase_count(text: bytes, exemplar: bytes) -> int:
    count = 0
    for start in range(0, len(text), LANE_BYTES):
        remaining = text[start : start + LANE_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in exemplar:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


def counted(texts: list[str], exemplar: str) -> list[float]:
    data = Lists.of_bytes(pa.array(texts, pa.string()))
    return count_phrases(data, [build_suffix_automaton(exemplar.encode())])[0].tolist()


@given(st.lists(st.text("abcé", max_size=40), max_size=5), st.text("abé", max_size=200))
def test_phrase_counts_match_greedy_reference(texts, exemplar):
    expected = [
        reference_phrase_count(text.encode(), exemplar.encode()) for text in texts
    ]
    assert counted(texts, exemplar) == expected


def test_long_texts_are_fully_parsed():
    rng = random.Random(1)
    texts = [random_text(rng, size, "abc") for size in (900, 0, 3, 250)]
    exemplar = random_text(rng, 500, "ab")
    expected = [
        reference_phrase_count(text.encode(), exemplar.encode()) for text in texts
    ]
    assert counted(texts, exemplar) == expected


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (0, random_text(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    edge_cases = [
        (None, None, "xa"),
        (1, "", "xd"),
        (2, "123", "xd"),
        (3, "mmm nnn", None),
        *rows[:3],
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, rows + edge_cases))
    )


def predictions(spark, model, texts) -> list[tuple]:
    predictions_df = make_documents(spark, texts).select(
        "doc_id", model.predict().alias("found")
    )
    return sorted(collect_rows(predictions_df.select("doc_id", "found.*")))


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    labels = {row.doc_id: row.lang for row in stored_rows(corpus_dir, "documents")}
    actual = collect_rows(document_languages(spark, corpus_dir))
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual)
    assert all(0 <= row.score <= 1 for row in actual)
    correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(correct) / len(correct) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, "same words", "hidden" if crc32(b"%d" % i) % 4 == 2 else "seen")
        for i in range(40)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in collect_rows(document_languages(spark, str(tmp_path)))
    } == {"seen"}


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == sorted(ALPHABETS)


def test_non_alphabetic_texts_are_undetermined(spark, model):
    actual = predictions(spark, model, [None, "", " \n", "12 + 3", "😀", "́"])
    assert {row[1:] for row in actual} == {("und", 0.0, None)}


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 20_000, ALPHABETS['xa'])} {random_text(rng, 1_000, ALPHABETS['xb']) * 700}"
    actual = predictions(
        spark, model, [text, random_text(rng, 9, ALPHABETS["xc"]).upper()]
    )
    assert [row.lang for row in actual] == ["xb", "xc"]


def test_tie_breaks_alphabetically_and_splits_score(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "one two", "q"), (2, "one two", "p")])
    )
    (prediction,) = predictions(spark, tied_model, ["one two"])
    assert (prediction.lang, prediction.score) == ("p", pytest.approx(0.5))


def test_training_sample_is_bounded(spark):
    rng = random.Random(4)
    rows = [(index, random_text(rng, 200), f"l{index % 4}") for index in range(200)]
    small_model = train_language_model(documents(spark, rows), total_bytes=2_000)
    assert (
        sum(len(transitions) for _, transitions in small_model.automata.value)
        <= 2 * 2_000
    )


def test_filter_drops_unknown_scripts_and_non_alphabetic_texts(spark, model):
    known_text = random_text(random.Random(5), 20, ALPHABETS["xa"])
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, "これは知らない言葉です"),
        (3, None),
        (4, "42"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered = filter_identified_languages(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [1, 1, None]


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    empty_docs = documents(spark, [])
    empty_model = train_language_model(empty_docs)
    assert predictions(spark, empty_model, ["words"])[0][1:] == ("und", 0.0, None)
    assert (
        filter_identified_languages(
            make_documents(spark, ["words", "1"]), empty_model
        ).count()
        == 1
    )
    assert filter_identified_languages(empty_docs, empty_model).count() == 0
