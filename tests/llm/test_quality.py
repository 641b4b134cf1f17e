import random

import numpy as np
import pytest

from hashpulse.llm.quality.grading import train_quality_model
from hashpulse.llm.quality.ordinal import loss_gradient
from hashpulse.llm.queries import CLEAN, labels_to_grades, quality_grades
from hashpulse.llm.tables import read_corpus
from hashpulse.llm.texts import Lists
from tests.comparing import collect_rows, stored_rows
from tests.llm.corpora import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Marker word for each grade in the synthetic texts.
RATING_WORDS = {1: "dreadful", 2: "poor", 4: "decent", 5: "superb"}


def ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def graded(docs, model, min_grade) -> list[tuple]:
    graded_df = docs.select("doc_id", model.grade(min_grade).alias("graded"))
    return sorted(collect_rows(graded_df.select("doc_id", "graded.*")))


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(1)
    grades = [*RATING_WORDS] * 40
    texts = [f"{random_text(rng, 30)} {RATING_WORDS[grade]}" for grade in grades]
    edge_cases = [(0, grades[0]), (None, 3), (5, None), (999, 3), (len(texts), 3)]
    docs = with_clashing_columns(make_documents(spark, [*texts, None]))
    return docs, ratings(spark, [*enumerate(grades), *edge_cases])


@pytest.fixture(scope="module")
def model(rated):
    return train_quality_model(*rated)


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = Lists(rng.integers(0, 5, 60), np.arange(0, 61, 3))
    levels = np.arange(20) % 4

    def loss(params: np.ndarray) -> float:
        thresholds = np.cumsum([params[5], *np.exp(params[6:])])
        scores = np.array([params[features[row]].sum() for row in range(20)])
        cumulative_probs = 1 / (1 + np.exp(scores[:, None] - thresholds))
        return -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[np.arange(20), levels]
        ).sum()

    point = rng.normal(size=8)
    numerical_grad = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    assert loss_gradient(features, levels, point[:5], point[5:]) == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_classifies_held_out_documents_by_quality(spark, corpus_dir):
    large_dir = corpus_dir.replace("sf0.01", "sf0.1")
    docs = read_corpus(spark, large_dir)
    labels = labels_to_grades(read_corpus(spark, large_dir, "labels"))
    trained_model = train_quality_model(docs, labels.where("doc_id < 7000"))
    true_grades = dict(labels.where("doc_id >= 7000").collect())
    predictions = [
        row for row in graded(docs, trained_model, CLEAN) if row.doc_id in true_grades
    ]
    for grade in range(3):
        accepted = [
            row.tail_probability >= 0.5
            for row in predictions
            if true_grades[row.doc_id] == grade
        ]
        assert (
            np.mean(accepted) >= 0.97 if grade == CLEAN else np.mean(accepted) <= 0.2
        ), grade


def test_query_grades_every_document(spark, corpus_dir):
    actual = collect_rows(quality_grades(spark, corpus_dir))
    assert len(actual) == len(stored_rows(corpus_dir, "documents"))
    assert all(
        2 * row.tail_probability <= row.expected_grade + 1e-9 <= 2.001 for row in actual
    )
    assert all(row.keep == (row.tail_probability >= 0.5) for row in actual)


def test_grades_and_tail_probabilities_are_monotonic(spark, model):
    assert model.grades.tolist() == [*RATING_WORDS] and (np.diff(model.cuts) > 0).all()
    docs = make_documents(spark, [f"unseen {word}" for word in RATING_WORDS.values()])
    predicted_grades = [row.expected_grade for row in graded(docs, model, 3)]
    assert predicted_grades == pytest.approx([*RATING_WORDS], abs=0.4)
    tail_probs = np.array(
        [
            [row[2] for row in graded(docs, model, min_grade)]
            for min_grade in (1, 3, 5, 6)
        ]
    )
    assert (np.diff(tail_probs, axis=0) < 0).all() and tail_probs[[0, -1]].tolist() == [
        [1] * 4,
        [0] * 4,
    ]


def test_select_uses_full_text_and_drops_blank_documents(spark, model):
    padding = "filler " * 600_000
    rows = [
        (1, padding + "superb"),
        (2, padding + "poor"),
        (3, None),
        (4, " "),
        *[(None, "decent")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    selected = model.select(docs, at_least=4)
    assert selected.columns == docs.columns
    assert [row.doc_id for row in selected.select("doc_id").collect()] == [
        1,
        None,
        None,
    ]
    assert model.select(documents(spark, []), at_least=4).count() == 0


@pytest.mark.parametrize("bound", [{"max_ratings": 1}, {"max_features": 40}])
def test_sample_capped_to_one_grade_predicts_that_grade(spark, rated, bound):
    small_model = train_quality_model(*rated, **bound)
    assert graded(make_documents(spark, ["anything"]), small_model, 1) == [
        (0, *small_model.grades, 1.0)
    ]


def test_empty_model_returns_null_grades_and_keeps_documents(spark):
    docs = make_documents(spark, ["some words"])
    empty_model = train_quality_model(docs, ratings(spark, []))
    assert graded(docs, empty_model, 1) == [(0, None, None)]
    assert empty_model.select(docs, 1).count() == 1
