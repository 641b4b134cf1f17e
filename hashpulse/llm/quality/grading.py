"""A document quality classifier trained on ordinal ratings.

Each text is represented as a set of hashed words and word shapes, such as ``Aa,`` or ``A!!``.
Spark extracts these features from a bounded sample of rated documents, and a cumulative-link model
is fitted to them. Inference is a single map over the full texts, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from hashpulse.llm.quality.ordinal import fit_cumulative_link, tail_probabilities
from hashpulse.llm.texts import Lists, hash_strings, map_texts, split_words
from hashpulse.storage.scratch import Scratch

# Size of the hashed feature space, which also caps the number of model weights.
NUM_HASH_BUCKETS = 2**22
# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol.
WORD_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"\p{Lu}+": "A", r"\pN+": "9"}
# Bucket that replaces a word's shape feature from its third consecutive occurrence onwards.
REPEATED_WORD_FEATURE = 0
# A feature must occur in at least this many rated documents to get a weight.
MIN_DOC_FREQUENCY = 2


def _extract_features(texts: pa.Array) -> Lists:
    vocabulary, words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", ""
    )
    shapes = vocabulary
    for pattern, symbol in WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    # Invert the hash bits so that the shape "a" and the word "a" are different features.
    shape_hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    buckets = (
        np.column_stack([hash_strings(normalized), shape_hashes]) % NUM_HASH_BUCKETS
    ).astype(np.int32)
    features = buckets.take(words.values, axis=0)
    codes = words.values
    rows = words.rows()
    is_repeated = (
        (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (rows[2:] == rows[:-2])
    )
    features[2:, 1][is_repeated] = REPEATED_WORD_FEATURE
    return Lists(features.ravel(), 2 * words.offsets).distinct()


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: sorted observed ``grades``, their cutpoints, and the non-zero weights."""

    grades: np.ndarray
    cuts: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def grade(self, at_least: float, text: Column | str = "text") -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, ``P(grade >= at_least)``.

        A text that is null or has no words gets the lowest grade with probability 1. A model
        trained on a single grade always predicts it, and one trained on no ratings returns null.
        The result depends only on the text, so duplicate rows get the same grade and other columns
        are ignored.
        """
        return_type = "struct<expected_grade: double, tail_probability: double>"
        if not len(self.grades):
            return lit(None).cast(return_type)

        def grade_texts(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            weights = np.zeros(NUM_HASH_BUCKETS, np.float32)
            weights[self.buckets] = self.weights
            tail_probs = tail_probabilities(
                features.looked_up(weights).sums(), self.cuts
            )
            tail_probs[features.sizes() == 0, 1:] = 0
            fields = {
                "expected_grade": pa.array(-np.diff(tail_probs) @ self.grades),
                "tail_probability": pa.array(
                    tail_probs[:, np.searchsorted(self.grades, at_least)]
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), fields)

        return map_texts(grade_texts, return_type, text)

    def select(
        self, docs: DataFrame, at_least: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to rows where ``P(grade >= at_least)`` is at least ``min_probability``.

        A model trained on no ratings keeps every row.
        """
        return docs.where(is_selected(self.grade(at_least), min_probability))


def is_selected(prediction: Column, min_probability: float = 0.5) -> Column:
    """Return whether a ``QualityModel.grade`` result meets ``min_probability`` or is null."""
    return coalesce(prediction.tail_probability >= min_probability, lit(True))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    max_features: int = 4_000_000,
    l1_penalty: float = 1.0,
) -> QualityModel:
    """Train a model on ``ratings`` (``doc_id`` and a numeric ``grade``) and the rated texts.

    Training data is sampled by hash and capped at ``max_ratings`` rows and ``max_features`` total
    features across all texts. Ratings are ignored if they contain a null or if their document is
    missing or has no words. Identical ratings are deduplicated; conflicting ones are all kept.
    """

    def hash_features(texts: pa.Array) -> pa.Array:
        return _extract_features(texts).to_arrow()

    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    sort_keys = [xxhash64("doc_id"), "doc_id", "grade"]
    sampled_ratings = broadcast(valid_ratings.orderBy(sort_keys).limit(max_ratings))
    features_col = map_texts(hash_features, "array<int>", "text").alias("features")
    rated = (
        docs.select("doc_id", "text")
        .join(sampled_ratings, "doc_id")
        .select("doc_id", "grade", features_col)
    )
    with Scratch(docs.sparkSession, "ratings") as scratch:
        rated = scratch.store(rated.withColumn("size", size("features"))).where(
            "size > 0"
        )
        sizes = rated.groupBy("doc_id", "grade").agg(F.sum("size").alias("size"))
        # The unpartitioned window runs in a single task, but over at most ``max_ratings`` rows.
        running_totals = sizes.withColumn(
            "size", F.sum("size").over(Window.orderBy(sort_keys))
        )
        within_budget = broadcast(running_totals.where(col("size") <= max_features))
        sample = rated.join(within_budget, ["doc_id", "grade"], "left_semi").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("grade", "ascending")])

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    features = Lists.from_arrow(sample["features"])
    is_frequent = (
        np.bincount(features.values, minlength=NUM_HASH_BUCKETS) >= MIN_DOC_FREQUENCY
    )
    buckets = np.flatnonzero(is_frequent)
    reindexed = features.where(is_frequent[features.values]).looked_up(
        np.cumsum(is_frequent) - 1
    )
    weights, cutpoints = fit_cumulative_link(
        reindexed, levels, len(buckets), l1_penalty
    )
    return QualityModel(grades, cutpoints, buckets[weights != 0], weights[weights != 0])
