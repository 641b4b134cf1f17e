"""Check that models outperform simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from hashpulse.operators.nearest import _tiles, find_nearest_tags
from hashpulse.plans.models.forecasts import forecast_tag_counts, predict_top_ten_entry
from hashpulse.plans.models.likeness import DIMENSIONS, similar_tags
from hashpulse.plans.models.sentiment import post_sentiment
from hashpulse.plans.models.shapes import tag_shape_clusters
from hashpulse.plans.models.suggestions import suggest_tags
from hashpulse.storage.scratch import Scratch
from tests.brute_force import (
    MINUTE,
    entity_tags,
    first_posts,
    post_uses,
    tags_in,
    top_ten,
    window_counts,
)
from tests.comparing import assert_same_rows, collect_rows, stored_rows
from tests.made_up import post, write_tables

PARAMETRIZE_TABLES = pytest.mark.parametrize("tables", ["medium", "awkward"])
SENTIMENTS = ["negative", "neutral", "positive"]


def get_latest_post_timestamp(data_dir: str) -> int:
    return max(row.ts for row in stored_rows(data_dir, "posts"))


def read_rows_as_dicts(data_dir: str, table: str) -> list[dict]:
    return [row._asdict() for row in stored_rows(data_dir, table)]


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["post_sentiment"])
def test_sentiment_covers_every_post_and_depends_only_on_text(result, data_dir):
    posts = first_posts(data_dir)
    cutoff_ts = get_latest_post_timestamp(data_dir) - 30 * MINUTE
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows], [(row.post_id, row.ts >= cutoff_ts) for row in posts]
    )
    predictions = {row.post_id: row.predicted for row in rows}
    prediction_by_text = {}
    assert set(predictions.values()) <= set(SENTIMENTS)
    for row in posts:
        assert (
            prediction_by_text.setdefault(row.text or "", predictions[row.post_id])
            == predictions[row.post_id]
        )


@pytest.mark.parametrize("name, tables", [("post_sentiment", "medium")])
def test_sentiment_beats_majority_baseline_without_label_leakage(
    spark, tmp_path, result, data_dir
):
    labels = {
        row.post_id: row.sentiment for row in stored_rows(data_dir, "post_labels")
    }
    held_out = [
        row for row in collect_rows(result) if row.held_out and labels.get(row.post_id)
    ]
    baseline_accuracy = max(
        Counter(labels[row.post_id] for row in held_out).values()
    ) / len(held_out)
    assert (
        mean(row.predicted == labels[row.post_id] for row in held_out)
        >= baseline_accuracy + 0.3
    )

    labels.update((row.post_id, "negative") for row in held_out)
    label_rows = [
        {"post_id": post_id, "sentiment": label} for post_id, label in labels.items()
    ]
    altered_dir = write_tables(
        tmp_path,
        posts=read_rows_as_dicts(data_dir, "posts")[::-1],
        post_labels=label_rows,
    )
    assert_same_rows(post_sentiment(spark, altered_dir), result)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["top_tag_sentiment"])
def test_streaming_sentiment_matches_batch_predictions(spark, result, data_dir):
    predictions = {
        row.post_id: row.predicted
        for row in collect_rows(post_sentiment(spark, data_dir))
    }
    sentiment_counts = Counter(
        (row.ts - row.ts % MINUTE, tag, predictions[row.post_id])
        for row in first_posts(data_dir)
        for tag in tags_in(row.text)
    )
    expected = [
        (
            window_end - MINUTE,
            rank,
            tag,
            counts[tag],
            *(
                sentiment_counts[window_end - MINUTE, tag, sentiment]
                for sentiment in SENTIMENTS
            ),
        )
        for window_end, counts in window_counts(post_uses(data_dir), 60, 60).items()
        for rank, tag in enumerate(top_ten(counts), 1)
    ]
    assert_same_rows(result, expected)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["suggest_tags"])
def test_suggestions(tables, result, data_dir):
    posts = first_posts(data_dir)
    cutoff_ts = get_latest_post_timestamp(data_dir) - 30 * MINUTE
    train_counts = Counter(
        tag for row in posts if row.ts < cutoff_ts for tag in entity_tags(row)
    )
    held_out_tags = {
        row.post_id: entity_tags(row) for row in posts if row.ts >= cutoff_ts
    }
    rows = collect_rows(result)
    suggestions = defaultdict(set)
    assert_same_rows(
        [row[:2] for row in rows],
        [(post_id, rank) for post_id in held_out_tags for rank in (1, 2, 3)],
    )
    for row in rows:
        suggestions[row.post_id].add(row.tag)
    assert all(
        len(tags) == 3 and tags <= train_counts.keys() for tags in suggestions.values()
    )
    if tables == "medium":
        hit_rate = mean(
            bool(tags & suggestions[post_id])
            for post_id, tags in held_out_tags.items()
            if tags
        )
        assert (
            hit_rate
            >= mean(
                bool(tags & {*top_ten(train_counts)[:3]})
                for tags in held_out_tags.values()
                if tags
            )
            + 0.1
        )


def test_suggestions_ignore_tags_in_input_post(spark, tmp_path):
    train_posts = [post(n, n, "wet #rain", ["rain"]) for n in range(5)]
    train_posts += [post(n, n, "dry #sun", ["Sun"]) for n in range(5, 20)]
    held_out_posts = [
        post(21, 5000, "wet #sun", ["sun"]),
        post(22, 5000, "x#wet ＃wet"),
        post(23, 5000, None),
    ]
    expected_tags = {21: ["rain", "sun"], 22: ["sun", "rain"], 23: ["sun", "rain"]}
    assert_same_rows(
        suggest_tags(spark, write_tables(tmp_path, posts=train_posts + held_out_posts)),
        [
            (post_id, rank, tag)
            for post_id, tags in expected_tags.items()
            for rank, tag in enumerate(tags, 1)
        ],
    )


def get_last_hour_counts(data_dir: str):
    """Yield (minute start, previous tag counts, current tag counts) for the last 60 minutes."""
    counts_by_end = window_counts(post_uses(data_dir), 60, 60)
    last_minute = get_latest_post_timestamp(data_dir) // MINUTE
    for start in range((last_minute - 59) * MINUTE, (last_minute + 1) * MINUTE, MINUTE):
        yield start, counts_by_end[start], counts_by_end[start + MINUTE]


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["forecast_tag_counts"])
def test_forecasts(tables, result, data_dir):
    rows = collect_rows(result)
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (start, tag, previous_counts[tag], current_counts[tag])
            for start, previous_counts, current_counts in get_last_hour_counts(data_dir)
            for tag in top_ten(previous_counts)
        ],
    )
    assert all(0 <= row.forecast_n < float("inf") for row in rows)
    if tables == "medium":
        baseline_error = sum(abs(row.previous_n - row.actual_n) for row in rows)
        assert (
            sum(abs(row.forecast_n - row.actual_n) for row in rows)
            <= 0.8 * baseline_error
        )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["predict_top_ten_entry"])
def test_top_ten_entry_predictions(tables, result, data_dir):
    rows = collect_rows(result)
    expected = [
        (start, tag, previous_counts[tag], tag in top_ten(current_counts))
        for start, previous_counts, current_counts in get_last_hour_counts(data_dir)
        for tag in previous_counts.keys() - top_ten(previous_counts)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)

    def compute_roc_auc(column: str) -> float:
        positive_scores = [getattr(row, column) for row in rows if row.entered]
        negative_scores = [getattr(row, column) for row in rows if not row.entered]
        return (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2

    if tables == "medium":
        assert compute_roc_auc("probability") >= max(
            0.8, compute_roc_auc("previous_n") - 0.01
        )


@pytest.mark.parametrize("query", [forecast_tag_counts, predict_top_ten_entry])
def test_predictions_use_only_data_before_target_minute(
    spark, tmp_path, data_dirs, query
):
    data_dir = data_dirs["medium"]
    cutoff_ts = (get_latest_post_timestamp(data_dir) // MINUTE - 30) * MINUTE
    posts = [
        row | {"text": "#other"} if row["ts"] >= cutoff_ts else row
        for row in read_rows_as_dicts(data_dir, "posts")
    ]
    original, altered = (
        [
            (*row[:3], row[4])
            for row in collect_rows(query(spark, input_dir))
            if row.minute_start <= cutoff_ts
        ]
        for input_dir in (data_dir, write_tables(tmp_path, posts=posts))
    )
    assert_same_rows(altered, original, tolerance=1e-4)


def check_shape_clusters(result, data_dir):
    timestamps_by_tag = defaultdict(list)
    for ts, tag in sorted(post_uses(data_dir)):
        timestamps_by_tag[tag].append(ts)
    profiles = {}
    for tag, timestamps in timestamps_by_tag.items():
        if len(timestamps) >= 10 and timestamps[0] < timestamps[-1]:
            bins = [
                min(9, (ts - timestamps[0]) * 10 // (timestamps[-1] - timestamps[0]))
                for ts in timestamps
            ]
            profiles[tag] = np.bincount(bins, minlength=10) / len(timestamps)
    rows = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in rows],
        [(tag, len(timestamps_by_tag[tag])) for tag in profiles],
    )
    clusters = range(min(4, len({tuple(profile) for profile in profiles.values()})))
    assert {row.cluster for row in rows} == set(clusters)
    centroids = np.array(
        [
            np.mean([profiles[row.tag] for row in rows if row.cluster == c], axis=0)
            for c in clusters
        ]
    )
    distances = {
        tag: np.linalg.norm(centroids - profile, axis=1)
        for tag, profile in profiles.items()
    }
    assert all(
        row.distance == pytest.approx(distances[row.tag][row.cluster]) for row in rows
    )
    assert (
        mean(bool(row.distance <= distances[row.tag].min() + 1e-9) for row in rows)
        >= 0.95
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["tag_shape_clusters"])
def test_shape_clusters(result, data_dir):
    check_shape_clusters(result, data_dir)


@pytest.mark.parametrize("texts", [["#a #b"] * 10, ["#a #b #c #c"] + ["#a #b #c"] * 9])
def test_fewer_shapes_than_clusters(spark, tmp_path, texts):
    posts = [post(n, n, text) for n, text in enumerate(texts)] + [
        post(99, 0, "#once " * 10)
    ]
    data_dir = write_tables(tmp_path, posts=posts)
    check_shape_clusters(tag_shape_clusters(spark, data_dir), data_dir)


def test_tags_with_shared_vocabulary_are_similar_without_cooccurring(spark, tmp_path):
    rng = random.Random(1)
    posts = [post(0, 0, None, ["theme0_0"]), post(1, 0, "no tags", [])]
    for post_id in range(2, 900):
        theme = rng.randrange(6)
        words = [f"own{theme}x{rng.randrange(12)}" for _ in range(3)] + [
            f"any{rng.randrange(30)}" for _ in range(6)
        ]
        posts.append(
            post(
                post_id, post_id, " ".join(words), [f"theme{theme}_{rng.randrange(4)}"]
            )
        )
    rows = collect_rows(similar_tags(spark, write_tables(tmp_path, posts=posts), k=3))
    assert len(rows) == 6 * 4 * 3
    assert all(
        row.tag != row.similar_tag and row.tag[:6] == row.similar_tag[:6]
        for row in rows
    )
    assert all(row.shared_posts == 0 for row in rows)


def test_nearest_tags_are_exact_at_full_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(300, DIMENSIONS)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        [(f"t{row}", 3, vector.tolist()) for row, vector in enumerate(matrix)],
        "tag string, posts bigint, vector array<float>",
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest_indices = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:4]
    assert_same_rows(
        find_nearest_tags(vectors_df, 3, Scratch(spark, "nearest"), recall=1).drop(
            "similarity"
        ),
        [
            (f"t{row}", rank, f"t{neighbour}")
            for row, neighbours in enumerate(nearest_indices)
            for rank, neighbour in enumerate(neighbours, 1)
        ],
    )


def test_nearest_tags_are_found_across_tiles_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(250, DIMENSIONS)).repeat(4, axis=0)
    matrix = np.vstack(
        [centroids + 0.3 * rng.normal(size=centroids.shape), np.ones((500, DIMENSIONS))]
    )
    cluster_by_tag = {f"t{row}": min(row // 4, 250) for row in range(len(matrix))}
    vectors_df = spark.createDataFrame(
        zip(cluster_by_tag, matrix.tolist()), "tag string, vector array<float>"
    )
    rows = collect_rows(
        find_nearest_tags(vectors_df, 3, Scratch(spark, "nearest"), tile_side=100)
    )
    correct_count = sum(
        cluster_by_tag[row.tag] == cluster_by_tag[row.similar_tag] for row in rows
    )
    assert (
        len(rows)
        == len({(row.tag, row.similar_tag) for row in rows})
        == 3 * len(matrix)
    )
    assert correct_count >= 0.98 * len(rows)


def test_vectors_are_not_replicated_per_probed_cell(spark, monkeypatch):
    captured_tiles = []

    def capture_tiles(*args):
        captured_tiles.append(_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr("hashpulse.operators.nearest._tiles", capture_tiles)
    matrix = np.random.default_rng(3).normal(size=(400, DIMENSIONS))
    vectors_df = spark.createDataFrame(
        [(f"t{row}", vector.tolist()) for row, vector in enumerate(matrix)],
        "tag string, vector array<float>",
    )
    single_shard_df = find_nearest_tags(vectors_df, 3, Scratch(spark, "nearest"))
    assert captured_tiles[0].count() == 2 * len(matrix)
    multi_shard_df = find_nearest_tags(
        vectors_df, 3, Scratch(spark, "nearest"), tile_side=50
    )
    assert_same_rows(
        multi_shard_df.drop("similarity"),
        collect_rows(single_shard_df.drop("similarity")),
    )


def test_sparse_vector_search_prunes_candidates_with_high_recall(spark, monkeypatch):
    captured_tiles = []

    def capture_tiles(*args):
        captured_tiles.append(_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr("hashpulse.operators.nearest._tiles", capture_tiles)
    rng = np.random.default_rng(4)
    nonzero_counts = rng.choice([2, 6, 12, 100], size=20_000, p=[0.1, 0.5, 0.38, 0.02])
    matrix = np.zeros((len(nonzero_counts), DIMENSIONS), np.float32)
    for vector, count in zip(matrix, nonzero_counts):
        vector[rng.choice(DIMENSIONS, count, replace=False)] = rng.normal(size=count)
    vectors_df = spark.createDataFrame(
        [(str(row), vector) for row, vector in enumerate(matrix.tolist())],
        "tag string, vector array<float>",
    )
    nearest_df = find_nearest_tags(
        vectors_df, 3, Scratch(spark, "nearest"), tile_side=400
    )
    tile_counts_df = (
        captured_tiles[0]
        .groupBy("shelf", "row", "column")
        .pivot("asks", [True, False])
        .count()
    )
    assert (
        sum(row.true * row.false for row in tile_counts_df.fillna(0).collect())
        < 0.1 * len(matrix) ** 2
    )

    rows = collect_rows(nearest_df)
    neighbours = defaultdict(dict)
    for row in rows:
        neighbours[int(row.tag)][int(row.similar_tag)] = row.similarity
    assert len(rows) == sum(map(len, neighbours.values())) == 3 * len(matrix)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for count in set(nonzero_counts):
        query_ids = np.flatnonzero(nonzero_counts == count)[:400]
        correct_count = 0
        for query_id, cosines in zip(
            query_ids, unit_vectors[query_ids] @ unit_vectors.T
        ):
            cosines[query_id] = 0
            neighbour_cosines = cosines[list(neighbours[query_id])]
            assert list(neighbours[query_id].values()) == pytest.approx(
                neighbour_cosines, abs=1e-4
            )
            correct_count += (neighbour_cosines >= np.sort(cosines)[-3]).sum()
        assert correct_count >= 0.9 * 3 * len(query_ids)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["similar_tags"])
def test_similar_tags_report_shared_post_counts(result, data_dir):
    post_ids_by_tag = defaultdict(set)
    for row in first_posts(data_dir):
        for tag in entity_tags(row):
            post_ids_by_tag[tag].add(row.post_id)
    rows = collect_rows(result)
    assert rows and all(
        0 < row.similarity <= 1 and row.tag != row.similar_tag for row in rows
    )
    assert all(
        row.shared_posts
        == len(post_ids_by_tag[row.tag] & post_ids_by_tag[row.similar_tag])
        for row in rows
    )


def test_similar_tags_have_high_recall_on_medium_dataset(spark, tmp_path, data_dirs):
    rows = collect_rows(
        similar_tags(spark, data_dirs["medium"], output_dir=f"{tmp_path}/vectors")
    )
    tags, _, vectors = zip(*collect_rows(spark.read.parquet(f"{tmp_path}/vectors")))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    top_cosines = np.sort(cosines)[:, -5:]
    threshold_by_tag = dict(zip(tags, top_cosines[:, 0]))
    assert len(tags) > 1_000
    assert (
        sum(row.similarity >= threshold_by_tag[row.tag] - 1e-4 for row in rows)
        >= 0.9 * (top_cosines > 0).sum()
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("name", ["recommend_tags_to_accounts"])
def test_recommendations_exclude_used_tags_and_beat_popularity_baseline(
    tables, result, data_dir
):
    cutoff_ts = get_latest_post_timestamp(data_dir) - 30 * MINUTE
    train_tags = defaultdict(set)
    held_out_tags = defaultdict(set)
    for row in first_posts(data_dir):
        for tag in entity_tags(row):
            (train_tags if row.ts < cutoff_ts else held_out_tags)[row.user_id].add(tag)
    account_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(account_counts, key=lambda tag: (-account_counts[tag], tag))
    baseline_tags = {
        user: [tag for tag in popular_tags if tag not in used_tags][:10]
        for user, used_tags in train_tags.items()
    }
    rows = collect_rows(result)
    recommended_tags = defaultdict(set)
    expected_ranks = [
        (user, rank)
        for user, tags in baseline_tags.items()
        for rank in range(1, len(tags) + 1)
    ]
    assert_same_rows([row[:2] for row in rows], expected_ranks)
    for row in rows:
        assert (
            row.tag in account_counts
            and row.tag not in train_tags[row.user_id] | recommended_tags[row.user_id]
        )
        recommended_tags[row.user_id].add(row.tag)
    if tables == "medium":
        new_tags = {
            user: tags
            for user in train_tags
            if (tags := held_out_tags[user] - train_tags[user])
        }
        hit_rate, baseline_hit_rate = (
            mean(
                not tags.isdisjoint(recommendations[user])
                for user, tags in new_tags.items()
            )
            for recommendations in (recommended_tags, baseline_tags)
        )
        assert hit_rate >= baseline_hit_rate + 0.07
