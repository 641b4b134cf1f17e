"""Tests that use small datasets to exercise the code paths for large or skewed inputs."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, pmod

from hashpulse.operators.skew import salted_join
from hashpulse.plans import all_queries, get_reference_sql
from hashpulse.plans.integrity.rigging import quickly_deleted_posts
from hashpulse.plans.network.centrality import page_rank, tag_centrality
from hashpulse.plans.stores.counts import upsert_tag_totals
from hashpulse.plans.trends.scores import decayed_tag_scores
from hashpulse.sources.tables import read_table, table_path
from hashpulse.storage.scratch import Scratch
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import at, message, notice, post, write_tables


def test_partitioned_table_is_replayed_in_place(spark, tmp_path, data_dirs):
    messages_df = read_table(spark, data_dirs["small"], "messages")
    messages_df.write.partitionBy("topic").parquet(
        table_path(str(tmp_path), "messages")
    )
    totals_df = upsert_tag_totals(spark, str(tmp_path), slices=3)
    assert_matches_sql(
        totals_df, get_reference_sql(upsert_tag_totals), data_dirs["small"]
    )


def test_subsecond_peak_spanning_multiple_batches(spark, tmp_path):
    rng = random.Random(9)
    times = [*(rng.random() / 10 for _ in range(300)), 0.99, 1.5, 20_000]
    data_dir = write_tables(
        tmp_path, posts=[post(n, time, "#a") for n, time in enumerate(times)]
    )
    scores_df = decayed_tag_scores(spark, data_dir, slices=3)
    assert_same_rows(scores_df, brute_force.decayed_tag_scores(data_dir))


def test_deletion_join_handles_skewed_post_id(spark, tmp_path, monkeypatch):
    low_threshold_join = partial(salted_join, rows_per_salt=5)
    monkeypatch.setattr(
        "hashpulse.plans.integrity.rigging.salted_join", low_threshold_join
    )
    notices = [notice(second, second, "delete", post_id=1) for second in range(900)]
    data_dir = write_tables(tmp_path, posts=[post(1, 100, "#a")], feed_notices=notices)
    matches_df = quickly_deleted_posts(spark, data_dir, slices=2).select("notice_id")
    assert_same_rows(matches_df, [(second,) for second in range(40, 701)])


@pytest.mark.parametrize("tables", ["awkward"])
def test_centrality_above_broadcast_threshold(spark, data_dir, monkeypatch):
    monkeypatch.setattr("hashpulse.plans.network.centrality.MAX_BROADCAST_TAGS", 0)
    monkeypatch.setattr("hashpulse.plans.network.centrality.ROWS_PER_SALT", 5)
    expected = brute_force.tag_centrality(data_dir)
    assert_same_rows(tag_centrality(spark, data_dir), expected, tolerance=1e-7)


def test_page_rank_avoids_per_iteration_broadcast_on_medium_graph(spark, capsys):
    class PlanPrintingScratch(Scratch):
        def store(self, df):
            df.explain()
            return super().store(df)

    one, node = lit(1), col("id").alias("node")
    nodes_df = spark.range(20_000).select(
        node, one.alias("strength"), one.alias("salts")
    )
    pair_columns = {
        "set_id": col("node") % 10_000,
        "posts": one,
        "salt": pmod("node", "salts"),
    }
    members_df = nodes_df.withColumns(pair_columns).drop("strength", "salts")
    scores_df = page_rank(
        members_df, nodes_df, 0.85, 2e-9, PlanPrintingScratch(spark, "centrality")
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [1 / 20_000] * 20_000
    )


@pytest.mark.parametrize(
    "name, rows",
    [("tag_context_words", 250_000), ("suggest_tags", 3), ("similar_tags", 250_000)],
)
def test_post_with_many_tags_and_words_avoids_cartesian_product(
    spark, tmp_path, name, rows
):
    tags = [f"t{n}" for n in range(50_000)]
    text = " ".join(f"w{n}" for n in range(50_000))
    posts = [post(n, n, text, tags) for n in range(2)]
    posts += [post(8, 8, "other", ["other"]), post(9, 9_000, "w1")]
    options = {"min_posts": 2} if name == "tag_context_words" else {}
    result_df = all_queries()[name](
        spark, write_tables(tmp_path, posts=posts), **options
    )
    assert result_df.count() == rows


def test_consumer_lag_with_offset_past_log_end_for_months(spark, tmp_path):
    # A self-join of these 20,000 lag checks would produce 200 million rows.
    records = [message(offset, offset * 1_200_000) for offset in range(11)]
    commit = {
        "consumer_group": "g",
        "topic": "trends",
        "partition_id": 0,
        "committed_at": at(0),
    }
    tables = {"messages": records, "consumer_offsets": [commit | {"next_offset": 99}]}
    lag_df = all_queries()["consumer_group_lag"](
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(
        lag_df.groupBy("next_offset", "backlog").count(), [(99, 0, 20_001)]
    )


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize(
    "name", ["tag_context_words", "tag_lifecycles", "tag_sessions"]
)
def test_salting_every_key_preserves_results(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(salted_join, "__defaults__", ("inner", 2))
    query = all_queries()[name]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
