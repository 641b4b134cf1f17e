"""Check that operators that split large groups across partitions match single-partition results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from hashpulse.operators.cooccurrence import TagCooccurrence, tag_sets
from hashpulse.operators.graphs import connected_components, find_roots
from hashpulse.operators.ranking import RangePartitionedRows, rank_within_groups
from hashpulse.operators.runs import find_runs
from hashpulse.operators.skew import salted_join
from hashpulse.plans.network.groups import tag_communities, tag_components
from hashpulse.plans.network.neighbours import related_tags
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch
from tests.brute_force import tag_weights
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import post, write_tables


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small test inputs still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_and_running_sums_continue_across_partitions(
    spark, scratch, many_tasks
):
    partitioned = RangePartitionedRows(spark.range(499, -1, -1), ["id"], scratch)
    running_sum, total = partitioned.running_sum("id")
    assert len(partitioned.rows.inputFiles()) > 1 and total == sum(range(500))
    assert_same_rows(
        partitioned.rows.select("id", partitioned.position(), running_sum),
        zip(range(500), range(1, 501), accumulate(range(500))),
    )


def test_weighted_rows_span_multiple_positions(spark, scratch, many_tasks):
    df = spark.range(500).withColumn("width", col("id") % 3 + 1)
    partitioned = RangePartitionedRows(df, ["id"], scratch, places="width")
    *starts, end = accumulate((number % 3 + 1 for number in range(500)), initial=1)
    assert partitioned.last_position() == end - 1
    assert_same_rows(
        partitioned.rows.select("id", partitioned.position()), enumerate(starts)
    )


def test_skewed_group_is_ranked_across_partitions(spark, scratch, many_tasks):
    sizes = {"a": 1, "hot": 400, "z": 30}
    rows = [(group, value) for group, size in sizes.items() for value in range(size)]
    df = spark.createDataFrame(rows, "key string, value int")
    expected = [(group, value, value + 1, sizes[group]) for group, value in rows]
    assert_same_rows(rank_within_groups(df, ["key"], ["value"], scratch), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, many_tasks, how
):
    keys = (
        ["hot"] * 400 + ["hot without a fact"] * 600 + ["cold", "cold", "unknown", None]
    )
    skewed_df = spark.createDataFrame(enumerate(keys), "id bigint, key string")
    lookup = [("hot", "x"), ("hot", "y"), ("cold", "z"), ("unused", "z")]
    lookup = spark.createDataFrame(lookup, "key string, fact string")
    joined_df = salted_join(
        skewed_df, lookup, skewed_df.groupBy("key").count(), "id", how, rows_per_salt=10
    )
    assert_same_rows(joined_df, skewed_df.join(lookup, "key", how))
    partition_sizes = Counter(
        row[0] for row in collect_rows(joined_df.select(spark_partition_id(), "*"))
    )
    assert max(partition_sizes.values()) < 500


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_runs_do_not_depend_on_block_size(spark, block_size):
    positions = sorted(random.Random(2).sample(range(-100, 100), 150))
    df = spark.createDataFrame(
        [("k", position, 1) for position in positions], ["key", "place", "n"]
    )
    runs_df = find_runs(
        df, ["key"], "place", block_size, lambda a, b: b.place > a.place + 1
    )
    expected, previous_end = [], None
    for _, run in groupby(
        positions, lambda position: position - positions.index(position)
    ):
        run = list(run)
        expected.append((len(expected) + 1, previous_end, run[0], run[-1], len(run)))
        previous_end = run[-1]
    actual_df = runs_df.select(
        "run_no", array("before.place", "first.place", "last.place"), "n"
    )
    assert_same_rows(
        [(run_no, *bounds, n) for run_no, bounds, n in collect_rows(actual_df)],
        expected,
    )


def test_finds_roots_of_long_chain_and_wide_tree(spark, scratch):
    chain, star = range(1, 300), range(1001, 1300)
    edges = [*((node, node - 1) for node in chain), *((node, 1000) for node in star)]
    roots_df = find_roots(
        spark.createDataFrame(edges, "node bigint, parent bigint"), scratch
    )
    assert_same_rows(
        roots_df, [*((n, 0, n) for n in chain), *((n, 1000, 1) for n in star)]
    )


def test_connected_components_of_shuffled_paths(spark, scratch):
    nodes = random.Random(4).sample(range(120), 120)
    paths = [nodes[:100], nodes[100:119], nodes[119:]]
    edges = [edge for path in paths for edge in pairwise(path)]
    components_df = connected_components(
        spark.range(120).toDF("node"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
        scratch,
    )
    assert_same_rows(
        components_df, [(node, min(path)) for path in paths for node in path]
    )


def scattered_sets(rng: random.Random) -> list[list[str]]:
    tags = [f"t{number}" for number in range(25)]
    tag_lists = [rng.sample(tags, rng.randrange(12)) for _ in range(40)]
    return tag_lists + tag_lists[:3]


def sets_with_cohorts(rng: random.Random) -> list[list[str]]:
    tags = [f"t{number}" for number in range(25)]
    short_tag_lists = [rng.sample(tags, rng.randrange(4)) for _ in range(60)]
    return [tags[:15], tags[:15], tags[8:], tags[12:], *short_tag_lists]


@pytest.mark.parametrize("make_sets", [scattered_sets, sets_with_cohorts])
def test_cooccurrence_is_exact_for_posts_with_many_tags(
    spark, scratch, tmp_path, make_sets
):
    tag_lists = make_sets(random.Random(6))
    data_dir = write_tables(
        tmp_path, posts=[post(n, n, "", tags) for n, tags in enumerate(tag_lists)]
    )
    post_counts = Counter(tag for tags in tag_lists for tag in tags)
    pair_counts = Counter(pair for tags in tag_lists for pair in permutations(tags, 2))
    pairs = [
        (a, b, n, post_counts[a] + post_counts[b] - n)
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    def get_top_two_per_tag(rows: list[tuple]) -> list[tuple]:
        sorted_rows = sorted(
            rows, key=lambda row: (row[0], -row[2] / row[3], -row[2], row[1])
        )
        return [
            row
            for _, group in groupby(sorted_rows, lambda row: row[0])
            for row in list(group)[:2]
        ]

    cooccurrence = TagCooccurrence(
        tag_sets(read_table(spark, data_dir, "posts"), scratch), scratch, tile=3
    )
    assert_same_rows(cooccurrence.closest(len(post_counts)), pairs)
    assert_same_rows(
        get_top_two_per_tag(collect_rows(cooccurrence.closest(2))),
        get_top_two_per_tag(pairs),
    )
    degrees = Counter(a for a, _, n, union_size in pairs if 4 * n >= union_size)
    assert_same_rows(cooccurrence.link_counts(4), degrees.items())


def test_repeated_large_tag_set_avoids_pair_explosion(spark, tmp_path):
    # Generating all pairs of these tags would produce 2.5 billion rows.
    tags = [f"t{number:05}" for number in range(50_000)]
    data_dir = write_tables(tmp_path, posts=[post(n, n, "", tags) for n in range(2)])
    expected = [(tag, 1, tags[tag == tags[0]], 2, 1.0) for tag in tags]
    assert_same_rows(related_tags(spark, data_dir, k=1), expected)
    expected = [(tag, tags[0], len(tags), len(tags) - 1) for tag in tags]
    assert_same_rows(tag_components(spark, data_dir), expected)


def test_hub_tag_does_not_merge_communities(spark, tmp_path):
    rng = random.Random(8)
    posts = [post(0, 0, None, None), post(1, 0, "", ["alone"])]
    for post_id in range(2, 900):
        community = rng.randrange(6)
        tags = [f"{community}_{number}" for number in rng.sample(range(6), 3)]
        posts.append(post(post_id, post_id, "", tags + ["hub"] * (post_id % 2)))
    communities = defaultdict(set)
    for row in collect_rows(
        tag_communities(spark, write_tables(tmp_path, posts=posts))
    ):
        communities[row.community].add(row.tag)
    expected = [
        [f"{community}_{number}" for number in range(6)] for community in range(6)
    ]
    assert (
        sorted(
            sorted(tags - {"hub"}) for tags in communities.values() if tags != {"hub"}
        )
        == expected
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
@pytest.mark.parametrize("name", ["tag_communities"])
def test_communities_cover_all_tags_in_graph(tables, result, data_dir):
    tags, weights = tag_weights(data_dir, per_post=lambda size: 1 / (size - 1))
    rows = sorted(collect_rows(result))
    sizes = Counter(row.community for row in rows)
    assert [row.tag for row in rows] == tags
    assert all(row.community_size == sizes[row.community] for row in rows)
    if tables == "medium":
        labels = np.array([row.community for row in rows])
        normalized_weights = weights / weights.sum()
        modularity_matrix = normalized_weights - np.outer(
            normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
        )
        modularity = modularity_matrix[labels[:, None] == labels].sum()
        assert modularity >= 0.4
