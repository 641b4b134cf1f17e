"""Count tag co-occurrences without a quadratic pair explosion on posts with many tags.

Posts with few tags (narrow posts) have their tags paired directly. Tags that occur in exactly the
same wide posts form a *cohort*, and wide posts are counted per cohort pair. A post with thousands
of tags and all its reposts therefore produce one cohort and no pairs, and counts remain exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hashpulse.operators.deliveries import explode_tags, tagged_posts
from hashpulse.operators.ranking import top_k_per_group
from hashpulse.storage.scratch import Scratch

# Maximum number of tags paired within one row. Larger sets are considered wide.
TILE_SIZE = 32


def tag_sets(posts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct, sorted, non-empty ``tags`` sets, each with a ``posts`` count and ``set_id``.

    This collapses all reposts of a viral post into one row before any fan-out.
    """
    sets = (
        tagged_posts(posts)
        .groupBy(sort_array("tags").alias("tags"))
        .agg(count("*").alias("posts"))
        .where(size("tags") > 0)
    )
    return scratch.store(sets.withColumn("set_id", monotonically_increasing_id()))


def count_posts_per_tag(sets: DataFrame) -> DataFrame:
    return explode_tags(sets).groupBy("tag").agg(F.sum("posts").alias("posts"))


def elements_after_position(items: Column | str) -> Column:
    """Return the array elements after the 0-based index in the ``place`` column."""
    return F.slice(items, col("place") + 2, size(items))


def narrow_set_pairs(sets: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return one row per tag pair ``a < b`` in each set of at most ``tile`` tags."""
    return (
        sets.where(size("tags").between(2, tile))
        .select("*", posexplode("tags").alias("place", "a"))
        .withColumn("b", explode(elements_after_position("tags")))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged, and with ``a`` and ``b`` swapped."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return pairs.select(inline(directions), *pairs.drop("a", "b").columns)


def _repeated_tags(sets: DataFrame, tile: int) -> DataFrame:
    """Return tags with at least two ``posts``, along with their ``cohort`` and ``in_wide`` flag.

    The cohort key is a 128-bit fingerprint of the tag's wide sets. A tag in no wide set gets a
    singleton cohort, because null would be a hot key.
    """
    is_wide = col("wide")
    hashes = [bit_xor(when(is_wide, xxhash64(lit(seed), "set_id"))) for seed in (1, 2)]
    singleton_key = concat(lit("#"), "tag")
    return (
        explode_tags(sets.withColumn("wide", size("tags") > tile))
        .groupBy("tag")
        .agg(
            F.sum("posts").alias("posts"),
            when(bool_or(is_wide), concat_ws(" ", *hashes))
            .otherwise(singleton_key)
            .alias("cohort"),
            bool_or(is_wide).alias("in_wide"),
        )
        .where(col("posts") >= 2)
    )


def _tiled_pairs(members: DataFrame, tile: int) -> DataFrame:
    """Pair the cohorts in each wide set, hashing them into tiles so tile pairs run in parallel."""
    tile_id = pmod(xxhash64("cohort"), ceil(col("set.size") / tile)).alias("tile")
    tiles = members.groupBy("set", "posts", tile_id).agg(
        collect_list("cohort").alias("cohorts")
    )
    return (
        tiles.withColumn("other_tile", explode(sequence(lit(0), "tile")))
        .join(
            tiles.toDF("set", "posts", "other_tile", "others"),
            ["set", "posts", "other_tile"],
        )
        .repartition("set", "tile", "other_tile")
        .select("*", explode("cohorts").alias("one"))
        .select("*", explode("others").alias("other"))
        .where((col("tile") != col("other_tile")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
            "posts",
        )
    )


def _count_wide_overlaps(
    members: DataFrame, required_pairs: DataFrame, scratch: Scratch, tile: int
) -> DataFrame:
    """Count the ``wide`` posts shared by cohorts ``a < b``.

    The result includes all ``required_pairs`` and all pairs that share at least two posts.

    A pair that shares two posts can be found without expanding the wider one. Each cohort is
    therefore excluded from pair generation in its widest single-post set, and that post is added
    back to the candidate pairs with a lookup join.
    """
    single_post_members = members.where(col("posts") == 1)
    widest_sets = scratch.store(
        single_post_members.groupBy("cohort").agg(F.max("set").alias("set"))
    )
    candidate_pairs = (
        _tiled_pairs(members.join(widest_sets, ["cohort", "set"], "left_anti"), tile)
        .union(required_pairs.withColumn("posts", lit(0)))
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("wide"))
    )
    # Of the two sets excluded for a pair's cohorts, only the narrower can contain both cohorts.
    a_is_narrower = col("widest_a") <= col("widest_b")
    lookup_keys = {
        "set": when(a_is_narrower, col("widest_a")).when(
            ~a_is_narrower, col("widest_b")
        ),
        "cohort": when(a_is_narrower, col("b")).otherwise(col("a")),
    }
    return (
        candidate_pairs.join(widest_sets.toDF("a", "widest_a"), "a", "left")
        .join(widest_sets.toDF("b", "widest_b"), "b", "left")
        .withColumns(lookup_keys)
        .join(members, ["set", "cohort"], "left")
        .select("a", "b", (col("wide") + coalesce("posts", lit(0))).alias("wide"))
    )


def _alias_for_side(tags: DataFrame, side: str) -> DataFrame:
    return tags.select("tag", "posts", "cohort").toDF(
        side, f"posts_{side}", f"cohort_{side}"
    )


def _union_size(shared_col: str) -> Column:
    return col("posts_a") + col("posts_b") - col(shared_col)


class TagCooccurrence:
    """Queries over tag pairs that share at least two posts. Results are backed by ``scratch``.

    Similarity is the Jaccard index: ``shared`` posts divided by posts with ``either`` tag.
    """

    def __init__(self, sets: DataFrame, scratch: Scratch, tile: int = TILE_SIZE):
        tags = scratch.store(_repeated_tags(sets, tile))
        self._in_wide = tags.where("in_wide")
        both_wide = col("wide_a") & col("wide_b")
        narrow_counts = scratch.store(
            narrow_set_pairs(sets, tile)
            .groupBy("a", "b")
            .agg(F.sum("posts").alias("narrow"))
            .join(tags.toDF("a", "posts_a", "cohort_a", "wide_a"), "a")
            .join(tags.toDF("b", "posts_b", "cohort_b", "wide_b"), "b")
            .where((col("narrow") >= 2) | both_wide)
        )

        set_key = struct(size("tags").alias("size"), "set_id").alias("set")
        wide_sets = sets.where(size("tags") > tile).select(set_key, "posts", "tags")
        members = explode_tags(wide_sets).join(
            self._in_wide.select("tag", "cohort"), "tag"
        )
        members = scratch.store(members.drop("tag").distinct())
        cohort_keys = ["cohort_a", "cohort_b"]
        cross_cohort_pairs = narrow_counts.where(
            both_wide & (col("cohort_a") != col("cohort_b"))
        )
        required_pairs = cross_cohort_pairs.select(
            least(*cohort_keys), greatest(*cohort_keys)
        )
        cross_cohort_counts = symmetrize_pairs(
            _count_wide_overlaps(members, required_pairs, scratch, tile)
        )
        same_cohort_counts = members.groupBy("cohort", col("cohort").alias("same")).sum(
            "posts"
        )
        wide_counts = scratch.store(
            cross_cohort_counts.union(same_cohort_counts).toDF(*cohort_keys, "wide")
        )

        self._cohort_pairs = wide_counts.where(col("wide") >= 2)
        self._tag_pairs = (
            narrow_counts.join(wide_counts, cohort_keys, "left")
            .fillna({"wide": 0})
            .withColumn("shared", col("narrow") + col("wide"))
            .where(col("shared") >= 2)
        )

    def closest(self, k: int) -> DataFrame:
        """Return candidate pairs that include the ``k`` most similar tags for each tag ``a``.

        The columns are ``a``, ``b``, ``shared`` and ``either``. All tags in a cohort share the same
        wide posts with ``a``, so among those that share no narrow posts with it, only the least
        frequent can be in its top ``k``.
        """
        least_frequent = top_k_per_group(
            self._in_wide, ["cohort"], ["posts", "tag"], k + 1
        )
        wide_pairs = (
            self._cohort_pairs.join(_alias_for_side(least_frequent, "b"), "cohort_b")
            .join(_alias_for_side(self._in_wide, "a"), "cohort_a")
            .where(col("a") != col("b"))
            .select("a", "b", "wide", _union_size("wide"))
        )
        direct_pairs = self._tag_pairs.select(
            "a", "b", "shared", _union_size("shared").alias("either")
        )
        return (
            symmetrize_pairs(direct_pairs)
            .union(wide_pairs)
            .groupBy("a", "b")
            .agg(F.max("shared").alias("shared"), F.min("either").alias("either"))
        )

    def link_counts(self, inverse_threshold: int) -> DataFrame:
        """Count ``links`` per ``tag``: tags with similarity >= ``1 / inverse_threshold``."""

        def is_linked(shared_col: str) -> Column:
            return (col(shared_col) >= 2) & (
                col(shared_col) * inverse_threshold >= _union_size(shared_col)
            )

        # Tags with the same cohort and post count have the same links through wide posts.
        tag_groups = self._in_wide.groupBy("cohort", "posts").count()
        is_same_group = (col("cohort_a") == col("cohort_b")) & (
            col("posts_a") == col("posts_b")
        )
        wide_links = (
            self._cohort_pairs.join(
                tag_groups.toDF("cohort_a", "posts_a", "tags_a"), "cohort_a"
            )
            .join(tag_groups.toDF("cohort_b", "posts_b", "tags_b"), "cohort_b")
            .where(is_linked("wide"))
            .groupBy("cohort_a", "posts_a")
            .agg(F.sum(col("tags_b") - is_same_group.cast("int")).alias("links"))
            .join(_alias_for_side(self._in_wide, "a"), ["cohort_a", "posts_a"])
        )
        remaining_links = symmetrize_pairs(
            self._tag_pairs.where(is_linked("shared") & ~is_linked("wide"))
        )
        return (
            wide_links.select("a", "links")
            .union(remaining_links.select("a", lit(1)))
            .groupBy(col("a").alias("tag"))
            .agg(F.sum("links").alias("links"))
            .where(col("links") > 0)
        )
