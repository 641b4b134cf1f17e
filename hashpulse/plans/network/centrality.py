"""Weighted PageRank on the tag co-occurrence graph, without materializing its edges.

An edge's weight is the number of posts with both tags. A tag's incoming score is therefore the sum,
over its posts, of the contributions of all the post's tags minus its own. This needs one row per
tag in a post, whereas an edge list would need one per pair.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from hashpulse.operators.cooccurrence import tag_sets
from hashpulse.operators.deliveries import explode_tags
from hashpulse.operators.skew import ROWS_PER_SALT, salted_join
from hashpulse.sources.tables import read_table
from hashpulse.storage.scratch import Scratch, cached, materialize

CHECKPOINT_INTERVAL = 4
# Maximum number of tag scores (40 bytes each) to broadcast, summed over all iterations.
# Larger graphs use a shuffle join.
MAX_BROADCAST_TAGS = 500_000


def _chebyshev_steps(damping: float, tolerance: float) -> Iterator[float]:
    """Yield step sizes that reach ``tolerance`` in under a third of the steps of power iteration.

    Requires an undirected graph, so that all eigenvalues lie in [-damping, damping].
    """
    rate = (1 - math.sqrt(1 - damping**2)) / damping
    yield 1.0
    step = 2.0
    for _ in range(1, math.ceil(math.log(tolerance / 2, rate))):
        step = 1 / (1 - damping**2 * step / 4)
        yield step


def _next_scores(
    members: DataFrame,
    scores: DataFrame,
    teleport_score: float,
    damping: float,
    step: float,
) -> DataFrame:
    contribution = col("score") / col("strength")
    incoming = F.sum(contribution).over(Window.partitionBy("set_id")) - contribution
    power_update = teleport_score + damping * F.sum("received")
    return (
        members.join(scores, ["node", "salt"])
        .withColumn("received", col("posts") * incoming)
        .groupBy("node", "strength", "salts")
        .agg(
            (step * power_update + (1 - step) * F.max("previous")).alias("score"),
            F.max("score").alias("previous"),
            F.abs(1 - F.max("score") / power_update).alias("residual"),
        )
    )


def page_rank(
    members: DataFrame,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Compute the ``score`` of ``nodes`` from their ``strength`` and the sets in ``members``.

    Each node's membership rows are distributed by ``salt`` over its ``salts`` buckets. Iteration
    stops once no score's relative residual exceeds ``tolerance``.
    """
    node_count = nodes.count()
    steps = list(_chebyshev_steps(damping, tolerance))
    use_broadcast = node_count * len(steps) <= MAX_BROADCAST_TAGS
    uniform_score = 1 / max(node_count, 1)
    # Partition and sort the members once so that joining the scores doesn't reshuffle them.
    partition_cols = ["set_id"] if use_broadcast else ["node", "salt"]
    with cached(
        members.repartition(*partition_cols).sortWithinPartitions(*partition_cols)
    ) as members:
        scores = nodes.withColumns(
            {"score": lit(uniform_score), "previous": lit(uniform_score)}
        )
        for iteration, step in enumerate(steps):
            if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                scores = scratch.store(scores)
                if scores.where(col("residual") > tolerance).isEmpty():
                    break
            salted = scores.withColumn(
                "salt", explode(sequence(lit(0), col("salts") - 1))
            )
            # Without the hint, Spark would auto-broadcast based on the size of a single iteration.
            salted = broadcast(salted) if use_broadcast else salted.hint("merge")
            scores = _next_scores(
                members, salted, (1 - damping) * uniform_score, damping, step
            )
        return scratch.store(scores.select("node", "score"))


def tag_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 2e-9,
) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph. The scores sum to 1."""
    with Scratch(spark, "centrality") as scratch:
        sets = tag_sets(read_table(spark, data_dir, "posts"), scratch).where(
            size("tags") > 1
        )
        set_tags = explode_tags(
            sets.withColumn("weights", col("posts") * (size("tags") - 1))
        )
        num_salts = ceil(count("*") / ROWS_PER_SALT).alias("salts")
        aggs = F.sum("weights").alias("strength"), count("*").alias("sets"), num_salts
        tags = (
            set_tags.groupBy("tag")
            .agg(*aggs)
            .withColumn("node", monotonically_increasing_id())
        )
        tags = scratch.store(tags)
        members = salted_join(
            set_tags, tags, tags.select("tag", "sets"), spread_by="set_id"
        )
        salt = pmod(xxhash64("set_id"), "salts").alias("salt")
        members = scratch.store(members.select("set_id", "posts", "node", salt))
        scores = page_rank(
            members, tags.drop("tag", "sets"), damping, tolerance, scratch
        )
        return materialize(
            tags.join(scores, "node").drop("node", "sets", "salts"), "centrality"
        )
