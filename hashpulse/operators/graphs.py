"""Iterative graph algorithms implemented as joins and aggregations.

No step collects a node's neighbours: hubs are reduced by partial aggregation, and their joins are
salted or split by adaptive query execution. Each iteration is checkpointed to a scratch directory,
which truncates the lineage and survives executor loss. Returned DataFrames read from it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from hashpulse.operators.skew import salted_join
from hashpulse.storage.scratch import Scratch

JUMPS_PER_PASS = 3


def _jump_pointers(rows: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each row's ``root`` to that node's known ancestor; set ``done`` at a true root."""
    next_hops = ancestors.select(
        col("node").alias("root"),
        *[col(name).alias(f"next_{name}") for name in ("root", "depth", "done")],
    )
    return rows.join(next_hops, "root", "left").select(
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        coalesce("next_done", lit(True)).alias("done"),
    )


def find_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Each pass quadruples the distance covered, so a chain of a million nodes takes 10 passes. Only
    internal nodes are iterated; leaves, which make up most of a wide tree, are joined once at the end.
    """
    initial = links.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(False).alias("done"),
    )
    parents = links.select(col("parent").alias("node")).distinct()
    internal = initial.join(parents, "node", "left_semi")
    while True:
        advanced = reduce(
            _jump_pointers, [internal] * JUMPS_PER_PASS, internal.where("not done")
        )
        internal = scratch.store(advanced.union(internal.where("done")))
        if internal.where("not done").isEmpty():
            return _jump_pointers(initial, internal).drop("done")


def _replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    mapping = roots.select(col("node").alias(column), col("root").alias("_root"))
    mapped = rows.join(mapping, column, "left")
    return mapped.withColumn(column, coalesce("_root", column)).select(rows.columns)


def _resolve_final_roots(merges: Sequence[DataFrame], nodes: DataFrame) -> DataFrame:
    """Add each node's final ``root`` after applying ``merges`` in order."""
    labels = nodes.withColumn("root", col("node"))
    for roots in merges:
        labels = _replace_with_roots(labels, "root", roots)
    return labels


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node connected to it by edges ``(a, b)``.

    Each pass merges every node that has a smaller neighbour into its smallest one and contracts
    the graph. Every two passes at least halve the number of nodes that still have edges.
    """
    merges = []
    while True:
        ordered = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = scratch.store(ordered.where(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return _resolve_final_roots(merges, nodes)
        links = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        merges.append(scratch.store(find_roots(links, scratch)))
        edges = _replace_with_roots(
            _replace_with_roots(edges, "a", merges[-1]), "b", merges[-1]
        )


def _compute_node_volumes(edges: DataFrame) -> DataFrame:
    aggs = F.sum("weight").alias("volume"), count("*").alias("degree")
    return edges.groupBy(col("a").alias("node")).agg(*aggs)


def _with_endpoint_value(
    edges: DataFrame, endpoint: str, nodes: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Join the ``value_col`` of one endpoint onto each edge, salting hubs to avoid skew."""
    values, degrees = (
        nodes.select("node", column).toDF(endpoint, output_col)
        for column in (value_col, "degree")
    )
    return salted_join(
        edges, values, degrees, spread_by="b" if endpoint == "a" else "a"
    )


def _link_to_heavier_neighbours(
    edges: DataFrame, volumes: DataFrame, null_model_scale: float
) -> DataFrame:
    """Link each node to the higher-volume neighbour with the largest positive modularity gain."""
    for endpoint in "ab":
        edges = _with_endpoint_value(
            edges, endpoint, volumes, "volume", f"volume_{endpoint}"
        )
    gain = col("weight") - null_model_scale * col("volume_a") * col("volume_b")
    is_heavier = (col("volume_b") > col("volume_a")) | (
        (col("volume_b") == col("volume_a")) & (col("b") < col("a"))
    )
    by_node = edges.where(is_heavier & (gain > 0)).groupBy(col("a").alias("node"))
    return by_node.agg(max_by("b", struct(gain, "b")).alias("parent"))


def _reassign_communities(
    edges: DataFrame, labels: DataFrame, null_model_scale: float
) -> DataFrame:
    """Move each node to the neighbouring community that increases modularity most, if any does."""
    aggs = F.sum("volume").alias("volume"), F.sum("degree").alias("degree")
    community_totals = labels.groupBy(col("root").alias("node")).agg(*aggs)
    labelled_edges = _with_endpoint_value(
        edges.where(col("a") != col("b")), "b", labels, "root", "choice"
    )
    candidates = (
        labelled_edges.select("a", col("choice").alias("b"), "weight")
        .union(labels.select("node", "root", lit(0)))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    current = labels.withColumn("own", struct("root", "volume"))
    candidates = _with_endpoint_value(
        _with_endpoint_value(candidates, "a", current, "own", "own"),
        "b",
        community_totals,
        "volume",
        "size",
    )
    is_current = col("b") == col("own.root")
    volume = col("own.volume")
    gain = col("weight") - null_model_scale * volume * (
        col("size") - when(is_current, volume).otherwise(0)
    )
    by_node = candidates.groupBy(col("a").alias("node"), volume.alias("volume"))
    return by_node.agg(max_by("b", struct(gain, is_current, "b")).alias("root"))


def communities(
    edges: DataFrame, scratch: Scratch, resolutions: Sequence[float] = (4.0, 2.0, 1.25)
) -> DataFrame:
    """Detect communities by modularity; return each ``node``, its ``volume`` and label ``root``.

    ``edges`` has ``a``, ``b`` and an integer ``weight``, and lists both directions. Communities
    merge along edges whose weight exceeds ``resolution`` times the weight expected from their
    volumes. Starting at a high resolution lets topical clusters form before anything merges into a
    hub, which has many edges of unremarkable weight. A final pass reassigns individual nodes.
    """
    (total_weight,) = edges.agg(F.sum("weight")).first()
    total_weight = total_weight or 1
    nodes = scratch.store(_compute_node_volumes(edges))
    coarse_edges, volumes, merges = edges, nodes, []
    for resolution in resolutions:
        if merges:
            merged = _replace_with_roots(
                _replace_with_roots(coarse_edges, "a", merges[-1]), "b", merges[-1]
            )
            coarse_edges = scratch.store(
                merged.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
            )
            volumes = scratch.store(_compute_node_volumes(coarse_edges))
        links = scratch.store(
            _link_to_heavier_neighbours(
                coarse_edges, volumes, resolution / total_weight
            )
        )
        merges.append(scratch.store(find_roots(links, scratch)))
    return _reassign_communities(
        edges, scratch.store(_resolve_final_roots(merges, nodes)), 1 / total_weight
    )
