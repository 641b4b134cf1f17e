"""Jaccard self-join and clustering of the resulting near-duplicate pairs.

1. Documents with identical shingle sets are deduplicated; the minimum ``doc_id`` represents them.
2. Sets are assigned to blocks (see ``blocks``). Large blocks are split into chunks (the ``slab``
   column), and each pair of chunks forms a *tile*, so no task holds more than two chunks
   regardless of the number of duplicates.
3. Each tile indexes one chunk in a count-vector R-tree and probes it with the other. Candidate
   pairs that pass the overlap bound are verified against their shingles.
4. Each tile returns every set's edge count and the minimum id in its local component instead of
   the edges themselves. A connected components pass produces the final clusters.

A large cluster has quadratically many edges, but few are needed to connect it. In the first pass,
only one chunk per block is a *pivot* (the ``leads`` column), which is compared with all chunks. In
the second pass, the sets outside the block's largest cluster are the pivots. Any pair that was
never compared is already connected, so the clusters are exact. Only counting edges requires every
set to be a pivot.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hashpulse.llm.near_copies.blocks import assign_blocks, profile_shingle_sets
from hashpulse.llm.near_copies.count_tree import (
    CountTree,
    build_count_vectors,
    is_similar,
)
from hashpulse.llm.near_copies.shingles import compute_set_digests, build_shingle_sets
from hashpulse.llm.sieve import split_by_bloom_filter
from hashpulse.llm.texts import Lists, split_batches, sizes_to_offsets, sanitize_text
from hashpulse.operators.graphs import connected_components
from hashpulse.operators.ranking import top_k_per_group
from hashpulse.operators.skew import salted_join
from hashpulse.storage.scratch import Scratch, materialize

# Upper limits on the average number of sets and shingles per chunk.
SETS_PER_CHUNK = 512
SHINGLES_PER_CHUNK = 1_000_000


def _count_overlaps(sets: Lists, pairs: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of rows. Pairs must be sorted by their first row."""
    overlaps = np.zeros(len(pairs), np.int64)
    if not len(pairs) or not len(sets.values):
        return overlaps
    distinct, codes = np.unique(sets.values, return_inverse=True)
    encoded = Lists(codes, sets.offsets)
    mask = np.zeros(len(distinct), bool)
    neighbors = Lists(pairs[:, 1], sizes_to_offsets(np.bincount(pairs[:, 0])))
    for row in np.flatnonzero(neighbors.sizes()):
        mask[encoded[row]] = True
        pair_slice = slice(neighbors.offsets[row], neighbors.offsets[row + 1])
        overlaps[pair_slice] = encoded.take(neighbors[row]).looked_up(mask).sums()
        mask[encoded[row]] = False
    return overlaps


def _find_similar_pairs(tile: pa.Table, percent: int) -> np.ndarray:
    """Return a tile's similar row pairs, excluding pairs that share an earlier block."""
    chunk_ids = tile["slab"].to_numpy()
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    probes = np.flatnonzero(chunk_ids == first)
    indexed = np.flatnonzero(chunk_ids == second)
    empty_pairs = np.empty((0, 2), np.int64)
    if not len(probes) or not len(indexed):
        return empty_pairs
    sets = Lists.from_arrow(tile["shingles"])
    sizes = sets.sizes()
    tree = CountTree(build_count_vectors(sets), sizes, indexed)
    pairs = np.concatenate([empty_pairs, *tree.search(probes, percent)])
    pairs = pairs[(first != second) | (pairs[:, 0] < pairs[:, 1])]
    pairs = pairs[np.argsort(pairs[:, 0])]
    pairs = pairs[_count_overlaps(Lists.from_arrow(tile["earlier"]), pairs) == 0]
    return pairs[
        is_similar(_count_overlaps(sets, pairs), sizes[pairs].sum(axis=1), percent)
    ]


def _label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[edges[:, 0]] != labels[edges[:, 1]]).any():
        endpoint_labels = labels[edges]
        np.minimum.at(labels, endpoint_labels.max(axis=1), endpoint_labels.min(axis=1))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _search_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Search each tile for similar pairs, returning one row per tile and matched ``doc_id``.

    ``least`` is the minimum id in its local component, and ``n_links`` counts matching documents.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        edges = _find_similar_pairs(tile, percent)
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, edges.ravel(), copies[edges[:, ::-1].ravel()])
        component_ids = doc_ids[_label_components(len(tile), edges)]
        has_match = degrees > 0
        columns = {"doc_id": doc_ids, "least": component_ids, "n_links": degrees}
        return pa.table({name: values[has_match] for name, values in columns.items()})

    by_tile = tiles.groupBy("block", "first", "second")
    return by_tile.applyInArrow(
        search_tile, "doc_id bigint, least bigint, n_links bigint"
    )


def _chunk_count(slab_sets: int, condition: Column) -> Column:
    """Return an aggregate for the number of chunks needed by members matching ``condition``."""
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return least(
        ceil(greatest(n_sets / slab_sets, n_shingles / SHINGLES_PER_CHUNK)), n_sets
    )


def _assign_chunks(members: DataFrame, slab_sets: int, scratch: Scratch) -> DataFrame:
    """Return each ``doc_id``'s chunk assignments (``seats``), one per block.

    An assignment holds the chunk index (``slab``) and the number of chunks, starting from 0, that
    it is compared with (``meets``). Pivots (members with ``leads`` set) fill the first chunks.
    """
    is_pivot = col("leads")
    doc_hash = xxhash64("doc_id")
    n_pivot = col("front")
    n_other = col("back")
    counts = _chunk_count(slab_sets, is_pivot).alias("front"), _chunk_count(
        slab_sets, ~is_pivot
    ).alias("back")
    blocks = members.groupBy("block").agg(*counts, count("*").alias("n"))
    blocks = scratch.store(blocks.where("n > 1 and front > 0"))
    assignment = struct(
        "block",
        when(is_pivot, pmod(doc_hash, n_pivot))
        .otherwise(n_pivot + pmod(doc_hash, n_other))
        .alias("slab"),
        when(is_pivot, n_pivot + n_other).otherwise(n_pivot).alias("meets"),
    )
    joined = salted_join(
        members, blocks.drop("n"), blocks.select("block", "n"), "doc_id"
    )
    return joined.groupBy("doc_id").agg(
        sort_array(collect_list(assignment)).alias("seats")
    )


def _tiles(texts: DataFrame, assignments: DataFrame, width: int) -> DataFrame:
    """Return the shingles of each assigned set, replicated once per tile that it belongs to."""

    def attach_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            rows = batch.drop_columns(["text", "digest"]).append_column(
                "shingles", sets.to_arrow()
            )
            yield rows.filter(
                pc.equal(compute_set_digests(sets), batch["digest"].cast(pa.binary()))
            )

    schema = f"{assignments.drop('digest').schema.toDDL()}, shingles array<bigint>"
    candidates, _ = split_by_bloom_filter(texts, assignments)
    sets = assignments.join(candidates, "doc_id").mapInArrow(attach_shingles, schema)
    chunk = col("seat.slab")
    other_chunk = col("other")
    return (
        top_k_per_group(sets, ["doc_id"], ["copies"], k=1)
        .select("*", posexplode("seats").alias("nth", "seat"))
        .withColumn("other", explode(sequence(lit(0), col("seat.meets") - 1)))
        .select(
            "seat.block",
            least(chunk, other_chunk).alias("first"),
            greatest(chunk, other_chunk).alias("second"),
            chunk,
            F.slice(col("seats.block"), 1, col("nth")).alias("earlier"),
            "doc_id",
            "copies",
            "shingles",
        )
    )


def _resolve_components(matches: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each matched ``doc_id`` to the minimum id (``least``) in its connected component."""
    nodes = matches.select(col("doc_id").alias("node")).distinct()
    edges = matches.select(col("least").alias("a"), col("doc_id").alias("b"))
    return connected_components(nodes, edges, scratch).toDF("doc_id", "least")


def _find_components(
    members: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    slab_sets: int,
    scratch: Scratch,
) -> DataFrame:
    """Find all connected components, skipping redundant comparisons in each block's largest one."""
    aggs = _chunk_count(slab_sets, lit(True)).alias("slabs"), count("*").alias("n")
    large_blocks = scratch.store(members.groupBy("block").agg(*aggs).where("slabs > 1"))
    if large_blocks.isEmpty():
        return _resolve_components(
            search(members.withColumn("leads", lit(True))), scratch
        )
    sizes = large_blocks.drop("slabs")
    members = salted_join(members, large_blocks.drop("n"), sizes, "doc_id", "left")
    in_first_chunk = pmod(F.hash("doc_id"), coalesce("slabs", lit(1))) == 0
    components = scratch.store(
        _resolve_components(
            search(members.withColumn("leads", in_first_chunk)), scratch
        )
    )

    labelled = members.dropna(subset="slabs").join(components, "doc_id", "left")
    labelled = scratch.store(labelled.withColumn("least", coalesce("least", "doc_id")))
    by_block = labelled.groupBy("block", "least").count().groupBy("block")
    largest = scratch.store(
        by_block.agg(F.max(struct("count", "least")).least.alias("largest"))
    )
    outside_largest = col("least") != col("largest")
    new_matches = search(
        salted_join(labelled, largest, sizes, "doc_id").withColumn(
            "leads", outside_largest
        )
    )
    return _resolve_components(
        components.union(new_matches.select(components.columns)), scratch
    )


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    count_links: bool = False,
    slab_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the minimum id in the document's connected component,
    including its own. With ``count_links``, ``n_links`` is the number of other documents it matches.

    Null texts and texts without words have no shingles or matches. Rows that share a ``doc_id``
    count as one document, using the largest set. Rows with a null id can't be identified and are
    dropped. Other columns are ignored, and empty input produces empty output. ``slab_sets`` (sets
    per chunk) affects the execution plan but not the result.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "similarity must be 1 to 100 percent, and a shingle at least one word"
        )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.where(col("doc_id").isNotNull())

    with Scratch(docs.sparkSession, "near-copies") as scratch:
        profiles = scratch.store(profile_shingle_sets(texts, width))
        largest = F.max(struct("n_shingles", "digest")).alias("set")
        documents = scratch.store(
            profiles.groupBy("doc_id").agg(largest).select("doc_id", "set.*")
        )
        non_empty = documents.where("n_shingles > 0")
        aggs = F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        sets = scratch.store(non_empty.groupBy("digest", "n_shingles").agg(*aggs))

        def search(members: DataFrame) -> DataFrame:
            chunks = _assign_chunks(members, slab_sets, scratch)
            assignments = scratch.store(chunks.join(sets.drop("n_shingles"), "doc_id"))
            return scratch.store(
                _search_tiles(_tiles(texts, assignments, width), percent)
            )

        members = scratch.store(assign_blocks(texts, profiles, sets, width, percent))
        output_exprs = {"component_id": coalesce("least", "doc_id")}
        if count_links:
            matches = search(members.withColumn("leads", lit(True)))
            counts = matches.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
            components = _resolve_components(matches, scratch).join(counts, "doc_id")
            output_exprs["n_links"] = coalesce("n_links", lit(0)) + col("copies") - 1
        else:
            components = _find_components(members, search, slab_sets, scratch)

        set_labels = (
            sets.join(components, "doc_id", "left")
            .withColumns(output_exprs)
            .select("digest", *output_exprs)
        )
        clustered = salted_join(
            non_empty, set_labels, sets.select("digest", "copies"), "doc_id"
        )
        singleton_exprs = {"component_id": col("doc_id"), "n_links": lit(0)}
        empty_docs = documents.where("n_shingles = 0").withColumns(singleton_exprs)
        columns = "doc_id", "n_shingles", *output_exprs
        return materialize(
            clustered.select(*columns).union(empty_docs.select(*columns)), "near-copies"
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    Rows are returned unchanged. Texts without words never count as duplicates and are kept, as are
    rows with a null id. If several rows share an id, one with the longest text is kept.
    """
    clusters = cluster_near_duplicates(docs, percent, width)
    duplicates = clusters.where(col("doc_id") != col("component_id")).select("doc_id")
    repeated_ids = (
        docs.select("doc_id").dropna().groupBy("doc_id").count().where("count > 1")
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, duplicates.union(repeated_ids.select("doc_id"))
    )
    size = octet_length(sanitize_text()).alias("size")
    rows = candidates.select(struct("*").alias("row"), col("doc_id").cast("long"), size)
    canonical = rows.where(col("doc_id").isNotNull()).join(
        duplicates, "doc_id", "left_anti"
    )
    deduped = top_k_per_group(canonical, ["doc_id"], [desc("size")], k=1).select(
        "row.*"
    )
    return unaffected.union(deduped).union(candidates.where(col("doc_id").isNull()))
