"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index.

Each vector is assigned to the *cell* of its nearest centroid, and each query probes several cells.
The probe count is calibrated against a brute-force search for a sample of vectors, so that it
reaches the target recall. Cells are packed into *bins* (the ``shelf`` column), and a query is
shuffled to a bin once, however many cells it probes there. Bins are searched in tiles of bounded
size, however dense a region is.

Sparse vectors don't cluster, so with k-means centroids most cells have to be probed. When that is
expensive, a second index uses the coordinate axes as centroids and assigns each vector to its few
largest dimensions. The index that reaches the target recall with fewer comparisons is searched.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from hashpulse.operators.ranking import order_by_count, top_k_per_group
from hashpulse.storage.scratch import Scratch

TILE_SIZE = 16_384
# Centroids are fitted to a sample of this size, and recall is measured on its first rows.
TRAINING_SAMPLE_SIZE = 32_768
CALIBRATION_SAMPLE_SIZE = 512
MAX_CELLS = 4_096
KMEANS_ITERATIONS = 5
MATMUL_BATCH_SIZE = 1_024
# Up to this many comparisons per vector, a search is too cheap to be worth a second index.
SEARCH_COST_THRESHOLD = 8_192
AXES_PER_VECTOR = 3
# Denser vectors have to probe more axes. Recall is measured separately for each band of non-zero
# dimension counts, so that the many rare tags can't mask misses among the few popular ones.
NONZERO_COUNT_BINS = (8, 16, 64, 192)

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _IvfIndex(NamedTuple):
    """An inverted file index and its calibrated search parameters.

    Attributes:
        filed: Each vector with its assigned ``cells``, nearest first.
        centres: The centroid of each cell.
        sizes: The number of vectors in each cell.
        probes: The number of cells to probe, indexed by a query's number of non-zero dimensions.
        comparisons: The mean number of comparisons per query.
    """

    filed: DataFrame
    centres: Broadcast
    sizes: np.ndarray
    probes: np.ndarray
    comparisons: float


def _pack_unit_vector(vector_col: str) -> Column:
    """L2-normalise a vector and encode it as a ``filled`` bitmask and its non-zero ``weights``."""

    @pandas_udf("filled binary, weights binary")
    def pack(vectors: pd.Series) -> pd.DataFrame:
        matrix = np.stack(vectors)
        unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
            np.float32
        )
        return pd.DataFrame(
            {
                "filled": list(map(bytes, np.packbits(unit_vectors != 0, axis=1))),
                "weights": [vector[vector != 0].tobytes() for vector in unit_vectors],
            }
        )

    return pack(vector_col)


def _unpack_vectors(pdf: pd.DataFrame) -> np.ndarray:
    nonzero_mask = np.unpackbits(np.frombuffer(b"".join(pdf["filled"]), np.uint8)).view(
        bool
    )
    vectors = np.zeros(len(nonzero_mask), np.float32)
    vectors[nonzero_mask] = np.frombuffer(b"".join(pdf["weights"]), np.float32)
    return vectors.reshape(len(pdf), -1)


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids to unit vectors with spherical k-means."""
    centroids = sample[-num_centroids:].copy()
    batches = np.array_split(sample, -(-len(sample) // MATMUL_BATCH_SIZE))
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        # Retain a fraction of the old centroid so that an empty cluster keeps its position.
        centroids *= 1e-3
        np.add.at(centroids, assignments, sample)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _iter_batches(
    rows: np.ndarray | pd.DataFrame,
) -> Iterator[np.ndarray | pd.DataFrame]:
    return (
        rows[start : start + MATMUL_BATCH_SIZE]
        for start in range(0, len(rows), MATMUL_BATCH_SIZE)
    )


def _with_nearest_cells(
    unit_vectors: DataFrame, centroids: Broadcast, num_cells: int
) -> DataFrame:
    """Add the ``num_cells`` nearest ``cells``, replacing any with cosine <= 0 by the nearest one."""

    def assign_cells(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (chunk for batch in batches for chunk in _iter_batches(batch)):
            cosines, cells = _pop_top_k(
                _unpack_vectors(chunk) @ centroids.value.T, num_cells
            )
            yield chunk.assign(
                cells=np.where(cosines > 0, cells, cells[:, :1]).tolist()
            )

    return unit_vectors.mapInPandas(
        assign_cells, f"{unit_vectors.schema.toDDL()}, cells array<int>"
    )


def _pack_cells_into_bins(cell_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin of each cell. Only a single-cell bin can exceed ``capacity`` vectors."""
    cell_bins = np.zeros(len(cell_sizes), np.int32)
    bin_id = 0
    bin_size = 0
    for cell, size in enumerate(cell_sizes):
        if bin_size and bin_size + size > capacity:
            bin_id, bin_size = bin_id + 1, 0
        cell_bins[cell], bin_size = bin_id, bin_size + size
    return cell_bins


def _probe_ranks(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each cell in each query's probe order."""
    order = np.argsort(-queries @ centroids.T, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(len(centroids)) + 1, axis=1)
    return ranks


def _probe_mask(
    queries: np.ndarray, centroids: np.ndarray, probe_counts: np.ndarray
) -> np.ndarray:
    return (
        _probe_ranks(queries, centroids)
        <= probe_counts[np.count_nonzero(queries, axis=1), None]
    )


def _with_probes(
    unit_vectors: DataFrame,
    centroids: Broadcast,
    probe_counts: np.ndarray,
    cell_bins: np.ndarray,
) -> DataFrame:
    """Add ``probed``, a bitmask of the cells to probe, and ``shelf``, the bins containing them."""

    def assign_probes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (chunk for batch in batches for chunk in _iter_batches(batch)):
            probed = _probe_mask(_unpack_vectors(chunk), centroids.value, probe_counts)
            yield chunk.assign(
                probed=list(map(bytes, np.packbits(probed, axis=1, bitorder="little"))),
                shelf=[
                    np.flatnonzero(np.bincount(cell_bins[mask])).tolist()
                    for mask in probed
                ],
            )

    return unit_vectors.mapInPandas(
        assign_probes, f"{unit_vectors.schema.toDDL()}, probed binary, shelf array<int>"
    )


def _find_exact_neighbours(
    indexed: DataFrame, query_pdf: pd.DataFrame, k: int
) -> DataFrame:
    """Find by brute force the ``cells`` of the ``k`` nearest neighbours of each ``query`` row."""

    def search_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tags = query_pdf["tag"].to_numpy()
        queries = _unpack_vectors(query_pdf)
        for batch in batches:
            vectors = _unpack_vectors(batch)
            for rows in _iter_batches(np.arange(len(queries))):
                cosines = queries[rows] @ vectors.T
                for column in np.flatnonzero(batch["tag"].isin(tags[rows])):
                    cosines[tags[rows] == batch["tag"].iloc[column], column] = 0
                scores, top_indices = _pop_top_k(cosines, k)
                yield pd.DataFrame(
                    {
                        "query": rows.repeat(top_indices.shape[1]),
                        "cells": batch["cells"].to_numpy()[top_indices.ravel()],
                        "cosine": scores.ravel(),
                    }
                )

    candidates = indexed.mapInPandas(
        search_batches, "query int, cells array<int>, cosine float"
    )
    return top_k_per_group(
        candidates.where("cosine > 0"), ["query"], order_by_count("cosine", "cells"), k
    )


def _calibrate_probes(
    indexed: DataFrame,
    sample: pd.DataFrame,
    centroids: np.ndarray,
    band_edges: Sequence[int],
    k: int,
    recall: float,
) -> np.ndarray:
    """Return the probe counts needed to reach ``recall``, by number of non-zero dimensions."""
    band_lookup = np.searchsorted(band_edges, np.arange(centroids.shape[1] + 1))
    banded = sample.assign(
        band=band_lookup[np.count_nonzero(_unpack_vectors(sample), axis=1)]
    )
    query_pdf = banded.groupby("band").head(CALIBRATION_SAMPLE_SIZE)
    ranks = _probe_ranks(_unpack_vectors(query_pdf), centroids)
    ranks_by_band = defaultdict(list)
    for row in _find_exact_neighbours(indexed, query_pdf, k).collect():
        ranks_by_band[query_pdf["band"].iat[row.query]].append(
            ranks[row.query, row.cells].min()
        )
    probes_by_band = {
        band: np.quantile(band_ranks, recall, method="higher")
        for band, band_ranks in ranks_by_band.items()
    }
    return np.array(
        [
            probes_by_band.get(band, max(probes_by_band.values(), default=1))
            for band in band_lookup
        ]
    )


def _build_index(
    unit_vectors: DataFrame,
    sample: pd.DataFrame,
    k: int,
    recall: float,
    scratch: Scratch,
) -> _IvfIndex:
    """Index by k-means centroids, or by coordinate axes if that makes a costly search cheaper."""

    def build(
        centroids: np.ndarray, cells_per_vector: int, band_edges: Sequence[int]
    ) -> _IvfIndex:
        centroids_bc = scratch.spark.sparkContext.broadcast(centroids)
        indexed = scratch.store(
            _with_nearest_cells(unit_vectors, centroids_bc, cells_per_vector)
        )
        entries = indexed.select(explode(array_distinct("cells")).alias("cell"))
        counts = dict(entries.groupBy("cell").count().collect())
        cell_sizes = np.array([counts.get(cell, 0) for cell in range(len(centroids))])
        probe_counts = _calibrate_probes(
            indexed, sample, centroids, band_edges, k, recall
        )
        comparisons = (
            _probe_mask(matrix[:CALIBRATION_SAMPLE_SIZE], centroids, probe_counts)
            @ cell_sizes
        )
        return _IvfIndex(
            indexed, centroids_bc, cell_sizes, probe_counts, comparisons.mean()
        )

    matrix = _unpack_vectors(sample)
    kmeans_index = build(
        _fit_centroids(matrix, min(isqrt(unit_vectors.count()), MAX_CELLS)), 1, ()
    )
    if kmeans_index.comparisons <= SEARCH_COST_THRESHOLD:
        return kmeans_index
    axes = np.eye(matrix.shape[1], dtype=np.float32)
    axis_index = build(np.vstack([axes, -axes]), AXES_PER_VECTOR, NONZERO_COUNT_BINS)
    return min(kmeans_index, axis_index, key=lambda index: index.comparisons)


def _tiles(indexed: DataFrame, queries: DataFrame, tile_side: int) -> DataFrame:
    """Replicate rows so each query-vector pair in a bin shares one (``row``, ``column``) tile."""
    queries = queries.withColumn("asks", lit(True))
    is_query = col("asks")
    combined = indexed.withColumn("asks", lit(False)).unionByName(
        queries, allowMissingColumns=True
    )
    grids = combined.groupBy("shelf").agg(
        ceil(count_if(is_query) / tile_side).alias("rows"),
        ceil(count_if(~is_query) / tile_side).alias("columns"),
    )
    bucket = pmod(
        xxhash64("tag"), when(is_query, col("rows")).otherwise(col("columns"))
    )
    num_replicas = when(is_query, col("columns")).otherwise(col("rows"))
    return (
        combined.join(broadcast(grids.where("rows > 0 and columns > 0")), "shelf")
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("row", when(is_query, bucket).otherwise(col("other")))
        .withColumn("column", when(is_query, col("other")).otherwise(bucket))
    )


def _pop_top_k(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` values and columns (leftmost on ties), masking them in place."""
    rows = np.arange(len(cosines))
    values = []
    columns = []
    for _ in range(min(k, cosines.shape[1])):
        columns.append(cosines.argmax(axis=1))
        values.append(cosines[rows, columns[-1]])
        cosines[rows, columns[-1]] = -np.inf
    return np.column_stack(values), np.column_stack(columns)


def _search_tile(tile: pd.DataFrame, cell_bins: np.ndarray, k: int) -> pd.DataFrame:
    """Return each query's ``k`` nearest neighbours across the cells it probes in this tile."""
    query_pdf = tile[tile["asks"]]
    indexed_pdf = tile[~tile["asks"]].sort_values("tag")
    if query_pdf.empty or indexed_pdf.empty:
        return pd.DataFrame()
    queries = _unpack_vectors(query_pdf)
    vectors = _unpack_vectors(indexed_pdf)
    cells = np.stack(indexed_pdf["cells"])
    bits = np.frombuffer(b"".join(query_pdf["probed"]), np.uint8).reshape(
        len(query_pdf), -1
    )
    probed = np.unpackbits(bits, axis=1, bitorder="little")
    top_scores = np.zeros((len(query_pdf), k), np.float32)
    top_indices = np.zeros((len(query_pdf), k), int)
    for cell in np.unique(cells[cell_bins[cells] == tile["shelf"].iat[0]]):
        members = np.flatnonzero((cells == cell).any(axis=1))
        member_vectors = vectors[members].T
        for rows in _iter_batches(np.flatnonzero(probed[:, cell])):
            cosines = queries[rows] @ member_vectors
            can_improve = cosines.max(axis=1) >= top_scores[rows, -1]
            rows, (scores, columns) = rows[can_improve], _pop_top_k(
                cosines[can_improve], k
            )
            # Deduplicate: a neighbour in several probed cells counts only in the first of them.
            neighbour_cells = cells[members[columns]]
            first_probed = probed[rows[:, None, None], neighbour_cells].argmax(
                axis=2, keepdims=True
            )
            scores[
                np.take_along_axis(neighbour_cells, first_probed, axis=2)[..., 0]
                != cell
            ] = -np.inf
            scores = np.hstack([top_scores[rows], scores])
            indices = np.hstack([top_indices[rows], members[columns]])
            order = np.lexsort((indices, -scores))[:, :k]
            top_scores[rows] = np.take_along_axis(scores, order, axis=1)
            top_indices[rows] = np.take_along_axis(indices, order, axis=1)
    rows, ranks = np.nonzero(top_scores > 0)
    return pd.DataFrame(
        {
            "tag": query_pdf["tag"].to_numpy()[rows],
            "similar_tag": indexed_pdf["tag"].to_numpy()[top_indices[rows, ranks]],
            "cosine": top_scores[rows, ranks],
        }
    )


def find_nearest_tags(
    vectors: DataFrame,
    k: int,
    scratch: Scratch,
    recall: float = 0.94,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest other tags, by positive cosine, per ``tag`` and non-zero ``vector``.

    ``recall`` is the approximate share of true neighbours found. The result reads from ``scratch``.
    """

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        # Fetch one extra neighbour because a tag can match itself.
        return _search_tile(tile, cell_bins, k + 1)

    # Index only the first k + 1 tags per distinct vector; the rest use the first k as neighbours.
    hashed = vectors.select("tag", "vector", xxhash64("vector").alias("same"))
    packed = hashed.withColumn("unit", _pack_unit_vector("vector")).select(
        "tag", "same", "unit.*"
    )
    representatives = scratch.store(top_k_per_group(packed, ["same"], ["tag"], k + 1))
    exact_matches = representatives.where(col("rank") <= k).withColumnRenamed(
        "tag", "similar_tag"
    )
    duplicate_matches = (
        hashed.drop("vector")
        .join(representatives, "tag", "left_anti")
        .join(exact_matches, "same")
    )

    unit_vectors = representatives.select("tag", "filled", "weights")
    sample = (
        unit_vectors.orderBy(xxhash64("tag"))
        .limit(TRAINING_SAMPLE_SIZE)
        .toArrow()
        .to_pandas()
    )
    indexed = queries = unit_vectors.withColumn("shelf", lit(0))
    cell_bins = np.zeros(1, np.int32)
    if len(sample):
        index = _build_index(unit_vectors, sample, k, recall, scratch)
        cell_bins = _pack_cells_into_bins(index.sizes, tile_side)
        vector_bins = array_distinct(
            transform("cells", lambda cell: lit(cell_bins)[cell])
        )
        indexed = index.filed.withColumn("shelf", explode(vector_bins))
        query_probes = scratch.store(
            _with_probes(unit_vectors, index.centres, index.probes, cell_bins)
        )
        queries = query_probes.withColumn("shelf", explode("shelf"))
    candidates = (
        _tiles(indexed, queries, tile_side)
        .groupBy("shelf", "row", "column")
        .applyInPandas(search, "tag string, similar_tag string, cosine float")
        .withColumn("similarity", F.round(col("cosine").cast("double"), 4))
        .where((col("similarity") > 0) & (col("tag") != col("similar_tag")))
    )
    top_matches = top_k_per_group(
        candidates, ["tag"], order_by_count("cosine", "similar_tag"), k
    )
    columns = "tag", "rank", "similar_tag"
    return top_matches.select(*columns, "similarity").union(
        duplicate_matches.select(*columns, lit(1.0))
    )
