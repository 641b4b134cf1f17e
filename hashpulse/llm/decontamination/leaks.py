"""Benchmark decontamination by greedy string tiling.

Every tile starts with a *seed*: an n-gram of ``min_match`` words shared by an item and a document.

1. A map-only pass reduces each document to its *excerpt*, the spans whose seeds pass a Bloom filter
   built from the benchmark. No other word can be in a tile, so the full texts aren't shuffled.
2. Excerpts are deduplicated and joined to the items on their seeds.
3. Each candidate pair is tiled, and is a match if the tiles meet the item's coverage threshold.

Words are case-insensitive runs of letters and digits; punctuation and whitespace are ignored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from hashpulse.llm.decontamination.tiling import greedy_string_tiling
from hashpulse.llm.sieve import split_by_bloom_filter
from hashpulse.llm.texts import Lists, hash_ngrams, hash_words, map_texts, concat_ranges
from hashpulse.operators.skew import salted_join
from hashpulse.storage.scratch import Scratch, materialize

# Caps the filter at 16 MiB. False positives from a larger benchmark only make the excerpts longer.
MAX_BLOOM_FILTER_CELLS = 2**21
# A seed sets four bits in one 64-bit cell, indexed by the 6-bit hash slices at these offsets.
BLOOM_FILTER_SHIFTS = (32, 38, 44, 50)
# Placeholder for words omitted from an excerpt.
GAP_MARKER = 0
WORDS_AND_SEEDS_SCHEMA = "struct<words: array<bigint>, seeds: array<bigint>>"


def _hash_normalized_words(texts: pa.Array) -> Lists:
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _as_struct(words: Lists, seeds: Lists) -> pa.Array:
    return pa.StructArray.from_arrays(
        [words.to_arrow(), seeds.to_arrow()], ["words", "seeds"]
    )


def _item_key(words_col: str) -> Column:
    return unhex(md5(to_json(words_col)))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, scratch: Scratch
) -> DataFrame:
    """Return distinct items with a seed, as ``item`` (key), ``item_id``, ``words``, ``seeds``."""

    def tokenize_items(texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        return _as_struct(words, hash_ngrams(words, min_match))

    tokenized = map_texts(tokenize_items, WORDS_AND_SEEDS_SCHEMA, "text").alias("parts")
    items = scratch.store(benchmark.select("item_id", tokenized)).select(
        "item_id", "parts.*"
    )
    grouped = items.where(size("seeds") > 0).groupBy("words", "seeds")
    return grouped.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", _item_key("words")
    )


def _build_seed_bloom_filter(items: DataFrame) -> Broadcast:
    seeds = items.select(explode("seeds").alias("seed"))
    cells = np.zeros(
        min(2 ** (4 * seeds.count()).bit_length(), MAX_BLOOM_FILTER_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    cell_index = col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        seeds.groupBy(cell_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(cells)


def _extract_candidate_excerpt(seed_filter: Broadcast, min_match: int) -> Column:
    def extract_excerpts(texts: pa.Array) -> pa.Array:
        words = _hash_normalized_words(texts)
        cells = seed_filter.value
        seeds = hash_ngrams(words, min_match)
        cell_bits = cells[seeds.values & (len(cells) - 1)]
        is_hit = True
        for shift in BLOOM_FILTER_SHIFTS:
            is_hit &= (cell_bits >> ((seeds.values >> shift) & 63)) & 1 == 1
        starts = concat_ranges(words.offsets[:-1], seeds.sizes())[is_hit]
        covered = np.zeros(len(words.values), bool)
        covered[starts[:, None] + np.arange(min_match)] = True
        prev_covered = np.concatenate([[False], covered])
        prev_covered[words.offsets] = False
        masked = Lists(np.where(covered, words.values, GAP_MARKER), words.offsets)
        return _as_struct(
            masked.where(covered | prev_covered[:-1]), seeds.where(is_hit).distinct()
        )

    return map_texts(extract_excerpts, WORDS_AND_SEEDS_SCHEMA, "text")


def _select_discriminative_seeds(
    items: DataFrame, min_match: int, scratch: Scratch
) -> DataFrame:
    """Return ``seed`` values per ``item`` such that any matching document contains at least one.

    The most frequent seeds are pruned as long as they cover fewer than ``needed`` words. This stops
    an instruction prefix shared by all items from pairing every item with every document.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    seed_counts = scratch.store(seeds.groupBy("seed").count())
    with_counts = scratch.store(salted_join(seeds, seed_counts, seed_counts, "item"))
    position = explode(sequence("place", col("place") + min_match - 1)).alias("word")
    by_word = with_counts.select("item", "needed", "count", position).groupBy(
        "item", "needed", "word"
    )
    frequency_rank = row_number().over(Window.partitionBy("item").orderBy(desc("most")))
    ranked = by_word.agg(F.max("count").alias("most")).withColumn("nth", frequency_rank)
    cutoffs = ranked.where(col("nth") == col("needed")).select("item", "most")
    discriminative_seeds = with_counts.join(cutoffs, "item").where(
        col("count") <= col("most")
    )
    return scratch.store(discriminative_seeds.select("seed", "item").distinct())


def _compute_tile_coverage(pairs: DataFrame, min_match: int) -> DataFrame:
    """Replace ``item_words`` and ``words`` with ``covered``, the number of words in their tiles."""
    passthrough = pairs.drop("item_words", "words")

    def tile_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, texts = Lists.from_arrow(batch["item_words"]), Lists.from_arrow(
                batch["words"]
            )
            tilings = (
                greedy_string_tiling(items[row], texts[row], min_match)
                for row in range(len(batch))
            )
            covered = pa.array(
                [sum(tile.length for tile in tiles) for tiles in tilings], pa.int32()
            )
            yield batch.drop_columns(["item_words", "words"]).append_column(
                "covered", covered
            )

    return pairs.mapInArrow(tile_pairs, f"{passthrough.schema.toDDL()}, covered int")


def find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    min_words: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``coverage`` and ``item_id`` for each row.

    A document matches an item if tiles of at least ``min_match`` words cover ``min_coverage`` of
    the item and at least ``min_words`` words (all words, for shorter items). ``n_items`` is the
    number of distinct items matched. ``coverage`` and ``item_id`` describe the match with the
    highest coverage, with ties broken by lowest id; they are 0 and null for a clean document.

    Null and empty texts are clean, as are all documents if the benchmark is empty. Items that are
    null or shorter than ``min_match`` words cannot indicate contamination and are ignored.
    Duplicate items count once, and duplicate documents each get a row. Ids may be null. Other
    columns are ignored.
    """
    if not 0 < min_coverage <= 1 or min_match < 1:
        raise ValueError(
            "coverage must be above 0 and at most 1, and a match at least one word"
        )
    word_count = size("words")
    min_covered = ceil(F.round(word_count * min_coverage, 9))
    required_words = greatest(min_covered, least(word_count, lit(min_words))).alias(
        "needed"
    )

    with Scratch(docs.sparkSession, "leaks") as scratch:
        items = scratch.store(
            _prepare_benchmark_items(benchmark, min_match, scratch).select(
                "*", required_words
            )
        )
        extracted = docs.select(
            "doc_id",
            _extract_candidate_excerpt(
                _build_seed_bloom_filter(items), min_match
            ).alias("cut"),
        )
        excerpt_key = when(word_count > 0, _item_key("words")).alias("excerpt")
        doc_excerpts = scratch.store(
            extracted.select("doc_id", "cut.*").select("*", excerpt_key)
        )
        candidates = doc_excerpts.where(col("excerpt").isNotNull())
        agg_exprs = [first(name).alias(name) for name in ("words", "seeds")]
        excerpts = scratch.store(
            candidates.groupBy("excerpt").agg(*agg_exprs, count("*").alias("n"))
        )

        pairs = (
            excerpts.select(
                "excerpt", word_count.alias("size"), explode("seeds").alias("seed")
            )
            .join(_select_discriminative_seeds(items, min_match, scratch), "seed")
            .select("excerpt", "size", "item")
            .distinct()
            .join(items.drop("seeds").withColumnRenamed("words", "item_words"), "item")
            .where(col("size") >= col("needed"))
            .join(excerpts.select("excerpt", "words"), "excerpt")
            .withColumn("size", size("item_words"))
        )
        matches = _compute_tile_coverage(pairs, min_match).where(
            col("covered") >= col("needed")
        )
        coverage = col("covered") / col("size")
        match_stats = matches.groupBy("excerpt").agg(
            count("*").alias("n_items"),
            F.max(coverage).alias("coverage"),
            F.min(struct(-coverage, "item_id")).item_id.alias("item_id"),
        )
        scored_docs = salted_join(
            candidates.select("doc_id", "excerpt"),
            scratch.store(match_stats),
            excerpts.select("excerpt", "n"),
            spread_by="doc_id",
            how="left",
        )
        clean_docs = doc_excerpts.where(col("excerpt").isNull()).select("doc_id")
        result = scored_docs.unionByName(clean_docs, allowMissingColumns=True).select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            "item_id",
        )
        return materialize(result, "leaks")


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, **thresholds
) -> DataFrame:
    """Return the rows that ``find_contaminated_docs`` reports as clean, unchanged.

    Rows that share a ``doc_id``, including null, are all dropped if any of them is contaminated.
    """
    contaminated_ids = (
        find_contaminated_docs(docs, benchmark, **thresholds)
        .where("contaminated")
        .select("doc_id")
    )
    candidates, clean_docs = split_by_bloom_filter(docs, contaminated_ids)
    join_condition = col("docs.doc_id").eqNullSafe(col("leaks.doc_id"))
    return clean_docs.union(
        candidates.alias("docs").join(
            contaminated_ids.alias("leaks"), join_condition, "left_anti"
        )
    )
