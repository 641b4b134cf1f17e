"""Mix sources to target weights with a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled, concatenated, repeated as needed and split into blocks with
equal word counts. The mix is a sequence of *slots*, one per block. Slot ``i`` maps to the
golden-ratio point ``i * stride mod slots``, which is assigned to a source by cumulative share. A
source's n-th slot holds its n-th block. Any contiguous range of the mix therefore approximates the
target proportions, and the full mix matches them exactly because each point occurs once.

Planning shuffles only ids and sizes, and ranks a large source by range partition, not in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hashpulse.llm.sieve import split_by_bloom_filter
from hashpulse.llm.spans import let
from hashpulse.llm.texts import origin, sanitize_text
from hashpulse.operators.ranking import (
    RangePartitionedRows,
    top_k_per_group,
    rank_within_groups,
)
from hashpulse.operators.skew import salted_join
from hashpulse.storage.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"
# Number of equal-width bins for range-joining points to sources; one per source if that is more.
CELLS = 4_096
# Broadcast threshold for the per-source cutoffs. Each uses its key length plus about ``CUT_BYTES``.
MAX_BROADCAST_BYTES = 32 * 2**20
CUT_BYTES = 64


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "key"
    )


def _shuffle_key(seed: int) -> Column:
    """Return a seeded hash (``lot``) that orders rows randomly and is equal for duplicate rows."""
    return xxhash64(lit(seed), "doc_id", _source_key(), sanitize_text()).alias("lot")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string"), _source_key()).distinct()
    ordered = RangePartitionedRows(
        sources, ["key"], Scratch(docs.sparkSession, "weights")
    )
    weight_idx = ((ordered.position() - 1) % len(cycle)).cast("int")
    return ordered.rows.select(
        "source", lit(list(map(float, cycle)))[weight_idx].alias("weight")
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots`` / golden ratio that visits every point once, evenly spread.

    Smaller terms in the continued fraction of ``stride / n_slots`` give lower discrepancy
    (Niederreiter, 1992).
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(max(ideal - 100, 1), ideal + 100)
    return min(
        (step for step in candidates if gcd(step, n_slots) == 1),
        key=sum_partial_quotients,
    )


def _capped_targets(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Allocate target word counts by weight, redistributing any excess over a source's cap."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (new_scale,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            return least(cap.cast("double"), scale * weight)
        scale = new_scale


def _build_schedule(sources: DataFrame, n_slots: int, scratch: Scratch) -> DataFrame:
    """Map each ``slot`` to a source ``key`` and a ``block`` index within that source."""
    bin_width = max(-(-n_slots // max(sources.count(), CELLS)), 1)
    first = col("first_point")
    last = col("first_point") + col("n_blocks") - 1
    bin_id = explode(sequence(_div(first, bin_width), _div(last, bin_width))).alias(
        "cell"
    )
    ranges = sources.where("n_blocks > 0").select(
        "key", "first_point", "n_blocks", bin_id
    )
    point = (
        col("slot").cast("decimal(19)") * golden_ratio_stride(n_slots) % max(n_slots, 1)
    ).cast("long")
    points = scratch.spark.range(n_slots).toDF("slot").withColumn("point", point)
    assigned = points.withColumn("cell", _div(col("point"), bin_width)).join(
        ranges, "cell"
    )
    assigned = assigned.where(col("point").between(first, last)).select("key", "slot")
    ranked = rank_within_groups(assigned, ["key"], ["slot"], scratch)
    return ranked.select("slot", "key", (col("rank") - 1).alias("block"))


def _split_into_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents into segments at ``block`` boundaries, up to each source's ``budget``."""
    epoch = explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch")
    start = col("epoch") * col("source_size") + col("offset")
    end = least(start + col("size"), "budget")
    block = explode(sequence(_div(start, block_words), _div(end - 1, block_words)))
    segment_start = greatest(start, col("block") * block_words)
    segment_end = least(end, (col("block") + 1) * block_words)
    segments = (
        documents.select("*", epoch).where(end > start).withColumn("block", block)
    )
    return segments.select(
        "key",
        "block",
        "row_no",
        "doc_id",
        "source",
        "epoch",
        (segment_start % block_words).alias("place"),
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan describing which document segments make up a mix, and in what order.

    Attributes:
        documents: Each input row's ``row_no``, ``doc_id``, ``source`` and ``size`` in words, with
            its source's ``source_size`` and ``target``.
        pieces: Segments to read in ``slot`` and ``place`` order. Each spans ``n_words`` from the
            zero-based ``first_word`` of row ``row_no``, with ``doc_id``, ``source`` and ``epoch``.
        seed: The seed used to shuffle the documents.
    """

    documents: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words used, including repeats."""
        words_used = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(words_used, "row_no", "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Build the text blocks from the plan's input rows. Read the result in ``slot`` order.

        Each block has its ``source``, ``n_words``, contributing ``doc_ids`` and ``text``. Words
        keep their trailing whitespace, and documents are joined with ``separator``.
        """
        join_key = struct("key", "lot", "doc_id").alias("content")
        key_counts = materialize(
            self.documents.groupBy(join_key).count().where("count > 1"), "repeats"
        )
        texts = docs.select(
            "doc_id",
            _source_key(),
            _shuffle_key(self.seed),
            sanitize_text().alias("text"),
        )
        candidates, unique = split_by_bloom_filter(
            texts, key_counts.select("content.doc_id")
        )
        deduped = top_k_per_group(
            candidates, ["key", "lot", "doc_id"], ["lot"], k=1
        ).drop("rank")

        segment_struct = struct("slot", "place", "doc_id", "first_word", "n_words")
        selected = self.pieces.groupBy("row_no").agg(
            collect_list(segment_struct).alias("pieces")
        )
        selected = selected.join(
            self.documents.select("row_no", "source", join_key), "row_no"
        )
        joined = salted_join(
            selected,
            unique.union(deduped).select(join_key, "text"),
            key_counts,
            "row_no",
        )

        def extract_segments(words: Column) -> Column:
            def with_text(segment: Column) -> Column:
                span = F.slice(
                    words,
                    (segment.first_word + 1).cast("int"),
                    segment.n_words.cast("int"),
                )
                return segment.withField("text", array_join(span, ""))

            return transform("pieces", with_text)

        words = regexp_extract_all("text", lit(WORD_AND_SPACE_PATTERN), 0)
        segments = joined.select("source", inline(let(words, extract_segments)))
        sorted_segments = sort_array(collect_list(struct("place", "doc_id", "text")))
        return segments.groupBy("slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sorted_segments["doc_id"].alias("doc_ids"),
            array_join(sorted_segments["text"], separator).alias("text"),
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows unchanged, once for each time they occur in the mix.

        Rows without words are dropped. The document at a source's target boundary is included if
        at least half of it is used. Each row is only compared with its source's cutoff, so texts
        are not shuffled unless there are too many sources to broadcast.
        """
        cutoffs = materialize(self._cuts(), "cuts")
        splits_ties = col("n_most") < col("n_equal")
        size_bytes, needs_tiebreak = cutoffs.agg(
            F.sum(octet_length("key") + CUT_BYTES), F.max(splits_ties)
        ).first()
        non_empty = docs.where(sanitize_text().rlike(WORD_PATTERN))
        rows = non_empty.select(
            struct("*").alias("row"), _source_key(), _shuffle_key(self.seed), origin()
        )
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
            rows = rows.join(broadcast(cutoffs), "key")
        else:
            rows = salted_join(rows, cutoffs, cutoffs.select("key", "n_docs"), "origin")

        def replicate_rows(df: DataFrame, is_past_cutoff: Column) -> DataFrame:
            copies = (col("most") - is_past_cutoff.cast("int")).cast("int")
            return df.select(inline(array_repeat("row", copies)))

        shuffle_key, cutoff = col("lot"), col("cut")
        if not needs_tiebreak:
            return replicate_rows(rows, shuffle_key > cutoff)
        # Duplicate rows only need ranking when a cutoff falls between them.
        at_cutoff = splits_ties & (shuffle_key == cutoff)
        output_scratch = Scratch(docs.sparkSession, "mix")
        ranked_ties = rank_within_groups(
            rows.where(at_cutoff), ["key"], ["origin"], output_scratch
        )
        other_rows = replicate_rows(rows.where(~at_cutoff), shuffle_key > cutoff)
        return other_rows.union(
            replicate_rows(ranked_ties, col("rank") > col("n_most"))
        )

    def _cuts(self) -> DataFrame:
        """Compute each source's shuffle key cutoff, ``cut``.

        Rows before the cutoff occur ``most`` times and later rows ``most - 1`` times. Of the
        ``n_equal`` rows exactly at the cutoff, ``n_most`` count as before it.
        """
        copies = _div(2 * col("taken") + col("size"), 2 * col("size"))
        groups = self.usage().where("size > 0").groupBy("key", col("lot").alias("cut"))
        max_copies, n_tied = F.max(copies), count("*")
        n_at_max = F.sum(copies) - (max_copies - 1) * n_tied
        groups = groups.agg(
            max_copies.alias("most"), n_at_max.alias("n_most"), n_tied.alias("n_equal")
        )
        last = F.max(struct("most", "cut", "n_most", "n_equal")).alias("last")
        cutoffs = groups.groupBy("key").agg(last, F.sum("n_equal").alias("n_docs"))
        return cutoffs.select("key", "last.*", "n_docs")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2_048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, by each ``source``'s ``weight``.

    No document is used more than ``max_epochs`` times; a source's shortfall is redistributed to the
    others by weight. Each source contributes its target rounded to a whole word, so its last block
    may be short. The result is deterministic for given rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. Null texts and texts without words have size 0.
    Duplicate rows and rows with a null id count as separate documents. Other columns are ignored,
    and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the share can't be negative, and epochs and blocks must be at least 1"
        )
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    output_scratch = Scratch(docs.sparkSession, "mix")
    with Scratch(docs.sparkSession, "mixing") as scratch:
        source = col("source").cast("string")
        rows = docs.select(
            "doc_id", source, _source_key(), _shuffle_key(seed), word_count
        )
        columns, rows = rows.columns, scratch.store(rows.select("*", origin()))
        aggs = F.sum("size").alias("source_size"), count("*").alias("n_docs")
        weight = F.sum("weight").cast("double").alias("weight")
        source_weights = weights.where("weight > 0").groupBy(_source_key()).agg(weight)
        sources = rows.groupBy("key").agg(*aggs).join(source_weights, "key", "left")
        sources = scratch.store(sources.fillna({"weight": 0.0}))

        budgets = (
            sources.withColumn("target", _capped_targets(sources, share, max_epochs))
            .withColumn("budget", F.round("target").cast("long"))
            .withColumn("n_blocks", _div(col("budget") + block_words - 1, block_words))
        )
        ordered = RangePartitionedRows(budgets, ["key"], scratch)
        cumulative_blocks, n_slots = ordered.running_sum("n_blocks")
        cumulative_words, _ = ordered.running_sum("source_size")
        first_point = (cumulative_blocks - col("n_blocks")).alias("first_point")
        source_offset = (cumulative_words - col("source_size")).alias("earlier")
        sources = scratch.store(
            ordered.rows.select(*budgets.columns, first_point, source_offset)
        )

        shuffled = RangePartitionedRows(
            rows, ["key", "lot", "doc_id", "origin"], scratch
        )
        end, _ = shuffled.running_sum("size")
        numbered = shuffled.rows.withColumns(
            {"row_no": shuffled.position(), "end": end}
        )
        joined = salted_join(
            numbered, sources, sources.select("key", "n_docs"), "row_no"
        )
        offset = (col("end") - col("size") - col("earlier")).alias("offset")
        source_columns = "source_size", "target", "budget"
        documents = output_scratch.store(
            joined.select("row_no", *columns, offset, *source_columns)
        )

        blocks = _split_into_blocks(documents, max_epochs, block_words)
        segments = _build_schedule(sources, n_slots, scratch).join(
            blocks, ["key", "block"]
        )
        return MixPlan(
            documents, output_scratch.store(segments.drop("key", "block")), seed
        )
