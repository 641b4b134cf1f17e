"""A Bloom filter that prunes most texts before a join that involves only a subset of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Number of 64-bit cells in the filter, which caps the broadcast at 16 MiB of values. With tens of
# millions of ids it saturates and yields more false positives, which doesn't affect correctness.
BLOOM_FILTER_CELLS = 2**20


def _cell_and_bit(doc_id: Column) -> tuple[Column, Column]:
    id_hash = xxhash64(doc_id.cast("string"))
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    return pmod(id_hash, lit(BLOOM_FILTER_CELLS)), call_function(
        "shiftleft", lit(1).cast("long"), bit_index
    )


def split_by_bloom_filter(
    docs: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``doc_ids`` and definite non-matches.

    Rows are matched on ``doc_id``. The filter is broadcast, so ``docs`` is not shuffled.
    """
    cell, bit = _cell_and_bit(col("doc_id"))
    bloom_filter = broadcast(
        doc_ids.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), cell.alias("cell"), bit.alias("bit")
    )
    joined = keyed_docs.join(bloom_filter, "cell", "left")
    might_contain = coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0
    return joined.where(might_contain).select("row.*"), joined.where(
        ~might_contain
    ).select("row.*")
