"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed key only if both sides are shuffled just for the join. It
leaves the key in one task if either side is already grouped by it, or the result is grouped by it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum number of keys to salt, largest first. Any other key has at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 50_000
MAX_SALTS = 4_096


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    sizes: DataFrame,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to ``facts``, which has few rows per key.

    ``sizes`` holds the join keys followed by an approximate row count per key. It should include
    keys missing from ``facts``, since those are shuffled too. Rows of a hot key are salted by a
    hash of their ``spread_by`` column, and the matching ``facts`` are replicated for every salt.
    """
    *join_keys, size_col = sizes.columns
    large_keys = (
        sizes.where(col(size_col) > rows_per_salt)
        .groupBy(join_keys)
        .agg(F.max(size_col).alias("_size"))
    )
    hot_keys = broadcast(
        large_keys.orderBy(desc("_size"), *join_keys).limit(MAX_HOT_KEYS)
    )
    num_salts = least(ceil(coalesce("_size", lit(1)) / rows_per_salt), lit(MAX_SALTS))
    row_salt = pmod(xxhash64(spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows = rows.join(hot_keys, join_keys, "left").select(
        *rows.columns, row_salt.alias("_salt")
    )
    replicated_facts = facts.join(hot_keys, join_keys, "left").select(
        *facts.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(replicated_facts, [*join_keys, "_salt"], how).drop("_salt")
