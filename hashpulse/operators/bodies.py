"""Recover posts from event bodies that an agent concatenated, truncated or encoded incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    decode,
    is_valid_utf8,
    left,
    length,
    posexplode,
    regexp_replace,
    split,
    when,
)

from hashpulse.functions.text import decode_utf8

BYTE_ORDER_MARK = r"\A\uFEFF"
# Non-whitespace control characters and invalid UTF-8 bytes (decoded as U+FFFD).
FRAMING_PATTERN = r"[\x00-\x08\x0E-\x1F\uFFFD]+"
TRUNCATED_UTF8_PATTERN = r"\A[^\uFFFD]*+\uFFFD\z"
NO_MULTIBYTE_UTF8_PATTERN = r"\A[\x00-\x7F\uFFFD]*+\z"


def recover_texts(events: DataFrame) -> DataFrame:
    """Return one row per post in each ``body``, with ``part_no`` (0-based), ``text`` and ``fault``.

    ``fault`` is the first matching case below, or null for a valid body. It determines the repair:

    - ``framed``: contains a NUL, and is split into posts on non-text bytes;
    - ``cut``: ends in a truncated character, which is dropped;
    - ``latin1``: is invalid UTF-8 with no valid multibyte characters, and is decoded as Latin-1;
    - ``garbled``: can't be repaired, and keeps U+FFFD in place of invalid bytes.

    A leading byte order mark is stripped and empty texts are dropped. Supports streaming input.
    """
    decoded, fault = col("decoded"), col("fault")
    fault_expr = (
        when(decoded.contains("\0"), "framed")
        .when(is_valid_utf8(col("body").cast("string")), None)
        .when(decoded.rlike(TRUNCATED_UTF8_PATTERN), "cut")
        .when(decoded.rlike(NO_MULTIBYTE_UTF8_PATTERN), "latin1")
        .otherwise("garbled")
    )
    text = regexp_replace(decoded, BYTE_ORDER_MARK, "")
    repaired_texts = (
        when(fault == "framed", split(text, FRAMING_PATTERN))
        .when(fault == "cut", array(left(text, length(text) - 1)))
        .when(fault == "latin1", array(decode("body", "ISO-8859-1")))
        .otherwise(array(text))
    )
    parts = posexplode(array_remove(repaired_texts, "")).alias("part_no", "text")
    return (
        events.dropna(subset="body")
        .withColumn("decoded", decode_utf8(col("body")))
        .withColumn("fault", fault_expr)
        .select(*events.drop("body").columns, parts, "fault")
    )
