"""Strict parsing of raw JSON lines from a collector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Post schema: maps each column to its JSON path and required type.
POST_FIELDS = {
    "post_id": ("$.id", "BIGINT"),
    "text": ("$.text", "STRING"),
    "user_id": ("$.user.id", "BIGINT"),
    "created_at": ("$.created_at", "STRING"),
}
HASHTAGS_PATH = "$.entities.hashtags"
NOTICE_FIELDS = ["delete", "limit", "scrub_geo", "warning"]
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ\z"

POST_COLUMNS = [*POST_FIELDS, "hashtag_entities"]
REJECTED_VERDICTS = ["malformed", "invalid"]


def _parse_json_object(line: Column) -> Column:
    """Parse the line as a variant, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing text, the line is
    wrapped in an array that must end with the line's own hash, which trailing text can't forge.
    """
    checksum = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), checksum.cast("string"), lit("]"))
    parsed = array(when(line.rlike(r"\A\s*\{"), try_parse_json(wrapped)))
    verified = F.filter(
        parsed, lambda pair: try_variant_get(pair, "$[1]", "bigint") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def _get_typed_field(value: Column, path: str, data_type: str) -> Column:
    """Extract a field if its type matches exactly, else null. No coercion: "7" is not a number."""
    actual_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(actual_type == data_type, try_variant_get(value, path, data_type))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the post fields, which are null if missing or of the wrong type.

    The verdict is the first that applies: ``blank``, ``malformed`` (not a single JSON object),
    ``notice``, ``post`` (has an id and text) or ``invalid``.
    """
    line, value = col("raw_line"), col("value")
    hashtags = try_variant_get(value, HASHTAGS_PATH, "array<variant>")
    entities = array_compact(
        transform(hashtags, lambda tag: _get_typed_field(tag, "$.text", "STRING"))
    )
    fields = {
        column: _get_typed_field(value, *spec) for column, spec in POST_FIELDS.items()
    }
    notice = coalesce(
        *[try_variant_get(value, f"$.{name}", "variant") for name in NOTICE_FIELDS]
    )
    verdict = (
        when(line.isNull() | line.rlike(r"\A\s*\z"), "blank")
        .when(value.isNull(), "malformed")
        .when(notice.isNotNull(), "notice")
        .when(has_required_post_fields(), "post")
        .otherwise("invalid")
    )
    created_at = when(
        col("created_at").rlike(TIMESTAMP_PATTERN),
        col("created_at").try_cast("timestamp"),
    )
    return (
        lines.withColumn("value", _parse_json_object(line))
        .withColumns({**fields, "hashtag_entities": entities})
        .withColumns({"verdict": verdict, "created_at": created_at})
        .drop("value")
    )


def has_required_post_fields() -> Column:
    """Return whether a parsed line has both required post fields, ``post_id`` and ``text``."""
    return col("post_id").isNotNull() & col("text").isNotNull()
