"""Column expressions for extracting hashtags, entities and words from text."""

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    lit,
    lower,
    make_valid_utf8,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

# A '#' at the start or after a space, up to the next space. The lookbehind follows the '#' so that
# the regex engine can skip from one '#' to the next.
TAG_PATTERN = r"#(?<![^ ]#)[^ ]*"
# Letters, numbers and underscores, with at least one letter, after a '#' that is not preceded by
# a word character or '&'.
ENTITY_PATTERN = r"(?:^|[^\p{L}\p{N}_&])#([\p{N}_]*+\p{L}[\p{L}\p{N}_]*)"
# Anything between ASCII whitespace and common punctuation. Listing each delimiter is fastest.
WORD_PATTERN = r"""[^ \t\n\x0B\f\r.,!?;:"'()#@-]+"""
TAG_STEM_PATTERN = r"^#*([\p{L}\p{M}\p{N}_]*)"


def decode_utf8(body: Column) -> Column:
    """Decode UTF-8, replacing invalid sequences with U+FFFD so corrupt input never fails a job."""
    return make_valid_utf8(body.cast("string"))


def tokens(text: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens. Tabs and newlines are not delimiters."""
    return split(text, " ", -1)


def hashtags(text: Column | str) -> Column:
    """Extract tokens starting with '#' verbatim, including duplicates. Null text returns null."""
    return regexp_extract_all(text, lit(TAG_PATTERN), 0)


def entities_in(text: Column | str) -> Column:
    """Extract hashtag entities as a post API reports them, without '#' or adjacent punctuation."""
    return regexp_extract_all(text, lit(ENTITY_PATTERN), 1)


def entity_tags(entities: Column | str) -> Column:
    """Return a post's distinct, lowercased, non-empty entities. The result is never null."""
    lowercased = transform(entities, lambda entity: lower(entity))
    return coalesce(
        array_distinct(F.filter(lowercased, lambda tag: tag != "")), array()
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Null text returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def distinct_words(text: Column | str) -> Column:
    return array_distinct(words(text))


def remove_tokens_containing(text: Column | str, substrings: Sequence[str]) -> Column:
    """Prepend a space to the text and remove the tokens that contain any of ``substrings``."""
    alternation = "|".join(map(re.escape, substrings))
    # The possessive prefix skips to the first possible match without backtracking, so an ordinary
    # word is rejected in a single pass.
    prefix = f"[^ {re.escape(''.join(substring[0] for substring in substrings))}]*+"
    return regexp_replace(
        concat(lit(" "), text), f" {prefix}[^ ]*?(?:{alternation})[^ ]*", ""
    )


def prose_words(text: Column | str) -> Column:
    """Return a post's distinct words, excluding hashtags, mentions and URLs."""
    return distinct_words(remove_tokens_containing(text, ["#", "@", "://"]))


def length_or_zero(items: Column | str) -> Column:
    return coalesce(array_size(items), lit(0))


def normalize_tag(tag: Column | str) -> Column:
    """Normalize a tag's case, Unicode form (NFKC) and punctuation. The result may be empty.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Deduplicate tags first.
    """

    @pandas_udf("string")
    def normalize_nfkc(tags: pd.Series) -> pd.Series:
        return tags.str.normalize("NFKC")

    return regexp_extract(lower(normalize_nfkc(tag)), TAG_STEM_PATTERN, 1)
