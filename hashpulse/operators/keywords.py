"""Keyword matching. A text matches a phrase if it contains all the phrase's words, in any order.

Each phrase is indexed by its longest word, which tends to be its rarest. Texts are equi-joined to
phrases on that word, so the keyword list can be of any size.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    explode_outer,
    length,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from hashpulse.functions.text import distinct_words

# A list of phrases, or a DataFrame with a ``phrase`` column.
Keywords = Sequence[str | None] | DataFrame


def get_topic_keywords(rules: DataFrame, topic: str) -> DataFrame:
    """Return the phrases from the rules for ``topic``."""
    return rules.where(col("topic") == topic).select("phrase")


def _keywords_to_df(spark: SparkSession, keywords: Keywords) -> DataFrame:
    if isinstance(keywords, DataFrame):
        return keywords.select("phrase")
    if isinstance(keywords, str) or not all(
        isinstance(item, str | None) for item in keywords
    ):
        raise TypeError(f"keywords must be a list of phrases, got {keywords!r}")
    return spark.createDataFrame(pa.table({"phrase": pa.array(keywords, pa.string())}))


def _match_phrases(df: DataFrame, phrases: DataFrame, text_col: str) -> DataFrame:
    """Return one row per input row and matching phrase, with the phrase's other columns."""
    required_words = distinct_words("phrase")
    extra_cols = phrases.drop("phrase").columns
    by_length = transform(
        required_words, lambda word: struct(length(word), word.alias("word"))
    )
    longest_word = array_max(by_length)["word"]
    phrase_index = phrases.select(
        *extra_cols, required_words.alias("needed"), longest_word.alias("word")
    )
    # A lambda here would break whole-stage codegen, and each text would be copied once per word.
    has_all_words = (size("needed") == 1) | (size(array_except("needed", "words")) == 0)
    return (
        df.withColumn("words", distinct_words(text_col))
        .withColumn("word", explode_outer("words"))
        .join(phrase_index, "word")
        .where(has_all_words)
        .select(*df.columns, *extra_cols)
    )


def build_keyword_filter(
    spark: SparkSession, keywords: Keywords, text_col: str = "text"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame or micro-batch to rows matching any phrase.

    Duplicate rows are preserved. Phrases with no words are ignored; if none remain, all rows match.
    """
    phrases = _keywords_to_df(spark, keywords)
    if phrases.where(size(distinct_words("phrase")) > 0).isEmpty():
        return lambda df: df

    def filter_by_keywords(df: DataFrame) -> DataFrame:
        numbered = df.withColumn("row_no", monotonically_increasing_id())
        return _match_phrases(numbered, phrases, text_col).distinct().drop("row_no")

    return filter_by_keywords


def match_rules(df: DataFrame, rules: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per input row and matching rule, with the rule's ``topic`` and ``rule_id``."""
    return _match_phrases(df, rules.select("topic", "rule_id", "phrase"), text_col)
