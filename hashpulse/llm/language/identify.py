"""Language identification by cross-parsing entropy.

Each language is represented by a size-limited reference text. A document is greedily parsed into
the longest phrases that occur in that text. Each phrase costs log2(reference size) bits, and the
language with the lowest total cost is predicted. Prediction is a single map with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    regexp_extract,
    substring,
    when,
    xxhash64,
)

from hashpulse.llm.language.automata import count_phrases, build_suffix_automaton
from hashpulse.llm.texts import Lists, map_texts, sanitize_text

UNDETERMINED = "und"
# Reference texts combine many short excerpts to limit the impact of any single or mislabelled text.
EXCERPT_CHARS = 200
# Sample enough excerpts to fill a reference text even if the input texts are only this long.
SHORT_TEXT_BYTES = 25
# Baseline cost: a text that no language encodes in fewer bits than its raw bytes matches none.
RAW_BITS_PER_BYTE = 8


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and space-pad texts, collapsing each run of non-letters into a single space."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages in code point order, each with its suffix automaton and per-phrase cost."""

    languages: list[str]
    automata: Broadcast
    phrase_bits: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` computed on each full text.

        The score is the predicted language's probability among all languages and an "unknown"
        class. Ties resolve to the first language. If the text is null or has no letters, or the
        model has no languages, the result is ``und`` with a score of 0 and null ``bits_per_byte``.
        """

        def identify_language(texts: pa.Array) -> pa.Array:
            text_bytes = Lists.of_bytes(_normalize_texts(texts))
            bits = (
                count_phrases(text_bytes, self.automata.value)
                * self.phrase_bits[:, None]
            )
            bits = np.vstack([bits, RAW_BITS_PER_BYTE * text_bytes.sizes()])
            best_idx = bits[: max(len(self.languages), 1)].argmin(axis=0)
            min_bits = bits[best_idx, np.arange(len(texts))]
            score = np.exp2(-np.logaddexp2.reduce(min_bits - bits, axis=0))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            is_valid = has_letter & bool(self.languages)
            fields = {
                "lang": pa.array([UNDETERMINED, *self.languages]).take(
                    (best_idx + 1) * is_valid
                ),
                "score": pa.array(score * is_valid),
                "bits_per_byte": pa.array(
                    min_bits / text_bytes.sizes(), mask=~is_valid
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), fields)

        return_type = "struct<lang: string, score: double, bits_per_byte: double>"
        return map_texts(identify_language, return_type, text)


def train_language_model(
    labelled: DataFrame, bytes_per_language: int = 32_000, total_bytes: int = 1_000_000
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language's sample is capped at ``bytes_per_language``, or less if the combined size would
    exceed ``total_bytes``. This also bounds the broadcast automata, at two states per byte. Texts
    and their excerpts are sampled by hash, so the model does not depend on row order.
    """
    rows = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    rows = rows.where(col("lang").isNotNull())
    n_languages = rows.select("lang").distinct().count()
    size = min(bytes_per_language, total_bytes // max(n_languages, 1))
    if size < SHORT_TEXT_BYTES:
        raise ValueError(
            f"{size} bytes for each of {n_languages} languages are too few to learn"
        )

    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - EXCERPT_CHARS, lit(0)) + 1) + 1
    candidate = substring("text", start.cast("int"), EXCERPT_CHARS)
    fallback = regexp_extract("text", rf"(?s)\p{{L}}.{{0,{EXCERPT_CHARS - 1}}}", 0)
    excerpt = when(candidate.rlike(r"\p{L}"), candidate).otherwise(fallback)
    valid_rows = rows.where(col("text").rlike(r"\p{L}"))
    excerpts = valid_rows.select(
        "lang", text_hash.alias("lot"), excerpt.alias("excerpt")
    )
    # Keep the lowest hash per bucket. This aggregates map-side first, and duplicates share a bucket.
    bucket = pmod("lot", lit(size // SHORT_TEXT_BYTES)).alias("seat")
    sampled_df = excerpts.groupBy("lang", bucket).agg(
        min_by("excerpt", "lot").alias("excerpt")
    )
    sample = sampled_df.toArrow().sort_by(
        [("lang", "ascending"), ("seat", "ascending")]
    )

    texts_by_lang: dict[str, list[str]] = {}
    normalized = _normalize_texts(sample["excerpt"].combine_chunks()).to_pylist()
    for language, text in zip(sample["lang"].to_pylist(), normalized):
        texts_by_lang.setdefault(language, []).append(text)
    references = [
        "".join(dict.fromkeys(texts)).encode()[:size]
        for texts in texts_by_lang.values()
    ]
    automata = [build_suffix_automaton(reference) for reference in references]
    # A phrase is encoded as a position in the reference text or as one of 256 literal bytes.
    phrase_bits = np.log2([len(reference) + 256 for reference in references])
    automata_bc = labelled.sparkSession.sparkContext.broadcast(automata)
    return LanguageModel(list(texts_by_lang), automata_bc, phrase_bits)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose ``text`` matches a trained language with a score of at least ``min_score``.

    Texts that are null, empty, without letters or in an unknown script are dropped. The default
    threshold keeps very short texts even when several languages tie. Rows are returned unchanged,
    and duplicates get the same result. If the model has no languages to score against, every text
    that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    prediction = model.predict()
    return docs.where(
        prediction.bits_per_byte.isNotNull() & (prediction.score >= min_score)
    )
