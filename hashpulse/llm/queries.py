"""Per-document reports that run each operator on a data directory's full ``documents`` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2, size, when

from hashpulse.llm import secret_scan
from hashpulse.llm.decontamination.leaks import find_contaminated_docs
from hashpulse.llm.exact_copies import find_exact_duplicates
from hashpulse.llm.language.identify import train_language_model
from hashpulse.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from hashpulse.llm.near_copies.join import cluster_near_duplicates
from hashpulse.llm.personal_data import candidates
from hashpulse.llm.personal_data.detector import train_pii_detector
from hashpulse.llm.personal_data.surrogates import generate_synthetic_sentences
from hashpulse.llm.quality.grading import is_selected, train_quality_model
from hashpulse.llm.spans import listed
from hashpulse.llm.tables import read_corpus
from hashpulse.llm.tokens.encoding import BroadcastTokenizer
from hashpulse.llm.tokens.shards import TokenShards, write_token_shards
from hashpulse.storage.scratch import Scratch

END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOXIC, JUNK, CLEAN = 0, 1, 2


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with cyclic source weights 5, 2, 1 and at most 2 epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def write_default_shards(docs: DataFrame, output_dir: str | None = None) -> TokenShards:
    """Write token shards with the default vocabulary, by default to shared scratch storage."""
    shard_dir = output_dir or Scratch(docs.sparkSession, "tokens").path
    return write_token_shards(
        docs, shard_dir, BroadcastTokenizer(docs.sparkSession), END_ID
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` labels into one ``grade``: toxic, junk or clean."""
    quality, toxic = col("quality"), col("toxic")
    non_toxic_grade = when(quality == 0, JUNK).when(quality == 1, CLEAN)
    grade = when(toxic == 1, TOXIC).when(toxic == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def _build_span_report(
    docs: DataFrame, spans: Column, kinds_to_count: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    spans_df = docs.select("doc_id", spans.alias("found"))
    rule_spans = F.filter("found", lambda span: span.by_rule)

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(rule_spans, lambda span: span.kind == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds_to_count),
        sha2(listed(rule_spans, kinds), 256).alias("base_sha256"),
        listed(col("found"), kinds).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based matches."""
    spans = train_pii_detector(generate_synthetic_sentences(spark)).spans()
    return _build_span_report(
        read_corpus(spark, data_dir), spans, candidates.KINDS, candidates.KINDS
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = read_corpus(spark, data_dir)
    return _build_span_report(
        docs, secret_scan.secret_spans(), [*secret_scan.RULES], secret_scan.KINDS
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read back each document's location and checksum."""
    return write_default_shards(read_corpus(spark, data_dir), output_dir).checksums()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return find_contaminated_docs(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix."""
    usage = build_default_mix(read_corpus(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade (0 to 2), probability of being clean and keep flag."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_model(
        docs, labels_to_grades(read_corpus(spark, data_dir, "labels"))
    )
    graded = docs.select("doc_id", model.grade(CLEAN).alias("graded"))
    return graded.select("doc_id", "graded.*", is_selected(col("graded")).alias("keep"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle set size and near-duplicate cluster.

    Uses five-word shingles and a 75% similarity threshold.
    """
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the canonical document and size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
