"""Convert raw documents to token shards in five stages of ``hashpulse.llm`` operators.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. All stages but the last return rows of ``docs`` with the schema unchanged, including any
extra columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hashpulse.llm.decontamination.leaks import drop_contaminated_docs
from hashpulse.llm.language.identify import (
    filter_identified_languages,
    train_language_model,
)
from hashpulse.llm.near_copies.join import drop_near_duplicates
from hashpulse.llm.queries import build_default_mix, write_default_shards
from hashpulse.llm.tables import read_corpus
from hashpulse.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents it cannot identify.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    classified like any other.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ``doc_id`` per cluster.

    Rows with no words or a null id are not clustered and are always retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are retained."""
    return drop_contaminated_docs(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the default source mix, returning each zero, one or two times.

    A null source is ordered last. Texts with no words are never sampled.
    """
    return build_default_mix(docs).whole_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and read them back.

    Return each row's position, length and checksum. A null or empty text is encoded as just the
    end-of-document token.
    """
    return write_default_shards(docs, output_dir).checksums()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Token shards are written to ``output_dir``, or to the session's shared directory by default.
    """
    docs = read_corpus(spark, sf_dir)
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        stage_kwargs = {"output_dir": output_dir} if stage is write_tokens else {}
        docs = scratch.store(stage(spark, docs, sf_dir, **stage_kwargs))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
