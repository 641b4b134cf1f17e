"""Generate a report on a document corpus, or write a cleaned copy of it."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from hashpulse.llm import queries
from hashpulse.llm.exact_copies import drop_exact_duplicates
from hashpulse.llm.personal_data.detector import train_pii_detector
from hashpulse.llm.personal_data.surrogates import generate_synthetic_sentences
from hashpulse.llm.quality.grading import train_quality_model
from hashpulse.llm.secret_scan import secret_spans
from hashpulse.llm.spans import redact_spans
from hashpulse.llm.tables import read_corpus
from hashpulse.session import build_session


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII and secrets replaced by placeholders."""
    spans = concat(
        train_pii_detector(generate_synthetic_sentences(spark)).spans(), secret_spans()
    )
    return read_corpus(spark, data_dir).withColumn(
        "text", redact_spans(col("text"), spans)
    )


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with exact duplicates removed."""
    return drop_exact_duplicates(read_corpus(spark, data_dir))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents predicted to be neither low quality nor toxic."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    return train_quality_model(docs, queries.labels_to_grades(labels)).select(
        docs, queries.CLEAN
    )


def mixed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default source mix as equal-sized text blocks, to be read in ``slot`` order."""
    docs = read_corpus(spark, data_dir)
    return queries.build_default_mix(docs).blocks(docs)


COMMANDS = (
    queries.document_languages,
    queries.personal_data_report,
    queries.secrets_report,
    queries.quality_grades,
    queries.exact_copy_groups,
    queries.near_copy_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    redacted_documents,
    distinct_documents,
    clean_documents,
    mixed_blocks,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is given."""
    parser = ArgumentParser("hashpulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in COMMANDS:
        docstring = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            function.__name__, help=docstring.replace("%", "%%")
        )
        command.add_argument(
            "data_dir", help="folder that holds the tables as NAME.parquet"
        )
        command.add_argument("output_dir", help="new folder for the result, as Parquet")
        command.set_defaults(function=function)
    options = parser.parse_args(argv)
    options.function(spark or build_session(), options.data_dir).write.parquet(
        options.output_dir
    )
