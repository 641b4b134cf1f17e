"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashpulse.llm.definitions import read_corpus_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "1234 !!!", "😀", "a", "\x00", "É ß　İ\u0085x"]
# Column names that the operators use themselves.
CLASHING_COLUMNS = """
    row size rank digest keep_id group_size kept lot key block slot weight target taken copies
    wanted there n words seeds excerpt item contaminated n_shingles component_id features grade
    spans found score tokenizer n_tokens start offset origin cut most same _salt _range
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples; omitted fields are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "a.b"], lit("extra")))


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def parse_spans(serialized: str) -> list[tuple[str, int, int]]:
    parts = (span.split(":") for span in serialized.split(",") if span)
    return [(kind, int(start), int(end)) for kind, start, end in parts]


def run_reference_sql(query: Callable, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(read_corpus_sql(query)).fetchall()
