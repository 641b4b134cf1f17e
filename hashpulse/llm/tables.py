"""Reader for the corpus tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training data.
- ``labels``: ``doc_id`` with the manual labels ``quality`` and ``toxic``, each 0 or 1.
"""

from pyspark.sql import DataFrame, SparkSession

from hashpulse.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
