"""A file-based streaming source for tests."""

import os
from itertools import count

from hashpulse.sources.tables import SCHEMAS, stream_files
from hashpulse.sources.topics import TopicFolder
from tests.made_up import BASE_EPOCH_SECONDS, write_rows


class LandingFolder:
    """A landing directory that tests write files to. Each file is read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        self.log = TopicFolder.create(spark, str(folder), files_per_batch=1)

    def deliver(self, table: str, *rows: dict) -> None:
        file_index = next(self.numbers)
        write_rows(self.folder / f"{file_index}.parquet", table, list(rows))
        os.utime(
            self.folder / f"{file_index}.parquet",
            (BASE_EPOCH_SECONDS + file_index, BASE_EPOCH_SECONDS + file_index),
        )

    def stream(self, table: str):
        return stream_files(
            self.spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )
