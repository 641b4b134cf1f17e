import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from hashpulse.plans import all_queries
from hashpulse.session import build_session
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "6g",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("hashpulse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: two recorded, one of edge cases and one empty."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        "small": os.path.join(data_root, "sf0.001"),
        "medium": os.path.join(data_root, "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dirs):
    """Run the queries for a module's selected tests concurrently; one alone leaves cores idle."""
    queries = all_queries()

    def run_query(name: str, tables: str) -> DataFrame:
        # Streaming jobs replay the edge-case dataset in several slices, restarting between them.
        is_streaming = "slices" in (queries[name].__kwdefaults__ or {})
        options = {"slices": 3} if is_streaming and tables == "awkward" else {}
        return queries[name](spark, data_dirs[tables], **options)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, name: str, tables: str) -> DataFrame:
    """Return the result of query ``name`` on dataset ``tables``; both are test parameters."""
    return started_queries[name, tables].result()


@pytest.fixture
def data_dir(data_dirs, tables: str) -> str:
    return data_dirs[tables]
