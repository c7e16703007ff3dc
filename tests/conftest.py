"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve import FolderTopic, Warehouse, build_session
from paysieve.catalog import QUERIES
from paysieve.plans.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Test time is dominated by planning and compiling thousands of small queries, which needs extra metaspace and code cache.
JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=768m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC with a DST transition within the test data, to expose any time zone dependence.
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("paysieve-tests", "local[*]", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_plans(settings):
    """Treat every table as too large to broadcast, so that the salted and sliced plans run."""
    settings(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, awkward_dir):
    """Return a function that looks up the result of any of the test module's `queries`. Edge-case data uses LARGE_DATA_CONF.

    All queries run concurrently up front, since at this data size a single query leaves most cores idle.
    """
    session = spark.newSession()
    if data_dir == awkward_dir:
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def run_query(query):
        return materialize(query(session, data_dir))

    queries = [
        query
        for query in QUERIES.values()
        if query.__module__ == request.module.queries.__name__
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))
