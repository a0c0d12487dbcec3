import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tests.rows import write_shop
from tillscope.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tillscope tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, which are fastest with small memory pages and cached codegen.
            "spark.buffer.pageSize": "256k",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark) -> SparkSession:
    """Session with AQE coalescing disabled, so small inputs span many partitions like large ones on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of raw shop tables with a few thousand orders."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small raw shop tables with edge cases: nulls, duplicates, ties and boundary values."""
    return write_shop(
        spark, tmp_path_factory.mktemp("odd"), odd_shop.generate_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty raw shop tables."""
    return write_shop(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Shop data directory, parametrized over the two non-empty datasets."""
    return request.getfixturevalue(request.param)
