import os

import pytest

from gigatlas.plans.catalogue import JOBS
from gigatlas.session import build_session
from gigatlas.sources import scratch
from tests.support import CachedSqlRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Use a zone far from UTC with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            # On small data the JVM's optimising compiler costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.clear(session)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def expected(data_dir):
    """Provide expected results by running the reference SQL against ``data_dir``."""
    return CachedSqlRunner(data_dir)
