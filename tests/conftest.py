import os
from pathlib import Path

import pytest

from revtide.session import get_spark_session
from tests.messy_billing import generate_messy_rows
from tests.support import LARGE_DATA_CONF, create_isolated_session, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """Return a session with a hot key threshold of six rows and auto-broadcast joins disabled."""
    return create_isolated_session(spark, LARGE_DATA_CONF)
