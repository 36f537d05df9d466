import os
from pathlib import Path

import pytest

from footfall.session import build_session
from tests.support import LARGE_CLUSTER_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs gain more from fast JIT compilation and short plan strings than from optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the table sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the table sets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_cluster(spark):
    """Configure Spark so that small inputs exercise the code paths used for large data."""
    with session_settings(spark, LARGE_CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark):
    with session_settings(
        spark, LARGE_CLUSTER_SETTINGS if request.param == "large" else {}
    ):
        yield
