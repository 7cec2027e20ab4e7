from __future__ import annotations

import os

import pytest

from lexmast.session import CHECKPOINT_DIR, build_session, settings
from tests.support import SMALL_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries spend most of their time compiling and loading code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session's time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir() -> str:
    """Return the directory of tables with nulls, duplicate rows and duplicate keys; skip if absent."""
    if not os.path.isdir(path := _data_folder("odd")):
        pytest.skip(f"there is no {path}")
    return path


@pytest.fixture
def beyond_limits(spark):
    """Lower the size limits so small inputs use the code paths for tables too large to broadcast."""
    with settings(spark, SMALL_LIMITS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_path(request, spark):
    """Run a test on both the broadcast path (default size limits) and the shuffle path (low limits)."""
    with settings(spark, SMALL_LIMITS if request.param == "shuffled" else {}):
        yield
