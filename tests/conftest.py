import os

import hypothesis
import pytest

from forgemart.runtime import clone_session
from forgemart.session import build_session
from forgemart.sources.warehouse import Warehouse
from tests.sessions import LARGE_DATA_SETTINGS

# Each example runs a Spark job, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests are too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that uses large-data query plans even for small inputs."""
    return clone_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def inputs(tmp_path) -> str:
    """Create an empty input directory."""
    (tmp_path / "inputs").mkdir()
    return str(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path, inputs) -> Warehouse:
    """Create a warehouse seeded from any raw tables written to ``inputs``."""
    return Warehouse(spark, str(tmp_path / "warehouse"), inputs)
