import os

import pytest

from feedlens.session import build_session
from feedlens.workspace import session_settings
from tests.odd_data import write_edge_case_data

# The tests run thousands of tiny jobs, so these settings only reduce per-job overhead.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)
_FAST_SPARK_CONF = {
    "spark.default.parallelism": "2",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with different, unusual JVM and session time zones to expose any reliance on either."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"{_FAST_JVM_OPTIONS} -Duser.timezone=Australia/Adelaide -Dderby.stream.error.file={tmp_dir}/derby.log"
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.extraJavaOptions": java_options,
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", _FAST_SPARK_CONF | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture(autouse=True)
def no_configured_stores(monkeypatch):
    for name in [name for name in os.environ if name.startswith("FEEDLENS_")]:
        monkeypatch.delenv(name)


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing so queries are planned as for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
