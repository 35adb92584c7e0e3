import os
from pathlib import Path

import pytest

from synthledger.session import build_session
from tests.rough_tables import write_dirty_copy
from tests.support import LARGE_DATA_CONF, settings

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",  # Retry failed tasks, as a cluster would.
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Short test queries finish before the JVM's optimizing compiler would pay off.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Skip writing .crc checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # A zone with daylight saving exposes arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def own_shared_dir(spark, tmp_path):
    """Use an isolated checkpoint directory that no other test or application writes to."""
    checkpoint_dir = tmp_path / "shared"
    checkpoint_dir.mkdir()
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}),
    ):
        yield checkpoint_dir


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_root / "sf0.001", target_dir)
    return str(target_dir)


@pytest.fixture(params=["data_dir", "rough_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the clean and dirty input datasets."""
    return request.getfixturevalue(request.param)
