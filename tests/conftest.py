import os
from pathlib import Path

import pytest
from tests.stores import generate_dirty_store, write_store
from tillroll import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # With many short tests, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST and a large UTC offset to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    gateway = session.sparkContext._gateway
    yield session
    session.stop()
    # Shut down the JVM and the micro-batch callback threads so that Python exits cleanly.
    gateway.proc.stdin.close()
    gateway.proc.wait()
    gateway.shutdown_callback_server()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_store(tmp_path_factory.mktemp("messy"), **generate_dirty_store(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_store(tmp_path_factory.mktemp("empty"))
