import os
import tempfile

import pytest

from shopmetrics.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopmetrics-tests-")
    session = build_session(
        master="local[4]", app_name="shopmetrics-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
