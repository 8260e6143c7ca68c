import os

import pytest

from voltfleet.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(app="voltfleet-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.sql.session.timeZone": os.environ.get("TEST_TZ", "UTC")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SF", "sf0.01"))
