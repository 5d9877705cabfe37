import os
import sys
import tempfile
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from eventide.session import build_session

    ckpt = tempfile.mkdtemp(prefix="eventide-test-")
    s = build_session("eventide-tests", "local[4]", {"spark.sql.shuffle.partitions": "4",
                                                     "spark.checkpoint.dir": ckpt,
                                                     "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_dir(), "odd")
