import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from kiln.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=8, app_name="kiln-tests",
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="kiln-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="kiln-test-out-")
