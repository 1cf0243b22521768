import os
import tempfile

import pytest

from tabpredict.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1 must be given
    session = build_session("local[8]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="tp-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
