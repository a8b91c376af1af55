import os
import tempfile

import pytest

from skein.session import build_session, use_checkpoint_dir_if_unset


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="skein-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
