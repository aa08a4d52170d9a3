import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from eventforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(app="eventforge-tests", master="local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture
def scratch(spark, tmp_path):
    """A fresh folder for one test's tables and checkpoints."""
    return str(tmp_path)
