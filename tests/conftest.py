import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from moderato.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root):
    odd = Path(data_root) / "odd"
    if not odd.exists():
        odd = Path(data_root).parent / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the test data")
    return str(odd)
