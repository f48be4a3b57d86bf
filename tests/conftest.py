import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_dir(scale: str) -> str:
    """Folder of the input tables at one scale; the parent comes from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from lakemirror.session import build_session
    s = build_session("local[4]", shuffle_partitions=4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()
