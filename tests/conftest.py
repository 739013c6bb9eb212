import os
import tempfile

import pytest

from gridcube.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridcube-tests-")
    s = local_session(4, 4, memory="6g", extra={"spark.checkpoint.dir": scratch,
                                                "spark.ui.showConsoleProgress": "false"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
