import os

import pytest

from triplane.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_tables():
    """Folder of the smallest copy of the input tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def lines_frame(spark, text: str, path: str = "/landing/test/tiny.nq"):
    """A (path, line_no, value) frame from the lines of ``text``."""
    rows = [(path, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")
