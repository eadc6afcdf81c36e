import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tagloom.session import JOB_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tagloom-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tagloom-test-")


def lines_df(spark, files: dict[str, list[str]]):
    """A tweet_lines-shaped DataFrame from {file_name: [line, ...]}."""
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def rows(df, order=None):
    out = [tuple(_plain(v) for v in r) for r in df.collect()]
    return sorted(out, key=repr) if order is None else out


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v
