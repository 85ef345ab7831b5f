import os
import tempfile

import pytest

from lakestrata.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lakestrata-test-checkpoints-")
    session = build_session(
        "lakestrata-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="lakestrata-test-")


@pytest.fixture()
def table_dir(spark, workdir):
    """Write small DataFrames as named Parquet tables in a fresh folder."""
    def make(**tables):
        for name, df in tables.items():
            df.write.parquet(os.path.join(workdir, f"{name}.parquet"))
        return workdir
    return make
