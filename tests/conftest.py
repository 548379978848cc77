import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A test-data folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, or odd next to them)."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wardline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wardline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="wardline-test-run-")
