import os
import tempfile

import pytest

from shopflow.session import build_session
from shopflow.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("shopflow-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    jdir = session.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined() and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write hand-built rows as ``<table>.parquet`` under a fresh root and return the root."""
    root = str(tmp_path / "tables")

    def write(**named_rows):
        for name, rows in named_rows.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{root}/{name}.parquet")
        return root
    return write


def collect_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
