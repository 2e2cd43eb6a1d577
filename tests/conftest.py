import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tracescope.sources.schema import TRACE_LINES


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tracescope-tests-")
    s = (SparkSession.builder.master("local[4]")
         .appName("tracescope-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tracescope-run-")


def data_dir(sf: str) -> str:
    """Folder of the shared test tables at one scale; the root comes from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def make_lines(spark, texts, path="CORE/17-03-28/0900/part-0", start=None):
    """A line table from JSON texts, one file, lines numbered from 1."""
    start = start or dt.datetime(2017, 3, 28, 9, 0, 0)
    rows = [(path, i + 1, start + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TRACE_LINES)
