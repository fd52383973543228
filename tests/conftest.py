import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("rentscope")
    session = (SparkSession.builder.master("local[*]")
               .appName("rentscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    session.conf.set("rentscope.output.dir", str(scratch / "out"))
    yield session


@pytest.fixture()
def fresh_output(spark, tmp_path):
    """Point job outputs at a folder of this test only."""
    before = spark.conf.get("rentscope.output.dir")
    spark.conf.set("rentscope.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.set("rentscope.output.dir", before)
