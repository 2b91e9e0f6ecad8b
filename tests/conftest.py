import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tickwise.session import build_session

    session = build_session("local[4]", app="tickwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def landing(spark, odd_dir):
    """The odd bar table cut into shuffled files, with repeats that land again in later files."""
    from pyspark.sql import functions as F

    from tickwise.plans import tables

    root = tempfile.mkdtemp(prefix="tickwise-landing-")
    bars = tables.bars(spark, odd_dir).withColumn("_part", (F.rand(5) * 4).cast("int"))
    parts = [bars.where(F.col("_part") == i).drop("_part") for i in range(4)]
    parts.append(bars.where(F.col("_part") == 0).sample(fraction=0.3, seed=1).drop("_part"))
    folders = []
    for i, part in enumerate(parts):
        staged = os.path.join(root, f"stage-{i}")
        part.coalesce(1).write.parquet(staged)
        folders.append(staged)
    return root, folders
