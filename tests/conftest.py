import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.awkward import write_edge_case_tables
from tests.support.rows import write_tables
from tests.support.session import create_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of a sample dataset with typical size and data quality issues."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of a small edge-case dataset with many ties, boundary values, nulls and duplicates."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def losses(spark, monkeypatch) -> list[int]:
    """Simulate executor loss by dropping shuffle outputs and cached blocks after every write.

    Return a list that records the number of cached RDDs evicted after each write.
    """
    jvm = spark._jvm.org.apache.spark
    spark_env = jvm.SparkEnv.get()
    eviction_counts = []
    block_manager = spark_env.blockManager()

    def evict_rdd(rdd_id: int) -> bool:
        block_id = jvm.storage.RDDBlockId(rdd_id, 0)
        was_cached = block_manager.getStatus(block_id).isDefined()
        block_manager.removeRdd(rdd_id)
        return was_cached and block_manager.getStatus(block_id).isEmpty()

    def with_executor_loss(write_method):
        def wrapper(*args, **kwargs):
            write_method(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            eviction_counts.append(
                sum(map(evict_rdd, list(spark._jsc.getPersistentRDDs())))
            )

        return wrapper

    for name in ("parquet", "insertInto"):
        write_method = getattr(DataFrameWriter, name)
        monkeypatch.setattr(DataFrameWriter, name, with_executor_loss(write_method))
    return eviction_counts
