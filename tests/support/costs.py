"""Helpers for measuring Spark task read, shuffle and write metrics during an action."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


def _metric_delta(
    counter: str, spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the increase in the given local executor metric."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    get_count = (
        metrics.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .counter(counter)
        .getCount
    )
    before = get_count()
    action()
    return get_count() - before


rows_read = partial(_metric_delta, "recordsRead")
rows_shuffled = partial(_metric_delta, "shuffleRecordsWritten")
rows_written = partial(_metric_delta, "recordsWritten")
bytes_shuffled = partial(_metric_delta, "shuffleBytesWritten")
