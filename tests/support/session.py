"""SparkSession setup and configuration helpers for tests."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from editwake.operators.joins import HOT_KEY_ROWS_SETTING


def create_spark_session(base_dir: Path) -> SparkSession:
    """Create a local session with a half-hour UTC offset and DST to expose time zone dependence."""
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.streaming.statefulOperator.checkCorrectness.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they reset to their defaults, not their prior values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def force_large_table_paths(spark: SparkSession) -> AbstractContextManager[None]:
    """Force large-table code paths on small inputs: many partitions, salted joins, no broadcast."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS_SETTING: "5",
        },
    )


@contextmanager
def machine_zone(spark: SparkSession, zone: str) -> Iterator[None]:
    """Temporarily override the JVM default time zone to simulate a host in `zone`."""
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(zone))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_zone)
