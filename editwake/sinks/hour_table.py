"""Parquet tables partitioned by hour, for streams that look up rows close in time to a batch."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from editwake.folders import Folder
from editwake.functions.times import HOUR, to_micros, floor_divide
from editwake.operators.frames import conform_to_schema, empty_dataframe

_HOUR_COLUMN = "hour_number"


def hour_number(time_col: str = "timestamp") -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_divide(to_micros(time_col), HOUR)


def expand_hour_partitions(
    hours: Collection[int], back: int = 0, ahead: int = 0
) -> set[int]:
    """Expand `hours` to cover a lookback of `back` and a lookahead of `ahead` microseconds."""
    offsets = range(-back // HOUR, 1 - (-ahead // HOUR))
    return {hour + offset for hour in hours for offset in offsets}


@dataclass(frozen=True)
class HourTable:
    """A Parquet table partitioned by the epoch hour of the `time` column, which must not be null."""

    spark: SparkSession
    path: str
    schema: StructType
    time: str = "timestamp"

    def append(self, df: DataFrame) -> set[int]:
        """Append rows and return the hour partitions written."""
        observation = Observation()
        hour = hour_number(self.time)
        rebalanced = (
            conform_to_schema(df, self.schema)
            .withColumn(_HOUR_COLUMN, hour)
            .hint("rebalance", _HOUR_COLUMN)
        )
        observed = rebalanced.observe(
            observation, collect_set(_HOUR_COLUMN).alias("hours")
        )
        observed.write.parquet(self.path, "append", partitionBy=_HOUR_COLUMN)
        return set(observation.get["hours"])

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read the given hour partitions (all by default) without scanning the others."""
        root = Folder(self.spark, self.path)
        names = {name for name in root.names() if name.startswith(_HOUR_COLUMN)}
        if hours is not None:
            names &= {f"{_HOUR_COLUMN}={hour}" for hour in hours}
        if not names:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *((root / name).path for name in names)
        )
