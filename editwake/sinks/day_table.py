"""Parquet tables partitioned by day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import DateType, StructType

from editwake.folders import Folder
from editwake.functions.times import day_of
from editwake.operators.frames import conform_to_schema, empty_dataframe
from editwake.schemas import struct, field_types
from editwake.workspace import unique_name

EVENT_DAY_COLUMN = "event_day"
REPLACED_DIR = "_replaced"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_day_partitions(
    df: DataFrame, time_col: Column | str = "timestamp"
) -> set[str]:
    """Collect the distinct day partition values. The result is small: at most one per date."""
    days = df.select(day_of(time_col).alias("day")).distinct()
    return {
        value for (value,) in days.select(_day_partition_value(col("day"))).collect()
    }


def _day_partition_value(day: Column) -> Column:
    """Return the partition value as a string, since bad dates can exceed Python's date range."""
    return coalesce(day.cast("string"), lit(_NULL_PARTITION))


@dataclass(frozen=True)
class DayTable:
    """A Parquet table partitioned by `day`, the nullable date of the UTC column `time`."""

    spark: SparkSession
    path: str
    schema: StructType
    time: str = "timestamp"
    day: str = EVENT_DAY_COLUMN

    def days(self) -> set[str]:
        """Return the values of the existing day partitions."""
        prefix = self._subfolder("")
        return {
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        }

    def read(
        self, days: Collection[str] | None = None, with_day: bool = False
    ) -> DataFrame:
        """Read the given day partitions (all by default) without listing files in the others."""
        schema = struct(**field_types(self.schema), **{self.day: DateType()})
        selected_days = self.days() if days is None else self.days().intersection(days)
        if selected_days:
            paths = [
                (self._root / self._subfolder(day)).path
                for day in sorted(selected_days)
            ]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = empty_dataframe(self.spark, schema)
        return df if with_day else df.drop(self.day)

    def append(self, df: DataFrame) -> set[str]:
        """Append rows and return the day partitions written."""
        return self._write(df, self._root)

    def replace(
        self,
        df: DataFrame,
        days: Collection[str] | None = None,
        archive_path: str | None = None,
    ) -> None:
        """Overwrite the given day partitions (all by default) with the matching rows of `df`.

        All new rows are staged before any partition is swapped. Nothing is deleted: old partitions
        move to a `_replaced_*` directory, which readers ignore, so a bad reload can be rolled back.
        That directory is created under the table root unless `archive_path` specifies another
        location on the same file system.
        """
        stale_days = self.days()
        if days is not None:
            stale_days &= set(days)
            df = df.filter(_day_partition_value(day_of(self.time)).isin(list(days)))
        backup_dir = Folder(self.spark, archive_path or self.path) / unique_name(
            REPLACED_DIR
        )
        staged_days = self._write(df, backup_dir / "pending")
        for day in sorted(stale_days | staged_days):
            name = self._subfolder(day)
            if day in stale_days:
                (self._root / name).move_to(backup_dir / name)
            if day in staged_days:
                (backup_dir / "pending" / name).move_to(self._root / name)

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _subfolder(self, day: str) -> str:
        return f"{self.day}={day}"

    def _write(self, df: DataFrame, output_dir: Folder) -> set[str]:
        observation = Observation()
        output_df = conform_to_schema(df, self.schema).withColumn(
            self.day, day_of(self.time)
        )
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        rebalanced = output_df.hint("rebalance", self.day)
        days = collect_set(_day_partition_value(col(self.day))).alias("days")
        rebalanced.observe(observation, days).write.parquet(
            output_dir.path, "append", partitionBy=self.day
        )
        return set(observation.get["days"])
