"""Gap-filled time series. With one row per hour or day, their size is bounded by the date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from editwake.functions.times import HOUR, to_micros, floor_divide
from editwake.operators.changes import distinct_changes

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Count distinct changes per `hour_number` (hours since the epoch), omitting empty hours."""
    hour_number = floor_divide(to_micros("timestamp"), HOUR).alias("hour_number")
    return (
        distinct_changes(changes).groupBy(hour_number).agg(count("*").alias("changes"))
    )


def explode_hours(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each inclusive range of hour numbers, `first` to `last`, into one row per hour."""
    # Explode by week first to keep arrays small even if a bad date inflates the range.
    weeks = ranges.withColumn(
        "start", explode(sequence("first", "last", lit(HOURS_PER_WEEK)))
    )
    hours = sequence("start", least(col("start") + HOURS_PER_WEEK - 1, col("last")))
    return weeks.withColumn(output_col, explode(hours)).drop("first", "last", "start")


def fill_missing_hours(counts: DataFrame, covering: range | None = None) -> DataFrame:
    """Zero-fill missing hours in the observed range, extended to include `covering` if given."""
    first = F.min("hour_number")
    last = F.max("hour_number")
    if covering:
        first = least(first, lit(covering[0]))
        last = greatest(last, lit(covering[-1]))
    bounds = counts.agg(first.alias("first"), last.alias("last"))
    zeros = explode_hours(bounds, "hour_number").withColumn("changes", lit(0))
    return (
        counts.unionByName(zeros)
        .groupBy("hour_number")
        .agg(F.sum("changes").alias("changes"))
    )
