"""Approximate queries using sketches that are built per task and merged losslessly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from editwake.functions.sketches import distinct_sketch
from editwake.functions.times import day_of
from editwake.operators.bloom import build_filter, might_contain
from editwake.operators.calendar import DAYS_PER_WEEK
from editwake.operators.changes import (
    filter_complete_changes,
    filter_complete_edits,
    distinct_edits,
    is_complete,
    size_change,
)
from editwake.operators.frames import conform_to_schema
from editwake.operators.messages import decode
from editwake.schemas import (
    CHANGE_FIELDS,
    WIDE_CHANGE_SCHEMA,
    WIDE_CHANGE_WITH_OFFSET_SCHEMA,
)
from editwake.sources.tables import read_table
from editwake.workspace import new_folder

PERCENTILES = (1, 25, 50, 75, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with m counters has a count error of at most this factor * total rows / m.
_COUNTER_ERROR = 3.5
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def build_daily_sketches(stored: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of distinct editors and edited pages."""
    return (
        filter_complete_edits(stored)
        .groupBy(day_of("timestamp").alias("day"))
        .agg(
            distinct_sketch("username").alias("editors"),
            distinct_sketch("pageId").alias("pages"),
        )
    )


def estimate_active_counts(
    sketches: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Estimate distinct editors and pages per sketched day and for the `window_days` ending on it."""
    age = col("age")
    windows = {"1d": age == 0, f"{window_days}d": age < window_days}
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(in_window, col(name)))).alias(
            f"{name}_{suffix}"
        )
        for suffix, in_window in windows.items()
        for name in ("editors", "pages")
    ]
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )


def size_quantiles(
    stored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of edit size deltas per day and change type."""
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        distinct_edits(stored)
        .groupBy(day_of("timestamp").alias("day"), "change_type")
        .agg(
            count("*").alias("edits"),
            percentile_approx(size_change(), probabilities, _QUANTILE_ACCURACY).alias(
                "deltas"
            ),
        )
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "deltas")).alias(
        "percent", "delta"
    )
    return daily_stats.select("*", quantiles).select(
        "day", "change_type", "percent", "edits", "delta"
    )


def heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = ("username", "title"),
    min_support: float = 0.002,
) -> DataFrame:
    """Estimate counts of string values found in at least `min_support` of a column's non-null rows.

    No value with a frequency below `min_support / 2` is reported, and the frequency error is at
    most `min_support / 4`. Only sketches are shuffled, regardless of column cardinality.
    """
    num_counters = math.ceil(_COUNTER_ERROR / (min_support / 4))
    threshold = min_support * 3 / 4
    partial_sketches = (
        df.unpivot([], list(columns), "field", "value")
        .filter(col("value").isNotNull())
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "part")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    merged_sketches = partial_sketches.groupBy("field").agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    estimates = merged_sketches.select(
        "field", inline(top_k).alias("value", "estimate"), "total"
    )
    return estimates.filter(col("estimate") >= col("total") * threshold)


def write_bloom_filter(stored: DataFrame, path: str) -> None:
    """Write a Bloom filter of the complete stored changes, using about three bytes per row."""
    changes = conform_to_schema(filter_complete_changes(stored), WIDE_CHANGE_SCHEMA)
    bloom = build_filter(changes, CHANGE_FIELDS, most_keys=stored.count())
    bloom.sortWithinPartitions("word").write.parquet(path)


def probe_bloom_filter(records: DataFrame, filter_path: str) -> DataFrame:
    """Add a `maybe_stored` flag to each complete record. If false, no exact lookup is needed."""
    changes = conform_to_schema(decode(records), WIDE_CHANGE_WITH_OFFSET_SCHEMA).filter(
        is_complete()
    )
    bloom = records.sparkSession.read.parquet(filter_path)
    return might_contain(bloom, changes, CHANGE_FIELDS, "maybe_stored")


def approx_active_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the table, and estimate daily and weekly activity from them."""
    path = new_folder(spark, "daily_sketches")
    build_daily_sketches(read_table(spark, data_dir, "stored_changes")).write.parquet(
        path
    )
    return estimate_active_counts(spark.read.parquet(path))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of stored edit sizes, including the tails."""
    return size_quantiles(read_table(spark, data_dir, "stored_changes"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent editors and titles in the stored table."""
    return heavy_hitters(read_table(spark, data_dir, "stored_changes"))


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored table and check the retained topic records against it."""
    path = new_folder(spark, "stored_summary")
    write_bloom_filter(read_table(spark, data_dir, "stored_changes"), path)
    return probe_bloom_filter(read_table(spark, data_dir, "topic_records"), path)
