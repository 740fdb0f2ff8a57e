"""Lookup joins that handle skewed keys by broadcasting or salting."""

import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from editwake.workspace import SizedFrame

BROADCAST_ROWS_SETTING = "spark.editwake.broadcastRows"
HOT_KEY_ROWS_SETTING = "spark.editwake.hotKeyRows"

_DEFAULTS = {BROADCAST_ROWS_SETTING: 200_000, HOT_KEY_ROWS_SETTING: 50_000}

_MAX_BROADCAST_TEXT_BYTES = 32 << 20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _fits_broadcast(table: SizedFrame) -> bool:
    threshold = table.rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return (
        not threshold.startswith("-")
        and table.size <= _get_int_setting(table.rows, BROADCAST_ROWS_SETTING)
        and table.text_bytes <= _MAX_BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    """Return the table's rows, with a broadcast hint if they fit within the broadcast limits."""
    return broadcast(table.rows) if _fits_broadcast(table) else table.rows


def filter_by_batch_keys(table: DataFrame, batch: SizedFrame, key: str) -> DataFrame:
    """Semi-join a large table to a batch on `key`. Small batches are broadcast to avoid a shuffle."""
    batch_keys = batch.bounding(batch.rows.select(key).distinct())
    return table.join(broadcast_if_small(batch_keys), key, "left_semi")


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count at which a key is considered hot, meaning it would overload a task."""
    return _get_int_setting(rows, HOT_KEY_ROWS_SETTING)


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> tuple[int, ...]:
    """Return the hashes of the hot keys.

    Hot keys are estimated from a sample. They only affect partitioning, never join results.
    """
    return _sample_hot_keys(rows, tuple(key), get_hot_key_threshold(rows))


@lru_cache(maxsize=8)
def _sample_hot_keys(
    rows: DataFrame, key: tuple[str, ...], hot_rows: int
) -> tuple[int, ...]:
    """Sample for hot key hashes. Memoized because iterative jobs repeatedly join the same rows."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    hot_key_counts = (
        rows.select(xxhash64(*key).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
        .filter(col("count") >= hot_rows * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return tuple(row["hash"] for row in hot_key_counts.collect())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting keys whose hash is in `hot_keys` to spread them across partitions.

    The salt is derived from a row's values and its input partition ID, so duplicate rows are
    spread as well. Lookup rows for hot keys are replicated for every salt, so `how` must be a
    join type that drops unmatched lookup rows: inner, left, semi or anti.
    """
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(xxhash64(*key).isin(*hot_keys), num_partitions).otherwise(1)
    hashable_cols = (
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    )
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    salted_rows = rows.withColumn("salt", pmod(row_hash, num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, "salt"], how).drop("salt")


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    hot_keys: Sequence[int] = (),
    how: str = "inner",
) -> DataFrame:
    """Run `salted_join` as a shuffle hash join, for a narrow lookup table that grows with the input.

    The lookup is never broadcast; each task builds a hash table from its own partition. Rows
    already partitioned by `key` are not reshuffled.
    """
    return salted_join(rows, lookup.hint("shuffle_hash"), key, hot_keys, how)


def lookup_join(
    rows: DataFrame,
    lookup: SizedFrame,
    key: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small, and a salted shuffle join otherwise.

    The salted join first samples `rows` for hot keys. If `rows` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as `keyed_like`.
    """
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(key), how)
    hot_keys = find_hot_keys(rows if keyed_like is None else keyed_like, key)
    return salted_join(rows, lookup.rows, key, hot_keys, how)
