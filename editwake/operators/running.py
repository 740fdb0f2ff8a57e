"""Running sums, minimums and maximums over groups that are too large for one task.

A plain window sends a whole group to one task. To avoid that skew, each group is range-partitioned
into consecutive blocks. One window runs within each block, a second runs over the per-block
aggregates, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from editwake.workspace import save

BLOCK = "block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def window(
        self, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.after else asc
        window_spec = Window.partitionBy(*group_cols).orderBy(
            *map(direction, order_cols)
        )
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the preceding rows, giving 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum `value` over the following rows, giving 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum of `value` over the preceding rows.

    For a struct that starts with the sort key, this is the previous non-null value.
    """
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum of `value` over the following rows.

    For a struct that starts with the sort key, this is the next non-null value.
    """
    return RunningAggregate(value, F.min, least, after=True)


def split_into_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition groups into blocks of at most one task's share of rows, regardless of skew.

    Most groups fit in one block. Range boundaries are sampled, so the result is materialized to
    ensure that every downstream read sees the same boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return save(partitioned.withColumn(BLOCK, spark_partition_id()), "blocks").rows


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Append one column per named running aggregate, computed within each group.

    `group_cols` must be non-null, and `order_cols` must uniquely identify a row within a group.
    """
    blocks = split_into_blocks(df, group_cols, order_cols)
    block_keys = [*group_cols, BLOCK]
    carry_cols = {name: f"{name}_carried" for name in aggregates}
    block_totals = blocks.groupBy(*block_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    across_blocks = block_totals.select(
        *block_keys,
        *(
            spec.aggregate(name)
            .over(spec.window(group_cols, [BLOCK]))
            .alias(carry_cols[name])
            for name, spec in aggregates.items()
        ),
    ).dropna(how="all", subset=list(carry_cols.values()))
    within_blocks = blocks.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.window(block_keys, order_cols))
            for name, spec in aggregates.items()
        }
    )
    combined = {
        name: spec.combine(col(name), col(carry_cols[name]))
        for name, spec in aggregates.items()
    }
    return (
        within_blocks.join(across_blocks, block_keys, "left")
        .withColumns(combined)
        .drop(BLOCK, *carry_cols.values())
    )
