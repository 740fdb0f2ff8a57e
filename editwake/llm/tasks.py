"""Helpers for applying Python functions to Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_SLICE = 500


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split batches into small slices, because outputs can be much larger than the input texts."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            list(map(func, values.to_pylist())) for values in slice_batches([batch])
        )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def flat_map_rows(
    df: DataFrame,
    mapper_factory: Callable[[], Callable[..., Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Flat-map each row's values with a function that `mapper_factory` creates per partition."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in slice_batches(batches):
            results = list(
                chain.from_iterable(map(mapper, *batch.to_pydict().values()))
            )
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, schema)


def map_shards(
    df: DataFrame,
    group_col: str,
    weight: Column,
    shard_weight: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to shards of rows, never splitting a group across shards.

    A shard is closed once it reaches `shard_weight`, so it exceeds that by less than one group.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            buffer = table if buffer is None else pa.concat_tables([buffer, table])
            while shard_end := _find_shard_end(buffer, group_col, shard_weight):
                yield func(buffer.slice(0, shard_end))
                buffer = buffer.slice(shard_end)
        if buffer:
            yield func(buffer)

    partitioned = df.repartition(group_col).sortWithinPartitions(group_col)
    return partitioned.withColumn("weight", weight).mapInArrow(
        process_partition, schema
    )


def _find_shard_end(table: pa.Table, group_col: str, shard_weight: int) -> int:
    """Return the index of the first group boundary once `shard_weight` is reached, or 0 if none."""
    groups = table[group_col].to_numpy()
    weights = table["weight"].to_numpy()
    ends = np.flatnonzero(
        (groups[1:] != groups[:-1]) & (weights.cumsum()[:-1] >= shard_weight)
    )
    return int(ends[0]) + 1 if len(ends) else 0


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by `starts` and `counts` into (values, range index of each value)."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) + (starts - counts.cumsum() + counts)[range_ids],
        range_ids,
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
