"""Utilities for text spans, represented as half-open intervals [`start`, `end`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    array_sort,
    col,
    collect_list,
    lit,
    struct,
    when,
    zip_with,
)

EMPTY_SPANS_SQL = "cast(array() as array<struct<start: long, end: long>>)"


def merge_spans(
    spans: DataFrame, text_keys: Sequence[str], type_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge adjacent or overlapping spans that have the same `text_keys` and `type_keys`.

    Spans are deduplicated before the shuffle, so a task's rows per text are bounded by its length.
    """
    group_keys = [*text_keys, *type_keys]
    window = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        prev_max_end.isNull() | (prev_max_end < col("start")), col("start")
    )
    merged_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.select(*group_keys, "start", "end")
        .distinct()
        .repartition(*text_keys)
        .withColumn("opens", new_span_start)
        .withColumn("start", merged_start.cast("long"))
        .groupBy(*group_keys, "start")
        .agg(F.max("end").cast("long").alias("end"))
    )


def collect_spans(spans: DataFrame, text_keys: Sequence[str]) -> DataFrame:
    """Group by `text_keys` and collect each text's spans into a sorted `spans` array."""
    extra_columns = (
        name for name in spans.columns if name not in (*text_keys, "start", "end")
    )
    sorted_spans = array_sort(collect_list(struct("start", "end", *extra_columns)))
    return spans.groupBy(*text_keys).agg(sorted_spans.alias("spans"))


def complement_spans(spans: Column, text_length: Column) -> Column:
    """Return the gaps, possibly zero-length, before, between and after sorted, disjoint `spans`."""
    return zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], text_length.cast("long")),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
