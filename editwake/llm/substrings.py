"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A suffix array of the whole corpus would not fit in memory, so sliding windows of the minimum
length are partitioned such that identical windows land in the same shard:

1. Each window gets a content-defined anchor. A window whose anchor is unique in the corpus
   cannot be a duplicate and is filtered out.
2. Each remaining anchor is assigned to a bucket (`home`): one of the text blocks it occurs in.
   Adjacent windows usually share a bucket and are shuffled together as one passage.
3. Identical passages are deduplicated. Each task indexes the passages of some buckets (see `bwt`),
   and a window is a duplicate if its suffix array interval contains another window.

Passages in a bucket that is too large for a shard go through a second pass, which uses whole
windows as anchors and blocks small enough that no bucket can exceed the limit.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    lpad,
    octet_length,
    sha2,
    transform,
    unhex,
    xxhash64,
)

from editwake.llm import bwt
from editwake.llm.anchors import AnchorHasher
from editwake.llm.corpus import pack_and_join, text_or_empty, unpack_documents
from editwake.llm.spans import (
    EMPTY_SPANS_SQL,
    complement_spans,
    merge_spans,
    collect_spans,
)
from editwake.llm.tasks import map_shards, run_starts, slice_batches
from editwake.operators.joins import find_hot_keys, lookup_join, salted_join
from editwake.workspace import SizedFrame, MaterializedFrame, ScratchSpace, save

_SHARD_BYTES = bwt.MAX_TEXT_BYTES // 4
_BUCKET_BYTES = bwt.MAX_TEXT_BYTES - _SHARD_BYTES
_INITIAL_BLOCK_SIZE = 1 << 13


class _RoutingConfig(NamedTuple):
    anchor_bytes: int
    block: int


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, home_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Add each text's repeated byte ranges as `spans`, and its remaining bytes as `kept`.

    Texts are compared as UTF-8. A byte is removed if it is part of a `min_bytes`-byte substring
    that also occurs at another position, in the same text or another, so every copy is removed.
    Spans are maximal, sorted, half-open byte ranges [`start`, `end`). They can split a character,
    so `kept` is binary. `home_bytes` limits the index size per task without affecting the result.

    Null text is treated as empty and has no spans. Only texts are compared, so ids may be null or
    non-unique, and duplicate rows count as repeats. Existing `spans` and `kept` columns are
    overwritten. Empty input produces empty output.
    """
    if not 0 < min_bytes <= home_bytes <= _BUCKET_BYTES:
        raise ValueError(f"need 0 < min_bytes <= home_bytes <= {_BUCKET_BYTES}")
    # With whole-window anchors, a block of b windows has fewer than b * b distinct passages.
    final_block_size = max(
        1, min(min_bytes, int((home_bytes / (2 * min_bytes)) ** 0.5))
    )
    configs = [
        _RoutingConfig((min_bytes + 1) // 2, _INITIAL_BLOCK_SIZE),
        _RoutingConfig(min_bytes, final_block_size),
    ]
    content = text_or_empty().cast("binary")
    texts = docs.select(_digest(content), content, lit(1)).toDF("id", "bytes", "copies")
    with _find_repeated_windows(texts, min_bytes, home_bytes, configs) as windows:
        byte_ranges = windows.rows.withColumn("end", col("end") + (min_bytes - 1))
        spans = save(
            collect_spans(merge_spans(byte_ranges, ["id"]), ["id"]), "repeated_spans"
        )

    joined = pack_and_join(docs, spans, {"id": _digest(content)})
    joined = joined.withColumn("bytes", text_or_empty("row.text").cast("binary"))
    spans_col = coalesce("spans", expr(EMPTY_SPANS_SQL))
    gaps = complement_spans(spans_col, octet_length("bytes"))
    parts = transform(
        gaps, lambda gap: _slice_bytes(gap["start"], gap["end"]).cast("string")
    )
    return unpack_documents(
        joined, spans=spans_col, kept=array_join(parts, "").cast("binary")
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256)).substr(1, 16)


def _slice_bytes(start: Column, end: Column) -> Column:
    return col("bytes").substr(start + 1, end - start)


def _find_repeated_windows(
    texts: DataFrame, window: int, home_bytes: int, configs: Sequence[_RoutingConfig]
) -> MaterializedFrame:
    """Find the ranges of offsets where repeated windows start in texts (`id`, `bytes`, `copies`)."""
    config, *next_configs = configs
    with ScratchSpace() as scratch:
        materialize = partial(scratch.save, compression="zstd")
        with _build_routes(texts, window, config) as routes:
            passages = materialize(
                _extract_passages(texts, routes, window), "passages"
            ).rows
        deduped = passages.groupBy("home", "passage", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        if (
            next_configs
            and (
                oversized := materialize(
                    _find_oversized_buckets(passages, home_bytes), "crowded"
                )
            ).size
        ):
            overflow = lookup_join(deduped, oversized, ["home"]).select(
                "passage", "bytes", "copies"
            )
            overflow = materialize(
                overflow.toDF(*texts.columns), "crowded_passages"
            ).rows
            overflow_matches = scratch.enter_context(
                _find_repeated_windows(overflow, window, home_bytes, next_configs)
            )
            within_limit = lookup_join(deduped, oversized, ["home"], "left_anti")
            matches = _search_shards(within_limit, window).union(overflow_matches.rows)
        else:
            matches = _search_shards(deduped, window)
        offsets = passages.select("id", "offset", "passage")
        joined = lookup_join(offsets, materialize(matches, "found"), ["passage"])
        bounds = ((col("offset") + col(name)).alias(name) for name in ("start", "end"))
        return save(joined.select("id", *bounds), "repeated_windows")


def _build_routes(
    texts: DataFrame, window: int, config: _RoutingConfig
) -> MaterializedFrame:
    """Return the window `spans`, each with its `home` bucket, for every `id` with shared anchors."""
    with save(
        _find_anchor_spans(texts, window, config.anchor_bytes), "anchors"
    ) as anchor_spans:
        block_id = xxhash64("id", expr(f"start div {config.block}"))
        shared_anchors = (
            anchor_spans.rows.groupBy("anchor")
            .agg(F.sum("places").alias("places"), F.min(block_id).alias("home"))
            .filter(col("places") > 1)
        )
        with save(shared_anchors.drop("places"), "homes") as buckets:
            # Shuffle join: the lookup grows with the corpus, at one row per 100 repeated bytes.
            hot_keys = find_hot_keys(anchor_spans.rows, ["anchor"])
            bucketed = salted_join(
                anchor_spans.rows.drop("places"), buckets.rows, ["anchor"], hot_keys
            )
            return save(
                collect_spans(merge_spans(bucketed, ["id"], ["home"]), ["id"]), "routes"
            )


def _find_anchor_spans(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = AnchorHasher(window, anchor_bytes)
        for batch in slice_batches(batches):
            spans = [hasher.stretches(text) for text in batch["bytes"].to_pylist()]
            row_indices = np.repeat(np.arange(len(spans)), list(map(len, spans)))
            start, end, anchor, occurrences = np.concatenate(spans).T
            occurrences = occurrences * batch["copies"].to_numpy()[row_indices]
            columns = {
                "start": start,
                "end": end,
                "anchor": anchor,
                "places": occurrences,
            }
            yield pa.record_batch({"id": batch["id"].take(row_indices), **columns})

    eligible = texts.filter(octet_length("bytes") >= window)
    return eligible.mapInArrow(
        find_spans, "id binary, start long, end long, anchor long, places long"
    )


def _extract_passages(texts: DataFrame, routes: SizedFrame, window: int) -> DataFrame:
    """Extract each routed span's `bytes`, with its `id`, `offset`, `home` and `passage` hash."""
    routed = lookup_join(texts, routes, ["id"]).select(
        "id", "bytes", "copies", inline("spans")
    )
    content = _slice_bytes(col("start"), col("end") + (window - 1)).alias("bytes")
    passages = routed.select(
        "id", col("start").alias("offset"), "home", "copies", content
    )
    bucket_key = lpad(F.hex("home"), 16, "0").cast("binary")
    return passages.withColumn("passage", _digest(concat(bucket_key, "bytes")))


def _find_oversized_buckets(passages: DataFrame, home_bytes: int) -> DataFrame:
    sizes = passages.select(
        "home", "passage", octet_length("bytes").alias("size")
    ).distinct()
    bucket_sizes = sizes.groupBy("home").agg(F.sum("size").alias("load"))
    return bucket_sizes.filter(col("load") > home_bytes).select("home")


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    search = partial(_search_shard, window=window)
    schema = "passage binary, start long, end long"
    return map_shards(
        passages, "home", octet_length("bytes"), _SHARD_BYTES, search, schema
    )


def _search_shard(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Find runs of repeated windows in a shard, ignoring windows that cross a passage boundary."""
    sizes = shard["weight"].to_numpy()
    ends = sizes.cumsum()
    text = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
    in_bounds = np.arange(len(text)) + window <= np.repeat(ends, sizes)
    classes = bwt.compute_prefix_classes(text, window)
    occurrences = np.bincount(
        classes, np.repeat(shard["copies"].to_numpy(), sizes) * in_bounds
    )
    repeated = np.flatnonzero(in_bounds & (occurrences[classes] > 1))
    row_indices = np.searchsorted(ends, repeated, side="right")
    run_offsets = np.flatnonzero(
        run_starts(repeated + row_indices - np.arange(len(repeated)))
    )
    start = repeated[run_offsets] - (ends - sizes)[row_indices[run_offsets]]
    end = start + np.diff(run_offsets, append=len(repeated))
    passages = shard["passage"].combine_chunks().take(row_indices[run_offsets])
    return pa.record_batch({"passage": passages, "start": start, "end": end})
