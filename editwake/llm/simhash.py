"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit masks. Each
distinct fingerprint is therefore assigned to d + 1 cells, keyed by mask and masked value, so every
near-duplicate pair shares a cell. Oversized cells are split the same way on their remaining bits.
Each task indexes many cells at once (see `gray_index`) and emits a spanning forest of its matches.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from editwake.llm.corpus import DOCUMENT_KEY, pack_and_join, document_key, text_or_empty
from editwake.llm.gray_index import GrayIndex
from editwake.llm.tasks import map_shards, make_scalar_udf
from editwake.operators.graphs import connected_components
from editwake.operators.joins import lookup_join
from editwake.workspace import SizedFrame, save

_BITS = 64


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(seed)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
        majority = 2 * bits.sum(axis=0, dtype=np.int32) > len(bits)
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    return make_scalar_udf(compute_fingerprint, "long")(
        coalesce(text, lit("")).cast("binary")
    )


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints use shingles of `shingle_words` (default 3) words and are linked if they differ in
    at most `max_distance` (default 2) bits. `cell_size` limits the number of fingerprints in a
    task's index and does not affect the result.

    Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    A null id sorts last and stays null. Other columns are ignored. Empty input produces empty
    output.
    """
    component_id = col("leader.doc_id").alias("component_id")
    return _with_representatives(docs, **options).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, unchanged.

    Ties are broken by the smallest text hash, and arbitrarily if both id and text are equal.
    """
    is_representative = (col("leader") == struct(*DOCUMENT_KEY, "doc_id")).alias(
        "leads"
    )
    key_counts = (
        _with_representatives(docs, **options)
        .groupBy(*DOCUMENT_KEY, is_representative)
        .count()
    )
    duplicates = save(
        key_counts.filter(~col("leads") | (col("count") > 1)), "duplicates"
    )
    joined = pack_and_join(docs, duplicates, document_key())
    deduplicated = joined.filter(col("leads").isNull())
    if not duplicates.rows.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("leads").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduplicated.select("row.*")


def _with_representatives(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 20_000,
) -> DataFrame:
    """Return each row's key and `fingerprint`, with its group's minimum key as `leader`."""
    key_columns = (column.alias(name) for name, column in document_key().items())
    hashed = docs.select(
        *key_columns,
        "doc_id",
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = save(hashed, "fingerprints").rows
    min_key = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("leader")
    with save(
        fingerprints.groupBy("fingerprint").agg(min_key), "distinct_fingerprints"
    ) as distinct_fingerprints:
        labels = fingerprint_components(
            distinct_fingerprints.rows, max_distance, cell_size
        )
        labelled = lookup_join(
            distinct_fingerprints.rows, labels, ["fingerprint"], "left"
        )
        representatives = (
            labelled.filter(col("label").isNotNull())
            .groupBy("label")
            .agg(F.min("leader"))
        )
        representatives = lookup_join(
            labels.rows, labels.bounding(representatives), ["label"]
        ).drop("label")
        singletons = labelled.filter(col("label").isNull()).drop("label")
        return lookup_join(
            fingerprints,
            save(singletons.union(representatives), "leaders"),
            ["fingerprint"],
        )


def fingerprint_components(
    distinct_fingerprints: DataFrame, max_distance: int, cell_size: int
) -> SizedFrame:
    """Assign a component `label` to each distinct `fingerprint` that has a near-duplicate."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    cells = _partition_into_cells(
        distinct_fingerprints.select("fingerprint"), max_distance + 1, cell_size
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = map_shards(cells, "cell", lit(1), cell_size, find_edges, "a long, b long")
    return connected_components(edges).renamed("fingerprint", "label")


def _partition_into_cells(
    fingerprints: DataFrame, num_splits: int, cell_size: int
) -> DataFrame:
    """Partition fingerprints until each `cell` fits `cell_size` or has too few bits to split on."""
    finalized, masks = [], [0]
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    while True:
        refined_masks = {mask: _refine_mask(mask, num_splits) for mask in masks}
        assigned = _assign_cells(pending, refined_masks)
        is_splittable = bit_count("mask") <= _BITS - num_splits
        cell_counts = assigned.filter(is_splittable).groupBy("cell", "mask").count()
        oversized = save(
            cell_counts.filter(col("count") > cell_size).drop("count"), "crowded_cells"
        )
        if not oversized.size:
            return reduce(DataFrame.unionByName, finalized, assigned).drop("mask")
        finalized.append(
            lookup_join(assigned, oversized, ["cell", "mask"], "left_anti")
        )
        pending = save(
            lookup_join(assigned, oversized, ["cell", "mask"]), "crowded_prints"
        ).rows
        masks = [mask for (mask,) in oversized.rows.select("mask").distinct().collect()]


def _refine_mask(mask: int, num_splits: int) -> list[int]:
    """Return `num_splits` signed masks, each `mask` plus a disjoint subset of its unset bits."""
    free_bits = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in range(_BITS)]
    free_bits = [bit for bit in free_bits if not mask & bit]
    return [mask + sum(free_bits[i::num_splits]) for i in range(num_splits)]


def _assign_cells(
    fingerprints: DataFrame, refined_masks: dict[int, list[int]]
) -> DataFrame:
    def to_long_array(values) -> Column:
        return array(*(lit(value).cast("long") for value in values))

    mask_lookup = map_from_arrays(
        to_long_array(refined_masks), array(*map(to_long_array, refined_masks.values()))
    )
    exploded = fingerprints.select(
        "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
    )
    return exploded.withColumn("cell", xxhash64("mask", expr("fingerprint & mask")))


def _find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Run union-find on a shard's near-duplicate pairs and link each fingerprint to its root."""
    index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
    roots = np.arange(len(index.fingerprints))
    for left, right in index.close_pairs(max_distance):
        while (roots[left] != roots[right]).any():
            pair_roots = roots[left], roots[right]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    fingerprints = index.fingerprints.view(np.int64)
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
