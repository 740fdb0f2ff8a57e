"""FracMinHash document fingerprints: all shingle hashes in a fixed fraction of the hash space.

A sketch grows with its text and samples the same shingles in every text. The sketch of a union is
therefore the union of the sketches, and containment of a short text in a long one can be estimated.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    coalesce,
    explode,
    lower,
    size,
    transform,
    try_divide,
    when,
)

from editwake.llm.corpus import text_or_empty
from editwake.llm.tasks import make_scalar_udf, run_starts
from editwake.llm.words import WORD, CharacterIndex, shingle_hashes

_HASH_SPACE_SIZE = 1 << 63


def sketch(text: Column, shingle_words: int = 5, scale: int = 8) -> Column:
    """Return the sorted, distinct shingle hashes in the lowest 1 / `scale` of the hash space.

    Words are case-insensitive runs of letters and digits. Null or empty text produces an empty
    sketch, and short text may too.
    """
    max_hash = _HASH_SPACE_SIZE // scale - 1

    def compute_sketch(content: str | None) -> np.ndarray:
        hashes = shingle_hashes(content or "", shingle_words)
        hashes = np.sort(hashes[hashes <= max_hash])
        return hashes[run_starts(hashes)]

    return make_scalar_udf(compute_sketch, "array<long>")(text)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 5, scale: int = 8
) -> DataFrame:
    """Add a `sketch` column, replacing any existing column of that name.

    Rows are processed independently, so null IDs, duplicate rows and empty tables pass through.
    """
    return docs.withColumn("sketch", sketch(text_or_empty(), shingle_words, scale))


def estimate_containment(
    part: Column, whole: Column, texts: Sequence[Column] = (), shingle_words: int = 5
) -> Column:
    """Estimate the fraction of one text's shingles contained in another from their sketches.

    If `part` is empty, fall back to the exact containment of the two `texts`, or return null
    if they are not provided.
    """
    return _overlap_ratio(
        array_intersect(part, whole), part, texts, _exact_containment, shingle_words
    )


def estimate_jaccard(
    first: Column, second: Column, texts: Sequence[Column] = (), shingle_words: int = 5
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches.

    If both sketches are empty, fall back to the exact similarity of the two `texts`, or return
    null if they are not provided.
    """
    intersection = array_intersect(first, second)
    union = array_union(first, second)
    return _overlap_ratio(intersection, union, texts, _exact_jaccard, shingle_words)


def _overlap_ratio(
    shared_hashes: Column,
    reference_hashes: Column,
    texts: Sequence[Column],
    exact_fn: Callable[[str, str, int], float],
    shingle_words: int,
) -> Column:
    """Estimate the overlap, sending texts to the exact Python UDF only when there is no estimate."""

    def compute_exact(pair: list[str | None] | None) -> float | None:
        return exact_fn(pair[0] or "", pair[1] or "", shingle_words) if pair else None

    estimate = try_divide(size(shared_hashes), size(reference_hashes))
    if not texts:
        return estimate
    fallback_texts = when(size(reference_hashes) == 0, array(*texts))
    return coalesce(estimate, make_scalar_udf(compute_exact, "double")(fallback_texts))


def _exact_containment(part: str, whole: str, shingle_words: int) -> float:
    """Compute containment, shrinking shingles to fit `part`. If it has no words, test equality."""
    word_starts, _ = CharacterIndex(part).runs(WORD)
    if not len(word_starts):
        return float(part == whole)
    part_hashes, whole_hashes = (
        shingle_hashes(text, min(shingle_words, len(word_starts)))
        for text in (part, whole)
    )
    return float(np.isin(np.unique(part_hashes), whole_hashes).mean())


def _exact_jaccard(first: str, second: str, shingle_words: int) -> float:
    """Compute Jaccard similarity. If neither text has words, test equality."""
    left, right = (set(shingle_hashes(text, shingle_words)) for text in (first, second))
    return (
        len(left & right) / len(left | right)
        if left or right
        else float(first == second)
    )


def merged(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return array_sort(array_union(first, second))


def merge_sketches_by_group(
    sketches_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's sketches, returning one row per `hash` because groups can be huge."""
    return sketches_df.select(*group_cols, explode("sketch").alias("hash")).distinct()


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal hashes."""
    return lower(array_join(transform(hashes, lambda value: F.hex(value)), ","))
