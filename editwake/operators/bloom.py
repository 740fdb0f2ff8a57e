"""A Bloom filter stored as a table, so it can scale beyond a single machine's memory.

Each key sets all its bits in one 64-bit word (Putze, Sanders and Singler, 2007), so building the
filter takes one aggregation by word and querying it takes one join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from editwake.operators.joins import lookup_join
from editwake.workspace import SizedFrame, save

_WORD_SIZE = 64
_NUM_HASHES = 6


def _with_word_and_mask(df: DataFrame, key: Sequence[str], num_words: int) -> DataFrame:
    """Replace the key columns with the key's `word` index and bit `mask`."""
    position_hash = xxhash64(xxhash64(*key))
    bits = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(position_hash, 6 * i).bitwiseAND(_WORD_SIZE - 1).cast("int"),
        )
        for i in range(_NUM_HASHES)
    )
    word_index = pmod(xxhash64(*key), lit(num_words))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return df.withColumns({"word": word_index, "mask": mask}).drop(*key)


def build_filter(
    df: DataFrame, key: Sequence[str], most_keys: int, bits_per_key: int = 16
) -> DataFrame:
    """Build a Bloom filter on `key`. At 16 bits per key, the false positive rate is about 0.4%."""
    num_words = max(1, math.ceil(most_keys * bits_per_key / _WORD_SIZE))
    return (
        _with_word_and_mask(df.select(*key), key, num_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"), lit(num_words).cast("long").alias("words"))
    )


def might_contain(
    bloom: DataFrame, df: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Replace the key columns with `output_col`, which is false only if the key is definitely absent.

    The key columns must have the same types as when the filter was built.
    """
    metadata = bloom.select("words").first()
    if metadata is None:
        return df.drop(*key).withColumn(output_col, lit(False))
    probes = save(_with_word_and_mask(df, key, metadata["words"]), "probes").rows
    word_lookup = SizedFrame(bloom.drop("words"), metadata["words"], text_bytes=0)
    joined = lookup_join(probes, word_lookup, ["word"], "left")
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return joined.withColumn(output_col, all_bits_set).drop("word", "mask", "bits")
