"""Exact Jaccard similarity join, using prefix filtering to avoid comparing all overlapping sets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from editwake.operators.joins import find_hot_keys, lookup_join, salted_join
from editwake.operators.running import sum_after, sum_before, with_running_aggregates
from editwake.workspace import MaterializedFrame, ScratchSpace, save

# Split a block only if it has more than this many candidate pairs per row the split could generate.
_PAIRS_PER_ROW = 2


def find_similar_sets(
    members: DataFrame, min_size: int, threshold: Fraction
) -> DataFrame:
    """Return the set pairs `a` < `b` that meet the threshold, with `shared` and `similarity`.

    `members` must have distinct (`owner`, `item`) rows. `proposed_pairs` generates candidates with
    no false negatives, and each candidate pair is then verified against the full sets.
    """
    ranked = save(order_items_by_frequency(members, min_size), "ranked_members").rows
    candidates = proposed_pairs(ranked, min_size, threshold)
    items = ranked.select("owner", "item")
    overlap = col("count")
    return (
        lookup_join(items.toDF("small", "item"), candidates, ["small"])
        .join(items.toDF("large", "item"), ["large", "item"], "left_semi")
        .groupBy(*candidates.rows.columns)
        .count()
        .filter(
            _meets_threshold(threshold, overlap, col("small_size"), col("large_size"))
        )
        .select(
            least("small", "large").alias("a"),
            greatest("small", "large").alias("b"),
            overlap.alias("shared"),
            (overlap / (col("small_size") + col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
    )


def proposed_pairs(
    ranked: DataFrame, min_size: int, threshold: Fraction
) -> MaterializedFrame:
    """Generate candidate (`small`, `large`) set pairs using prefix filtering.

    The first item that two sets share must be followed by enough items in both to reach the
    threshold (Xiao, Wang, Lin and Yu, 2008), so each prefix item is used as a blocking key. A
    frequent item can still appear in many prefixes. Its block is then repeatedly split on the next
    item that two sets would have to share, as long as each split at least halves the pair count.
    """
    with ScratchSpace() as scratch:
        prefixes, candidates = (
            ranked.withColumn("block", xxhash64("item")).drop("item"),
            [],
        )
        for depth in count(1):
            blocks = _PrefixBlocks(min_size, threshold, depth)
            hot_blocks = scratch.save(blocks.crowded(prefixes), "crowded_blocks")
            if hot_blocks.size:
                sub_blocks = blocks.split(
                    lookup_join(prefixes, hot_blocks, ["block"]), ranked
                )
                sub_blocks = scratch.save(sub_blocks, "finer_blocks").rows
                hot_blocks = scratch.save(
                    _PrefixBlocks(min_size, threshold, depth + 1).relieved(sub_blocks)
                )
            candidates.append(
                blocks.pairs(lookup_join(prefixes, hot_blocks, ["block"], "left_anti"))
            )
            if not hot_blocks.size:
                return save(
                    reduce(DataFrame.union, candidates).distinct(), "proposed_pairs"
                )
            prefixes = lookup_join(
                sub_blocks, hot_blocks.renamed("parent"), ["parent"]
            ).select(*prefixes.columns)


@dataclass(frozen=True)
class _PrefixBlocks:
    """Prefix filtering operations for blocks keyed on `depth` items.

    Each input row assigns a set (`owner`, `size`) to a `block`. `left` counts the set's remaining
    items, starting at and including the last item in the blocking key.
    """

    least_size: int
    threshold: Fraction
    depth: int

    @property
    def _most_shared(self) -> Column:
        return col("left") + (self.depth - 1)

    @property
    def _can_be_small(self) -> Column:
        """Check the best case for the smaller set of a pair: the other set has the same size."""
        return _meets_threshold(
            self.threshold, self._most_shared, col("size"), col("size")
        )

    @property
    def _can_be_large(self) -> Column:
        """Check the best case for the larger set: the other has the fewest unshared items allowed."""
        other_size = greatest(self._most_shared, lit(self.least_size))
        return _meets_threshold(
            self.threshold, self._most_shared, col("size"), other_size
        )

    @property
    def _pair_count(self) -> Column:
        return (count_if(self._can_be_small) * count_if(self._can_be_large)).alias(
            "pairs"
        )

    def crowded(self, prefixes: DataFrame) -> DataFrame:
        """Find blocks with many candidate `pairs`, all of which need another shared item to match."""
        has_enough_overlap = _meets_threshold(
            self.threshold, lit(self.depth), col("size"), col("size")
        )
        return (
            prefixes.filter(self._can_be_large)
            .groupBy("block")
            .agg(
                self._pair_count,
                F.sum("left").alias("rows"),
                bool_or(has_enough_overlap).alias("final"),
            )
            .filter((col("pairs") > _PAIRS_PER_ROW * col("rows")) & ~col("final"))
            .select("block", "pairs")
        )

    def split(self, prefixes: DataFrame, ranked: DataFrame) -> DataFrame:
        """Extend each blocking key by one item, keeping the `parent` block and its `pairs` count."""
        next_level = _PrefixBlocks(self.least_size, self.threshold, self.depth + 1)
        return (
            prefixes.filter(self._can_be_large & (col("left") > 1))
            .withColumn("left", explode(sequence(lit(1), col("left") - 1)))
            .filter(next_level._can_be_large)
            .join(ranked.drop("size"), ["owner", "left"])
            .withColumns({"parent": col("block"), "block": xxhash64("block", "item")})
        )

    def relieved(self, sub_blocks: DataFrame) -> DataFrame:
        """Find parent blocks whose pair count is at least halved by splitting to this depth."""
        return (
            sub_blocks.groupBy("parent", col("pairs").alias("before"), "block")
            .agg(self._pair_count)
            .groupBy("parent", "before")
            .agg(F.sum("pairs").alias("after"))
            .filter(2 * col("after") <= col("before"))
            .select(col("parent").alias("block"))
        )

    def pairs(self, prefixes: DataFrame) -> DataFrame:
        def build_join_side(name: str, is_eligible: Column) -> DataFrame:
            eligible = prefixes.filter(is_eligible).select(
                "block", "owner", "size", self._most_shared
            )
            return eligible.toDF("block", name, f"{name}_size", f"{name}_most")

        small = build_join_side("small", self._can_be_small)
        large = build_join_side("large", self._can_be_large)
        max_overlap = least("small_most", "large_most")
        return (
            salted_join(large, small, ["block"], find_hot_keys(large, ["block"]))
            .filter(struct("small_size", "small") < struct("large_size", "large"))
            .filter(
                _meets_threshold(
                    self.threshold, max_overlap, col("small_size"), col("large_size")
                )
            )
            .select("small", "small_size", "large", "large_size")
        )


def _meets_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether the Jaccard similarity meets `threshold`, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def order_items_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's items by ascending frequency, dropping sets smaller than `min_size`.

    Only items that occur in several sets are returned. `size` is the full set size, and `left`
    counts the remaining items, including the current one.
    """
    members = save(members, "members").rows
    frequencies = save(members.groupBy("item").count(), "frequencies")
    ranked = with_running_aggregates(
        lookup_join(members, frequencies, ["item"]),
        ["owner"],
        ["count", "item"],
        before=sum_before(lit(1)),
        after=sum_after(lit(1)),
    )
    remaining = col("after") + 1
    size = col("before") + remaining
    return ranked.filter((size >= min_size) & (col("count") > 1)).select(
        "owner", "item", size.alias("size"), remaining.alias("left")
    )
