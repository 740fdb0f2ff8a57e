"""Build a line-level suffix array and its longest common prefixes (LCP) with DataFrames.

No repeat can include a unique line, so only runs of repeated lines (`stretch`) are indexed. Each
suffix starts at a `LINE_KEY` (document key and line number) and has `left` lines to the end of its
run. Its `ranks` encode it in blocks of increasing width: eight single lines, seven blocks of 8,
seven of 64, and so on. Comparing these arrays gives the suffix order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from editwake.llm.corpus import DOCUMENT_KEY
from editwake.operators.joins import broadcast_if_small, lookup_join
from editwake.operators.running import max_before, sum_before, with_running_aggregates
from editwake.workspace import ScratchSpace

LINE_KEY = [*DOCUMENT_KEY, "line"]

# Prefix doubling is local to a document, whereas ranking the prefixes needs a global sort.
_DOUBLINGS_PER_SORT = 3
_PREFIX_GROWTH_FACTOR = 2**_DOUBLINGS_PER_SORT


def line_run_window() -> WindowSpec:
    """Return a window over each run, ordered by line. Document length bounds the partition size."""
    return Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("line")


def find_repeated_lines(lines_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Filter (`LINE_KEY`, `digest`) rows to repeated lines, with a digest ID as initial `rank`."""
    duplicates_df = lines_df.groupBy("digest").count().filter(col("count") > 1)
    digest_ids = scratch.save(
        duplicates_df.select("digest", monotonically_increasing_id().alias("rank"))
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    run_window = line_run_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lookup_join(lines_df, digest_ids, ["digest"])
        .drop("digest")
        .distinct()
        .withColumn("stretch", col("line") - row_number().over(document_window))
        .withColumn("stretch_lines", count("*").over(run_window))
        .withColumn("left", F.max("line").over(run_window) - col("line") + 1)
    )


def rank_suffixes(repeated_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add `ranks` by prefix doubling. Fully ranked runs are excluded from later iterations."""
    completed_dfs, prefix_len = [], 1
    suffixes_df = repeated_df.withColumn("ranks", array("rank"))
    while True:
        suffixes_df = suffixes_df.withColumn("prefix", array("rank")).drop("rank")
        for _ in range(_DOUBLINGS_PER_SORT):
            doubled_prefix = concat(
                "prefix", lead("prefix", prefix_len).over(line_run_window())
            )
            suffixes_df = suffixes_df.withColumn(
                "prefix", coalesce(doubled_prefix, "prefix")
            )
            prefix_len *= 2
        ranks = concat("ranks", F.slice("prefix", 2, _PREFIX_GROWTH_FACTOR))
        level_df = scratch.save(suffixes_df.withColumn("ranks", ranks), "suffixes").rows
        completed_dfs.append(
            level_df.filter(col("stretch_lines") <= prefix_len).drop("prefix")
        )
        pending_df = level_df.filter(col("stretch_lines") > prefix_len)
        prefixes_df = pending_df.select("prefix").distinct().orderBy("prefix")
        prefix_ranks = scratch.save(
            prefixes_df.withColumn("rank", monotonically_increasing_id()), "ranks"
        )
        if not prefix_ranks.size:
            return reduce(DataFrame.unionByName, completed_dfs)
        suffixes_df = lookup_join(pending_df, prefix_ranks, ["prefix"])


def build_suffix_array(
    suffixes_df: DataFrame, extra_cols: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct suffix's sort position (`slot`), `first` occurrence and `lcp`.

    `lcp` is the number of leading lines shared with the previous suffix. `extra_cols` are carried
    through and must have the same values for identical suffixes.
    """
    distinct_df = suffixes_df.groupBy("ranks", *extra_cols).agg(
        F.min(struct(*LINE_KEY)).alias("first")
    )
    aggregates = {
        "slot": sum_before(lit(1)),
        "before": max_before(struct("ranks", "first")),
    }
    ordered_df = with_running_aggregates(
        distinct_df, [], ["ranks"], **aggregates
    ).select(
        *("slot", "first", *extra_cols),
        array("first", "before.first").alias("places"),
        _lcp_lower_bound(col("ranks"), col("before.ranks")).alias("lcp"),
    )
    suffix_array = scratch.save(ordered_df, "slots")
    lcp_parts = [suffix_array]
    # If suffixes diverge inside a multi-line block, compare them again from the start of that block.
    while not (
        unresolved_df := lcp_parts[-1].rows.filter(col("lcp") >= _PREFIX_GROWTH_FACTOR)
    ).isEmpty():
        tails = unresolved_df.select("slot", "lcp", inline("places"))
        tails = lcp_parts[-1].bounding(
            tails.withColumn("line", col("line") + col("lcp")), times=2
        )
        lcp_parts.append(
            scratch.save(
                _filter_matching_suffix_pairs(
                    suffixes_df.join(broadcast_if_small(tails), LINE_KEY)
                )
            )
        )
    if len(lcp_parts) == 1:
        return suffix_array.rows.drop("places")
    increments_df = reduce(DataFrame.union, (part.rows for part in lcp_parts[1:]))
    extra_lcp_df = increments_df.groupBy("slot").agg(F.sum("lcp").alias("more"))
    joined_df = lookup_join(
        suffix_array.rows, lcp_parts[1].bounding(extra_lcp_df), ["slot"], "left"
    )
    return joined_df.withColumn("lcp", col("lcp") + zeroifnull("more")).drop(
        "places", "more"
    )


def _filter_matching_suffix_pairs(tails_df: DataFrame) -> DataFrame:
    """Return the suffix pairs that still match beyond their known common prefix."""
    pair = collect_list(struct(struct(*LINE_KEY).alias("place"), "ranks")).alias("ends")
    extra_lcp = _lcp_lower_bound(get("ends.ranks", 0), get("ends.ranks", 1)).alias(
        "lcp"
    )
    pairs_df = tails_df.groupBy("slot").agg(pair)
    return pairs_df.select("slot", col("ends.place").alias("places"), extra_lcp).filter(
        "lcp > 0"
    )


def _lcp_lower_bound(left_ranks: Column, right_ranks: Column) -> Column:
    """Count the lines before the first mismatching block of two distinct suffixes."""
    matches = zip_with(
        left_ranks, right_ranks, lambda left, right: left.eqNullSafe(right)
    )
    offset = array_position(matches, False) - 2
    blocks_per_level = _PREFIX_GROWTH_FACTOR - 1
    width = F.pow(_PREFIX_GROWTH_FACTOR, floor(offset / blocks_per_level))
    return (
        when(offset >= 0, (offset % blocks_per_level + 1) * width)
        .otherwise(0)
        .cast("int")
    )
