"""Reports on editors. Username comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    zeroifnull,
)

from editwake.functions.times import day_of
from editwake.operators.calendar import DAYS_PER_WEEK
from editwake.operators.changes import (
    filter_complete_changes,
    filter_complete_edits,
    distinct_edits,
    net_bytes,
    find_revert_pairs,
    get_revertible_edits,
)
from editwake.operators.joins import lookup_join
from editwake.sources.tables import read_table
from editwake.workspace import save


def build_leaderboard(stored_changes: DataFrame) -> DataFrame:
    """Rank all editors by edit count, with the cumulative share of edits at each rank.

    Ranks are computed over distinct edit counts rather than over editors. With n edits there
    are at most sqrt(2n) distinct counts, so a single-partition window is safe at any scale.
    """
    totals = (
        distinct_edits(stored_changes)
        .groupBy("username")
        .agg(
            count("*").alias("edits"),
            count_distinct("pageId").alias("pages"),
            net_bytes(),
        )
        .join(_longest_streaks(stored_changes), "username")
    )
    editors = save(totals, "editor_totals").rows
    rank_window = Window.orderBy(desc("edits"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_count = col("count")
    edit_sum = F.sum(col("edits") * col("count"))
    ranks = (
        editors.groupBy("edits")
        .count()
        .select(
            "edits",
            (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("rank"),
            (edit_sum.over(rank_window) / edit_sum.over(total_window)).alias(
                "cumulative_share"
            ),
        )
    )
    return lookup_join(editors, save(ranks, "ranks"), ["edits"]).select(
        "username",
        "rank",
        "edits",
        "pages",
        "net_bytes",
        "longest_streak",
        "cumulative_share",
    )


def _longest_streaks(stored_changes: DataFrame) -> DataFrame:
    """Return each editor's longest streak of consecutive days with an edit."""
    row_number = F.row_number().over(Window.partitionBy("username").orderBy("day"))
    # Gaps and islands: the date minus its row number is constant within a streak and identifies it.
    return (
        filter_complete_edits(stored_changes)
        .select("username", day_of("timestamp").alias("day"))
        .distinct()
        .withColumn("streak", date_sub("day", row_number))
        .groupBy("username", "streak")
        .count()
        .groupBy("username")
        .agg(F.max("count").cast("int").alias("longest_streak"))
    )


def find_mutual_reverts(stored_changes: DataFrame, min_reverts: int = 2) -> DataFrame:
    """Return editor pairs who each reverted the other at least `min_reverts` times on one page."""
    edits = filter_complete_edits(stored_changes).drop("title", "change_type")
    editor_columns = ("username", "undone_username")
    reverts = (
        find_revert_pairs(
            edits.drop("oldsize").distinct(), get_revertible_edits(edits).distinct()
        )
        .groupBy(
            "pageId",
            least(*editor_columns).alias("editor_a"),
            greatest(*editor_columns).alias("editor_b"),
            (col("username") < col("undone_username")).alias("by_a"),
            "revisionId",
        )
        .agg(
            F.min("timestamp").alias("first_undo"),
            F.max("timestamp").alias("last_undo"),
        )
    )
    return (
        reverts.groupBy("pageId", "editor_a", "editor_b")
        .agg(
            count_if("by_a").alias("undos_by_a"),
            count_if(~col("by_a")).alias("undos_by_b"),
            F.min("first_undo").alias("first_undo"),
            F.max("last_undo").alias("last_undo"),
        )
        .filter(least("undos_by_a", "undos_by_b") >= min_reverts)
    )


def weekly_retention(stored_changes: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new editors active in each subsequent week.

    Weeks start on Monday. Window partitions and maps hold at most one entry per week.
    """
    active_weeks = (
        filter_complete_changes(stored_changes)
        .select("username", trunc(day_of("timestamp"), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("username")))
    )
    cohort_counts = save(
        active_weeks.groupBy("cohort_week", "week").count(), "cohorts"
    ).rows

    def get_week_offset(week: Column) -> Column:
        return (date_diff(week, "cohort_week") / DAYS_PER_WEEK).cast("int")

    counts_by_offset = map_from_entries(
        collect_list(struct(get_week_offset(col("week")), "count"))
    )
    week_offsets = sequence(
        lit(0), get_week_offset(cohort_counts.agg(F.max("week")).scalar())
    )
    cohort_size = col("active")[0]
    active_count = zeroifnull(col("active")[col("weeks_later")])
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(counts_by_offset.alias("active"))
        .withColumn("distances", week_offsets)
        .withColumn("weeks_later", explode("distances"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_size"),
            active_count.alias("active"),
            (active_count / cohort_size).alias("retention"),
        )
    )


def editor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the editors in `stored_changes` by edit count."""
    return build_leaderboard(read_table(spark, data_dir, "stored_changes"))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editors in `stored_changes` who repeatedly revert each other."""
    return find_mutual_reverts(read_table(spark, data_dir, "stored_changes"))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for the editors in `stored_changes`."""
    return weekly_retention(read_table(spark, data_dir, "stored_changes"))
