"""Page-level reports. Pages are identified by `pageId`, since titles can change over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    zeroifnull,
)

from editwake.functions.times import day_of
from editwake.operators.calendar import DAYS_PER_WEEK
from editwake.operators.changes import filter_complete_edits, distinct_edits, net_bytes
from editwake.operators.frames import top_n_per_group
from editwake.operators.joins import lookup_join
from editwake.operators.running import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from editwake.sources.tables import read_table
from editwake.workspace import save


def find_most_edited_pages(stored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most edited pages per day, each with the title from its last edit that day."""
    latest_edit = F.max(struct("timestamp", "revisionId", "title"))
    daily_page_stats = (
        distinct_edits(stored)
        .groupBy(day_of("timestamp").alias("day"), "pageId")
        .agg(
            latest_edit["title"].alias("title"),
            count("*").alias("edits"),
            count_distinct("username").alias("editors"),
            net_bytes(),
        )
    )
    ranked = top_n_per_group(
        daily_page_stats, ["day"], [desc("edits"), "pageId"], top_n, "rank"
    )
    return ranked.select(
        "day", "rank", "pageId", "title", "edits", "editors", "net_bytes"
    )


def find_trending_pages(stored: DataFrame, min_score: int = 3) -> DataFrame:
    """Find the days on which a page's editor count spiked above its prior 7-day average.

    The score is `editors / (1 + prior daily average)`. The table's first week is excluded
    because its lookback window is incomplete.
    """
    edits = filter_complete_edits(stored).withColumn("day", day_of("timestamp"))
    first_day = edits.agg(F.min("day")).scalar()
    prior_week_window = (
        Window.partitionBy("pageId")
        .orderBy(unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    editors = col("editors")
    prior_editors = col("prior_editors")
    return (
        edits.groupBy("day", "pageId")
        .agg(count_distinct("username").alias("editors"))
        .withColumn("prior_editors", zeroifnull(F.sum(editors).over(prior_week_window)))
        .filter(editors * DAYS_PER_WEEK >= (prior_editors + DAYS_PER_WEEK) * min_score)
        .filter(col("day") >= date_add(first_day, DAYS_PER_WEEK))
        .withColumn("score", editors / (1 + prior_editors / DAYS_PER_WEEK))
    )


def title_periods(stored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of page titles. Returning to an old title starts a new version.

    Most pages are never renamed and need only one aggregation, so only the edits of renamed
    pages are sorted.
    """
    edit_titles = distinct_edits(stored).select(
        "pageId", "timestamp", "revisionId", "title"
    )
    edits = save(edit_titles, "edits").rows
    title_counts = edits.groupBy("pageId").agg(count_distinct("title").alias("titles"))
    renamed_pages = save(
        title_counts.filter(col("titles") > 1).select("pageId"), "moved_pages"
    )
    single_title_periods = (
        lookup_join(edits, renamed_pages, ["pageId"], "left_anti")
        .groupBy("pageId", "title")
        .agg(F.min("timestamp").alias("valid_from"), count("*").alias("edits"))
        .withColumn("version", lit(1))
    )
    periods = _ordered_title_periods(
        lookup_join(edits, renamed_pages, ["pageId"], "left_semi")
    )
    return periods.unionByName(single_title_periods, allowMissingColumns=True)


def _ordered_title_periods(edits: DataFrame) -> DataFrame:
    """Collapse each page's consecutive distinct edits with the same title into one period."""
    partition_cols = ["pageId"]
    order_cols = ["timestamp", "revisionId", "title"]
    edits_with_previous = with_running_aggregates(
        edits.groupBy(*partition_cols, *order_cols).count(),
        partition_cols,
        order_cols,
        previous=max_before(struct(*order_cols)),
        later_edits=sum_after("count"),
    )
    title_changes = (
        edits_with_previous.filter(~col("previous.title").eqNullSafe(col("title")))
        .withColumn("edits_left", col("count") + col("later_edits"))
        .drop("previous", "count", "later_edits")
    )
    periods = with_running_aggregates(
        title_changes,
        partition_cols,
        order_cols,
        earlier_versions=sum_before(lit(1)),
        following=min_after(struct(*order_cols, "edits_left")),
    )
    return periods.select(
        "pageId",
        (col("earlier_versions") + 1).cast("int").alias("version"),
        "title",
        col("timestamp").alias("valid_from"),
        col("following.timestamp").alias("valid_to"),
        (col("edits_left") - zeroifnull("following.edits_left")).alias("edits"),
    )


def daily_size(stored: DataFrame) -> DataFrame:
    """Compute the count and total size of known pages at the end of each day.

    Totals are cumulative sums of each page's deltas between the days it was edited, which
    carries sizes forward without a row per page and day. Both windows process at most one row
    per day in each partition.
    """
    latest_edit = F.max(struct("timestamp", "revisionId", "newsize"))
    page_window = Window.partitionBy("pageId").orderBy("day_number")
    page_sizes = (
        filter_complete_edits(stored)
        .groupBy("pageId", unix_date(day_of("timestamp")).alias("day_number"))
        .agg(latest_edit["newsize"].alias("size"))
        .withColumn("before", lag("size").over(page_window))
    )
    size = col("size")
    prev_size = col("before")
    day = col("day_number")
    daily_deltas = page_sizes.groupBy(day).agg(
        count_if(prev_size.isNull()).alias("pages"),
        F.sum(size - zeroifnull(prev_size)).alias("total_bytes"),
        (count_if(size == 0) - count_if(prev_size == 0)).alias("empty_pages"),
    )
    metric_cols = daily_deltas.columns[1:]
    day_window = Window.orderBy(day)

    def running_total(name: str) -> Column:
        return F.sum(name).over(day_window).alias(name)

    fill_days = sequence(day, coalesce(lead(day).over(day_window) - 1, day))
    return (
        daily_deltas.select(fill_days.alias("days"), *map(running_total, metric_cols))
        .select(explode("days").alias("day_number"), *metric_cols)
        .select(date_from_unix_date(day).alias("day"), *metric_cols)
    )


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited pages per day in the stored table."""
    return find_most_edited_pages(read_table(spark, data_dir, "stored_changes"))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the stored table with a spike in daily editors."""
    return find_trending_pages(read_table(spark, data_dir, "stored_changes"))


def page_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title history of the stored pages, for point-in-time lookups."""
    return title_periods(read_table(spark, data_dir, "stored_changes"))


def wiki_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wiki's daily size, counting only pages in the stored table."""
    return daily_size(read_table(spark, data_dir, "stored_changes"))
