"""Reports on change volume by time and namespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    least,
    lit,
    md5,
    when,
    zeroifnull,
)

from editwake.functions.names import is_anonymous, title_prefix
from editwake.functions.times import HOUR, day_of, truncate_time
from editwake.operators.changes import (
    byte_change_aggregates,
    filter_complete_edits,
    distinct_changes,
    net_bytes,
    page_id_or_null,
)
from editwake.operators.frames import top_n_per_group
from editwake.operators.joins import lookup_join
from editwake.sources.tables import read_table
from editwake.workspace import save


def summarize_hours(stored_changes: DataFrame) -> DataFrame:
    """Aggregate changes, editors, pages and bytes by UTC hour and change type."""
    return (
        distinct_changes(stored_changes)
        .groupBy(truncate_time("timestamp", HOUR).alias("hour"), "change_type")
        .agg(
            count("*").alias("changes"),
            count_distinct("username").alias("editors"),
            count_distinct(page_id_or_null()).alias("pages"),
            *byte_change_aggregates(),
        )
    )


def summarize_namespaces(stored_changes: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Aggregate changes by namespace and editor kind, with subtotals and a grand total.

    Null grouping keys mark the subtotal and total rows. Titles without a known namespace prefix
    are treated as articles (namespace 0).
    """
    prefixes = save(namespaces.select("prefix", "ns"), "prefixes")
    changes = distinct_changes(stored_changes).withColumn(
        "prefix", title_prefix(col("title"))
    )
    # Pre-aggregate per editor so the cube has far fewer rows to expand.
    editor_totals = (
        lookup_join(changes, prefixes, ["prefix"], "left")
        .groupBy(zeroifnull("ns").alias("ns"), "username")
        .agg(count("*").alias("changes"), net_bytes())
    )
    editor_kind = when(is_anonymous(col("username")), "anonymous").otherwise(
        "registered"
    )
    return (
        editor_totals.withColumn("editor_kind", editor_kind)
        .cube("ns", "editor_kind")
        .agg(
            F.sum("changes").alias("changes"),
            count_distinct("username").alias("editors"),
            F.sum("net_bytes").alias("net_bytes"),
        )
    )


def sample_edits(stored_changes: DataFrame, rows_per_stratum: int = 20) -> DataFrame:
    """Return a sample of edits and page creations, stratified by day and change type.

    Revisions are selected in hash order, so row order and duplicates do not affect the sample.
    `weight` is the number of revisions that each sampled row represents.
    """
    stratum_keys = ["day", "change_type"]
    population = (
        filter_complete_edits(stored_changes)
        .select(day_of("timestamp").alias("day"), "change_type", "pageId", "revisionId")
        .distinct()
    )
    revision_hash = md5(concat_ws(":", "pageId", "revisionId"))
    sampled = top_n_per_group(
        population,
        stratum_keys,
        [revision_hash, "pageId", "revisionId"],
        rows_per_stratum,
        "draw",
    )
    weight = col("count") / least(col("count"), lit(rows_per_stratum))
    return sampled.join(population.groupBy(*stratum_keys).count(), stratum_keys).select(
        *stratum_keys, "draw", "pageId", "revisionId", weight.alias("weight")
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly summary of `stored_changes` for dashboards."""
    return summarize_hours(read_table(spark, data_dir, "stored_changes"))


def namespace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate `stored_changes` by namespace and editor kind (anonymous or registered)."""
    stored_changes = read_table(spark, data_dir, "stored_changes")
    return summarize_namespaces(
        stored_changes, read_table(spark, data_dir, "wiki_namespaces")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample edits from `stored_changes` for manual review."""
    return sample_edits(read_table(spark, data_dir, "stored_changes"))
