"""Audits of the stored table: column profiles, and missing or duplicate changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    stack,
    when,
)
from pyspark.sql.types import StructField

from editwake.functions.times import (
    HOUR,
    SECOND,
    day_of,
    from_micros,
    to_micros,
    floor_divide,
)
from editwake.operators.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    fill_missing_hours,
    hourly_counts,
)
from editwake.operators.changes import (
    filter_complete_changes,
    filter_complete_edits,
    distinct_edits,
)
from editwake.operators.joins import lookup_join
from editwake.operators.messages import decode
from editwake.operators.running import max_before, with_running_aggregates
from editwake.schemas import CHANGE_FIELDS, LENGTH_LIMITS, LONG, STRING, TIMESTAMP_NTZ
from editwake.sources.tables import read_table
from editwake.workspace import save


def profile_columns(stored: DataFrame) -> DataFrame:
    """Profile each column's null count, exact distinct count, range and length limit violations.

    The range is measured in characters for strings and in epoch seconds for timestamps. All
    columns are profiled in a single scan, using their value counts.
    """
    col_index, text, number, row_count = map(col, ("place", "text", "number", "count"))
    is_timestamp = lit([field.dataType == TIMESTAMP_NTZ for field in stored.schema])[
        col_index
    ]
    max_length = lit([LENGTH_LIMITS.get(name) for name in stored.columns])[col_index]
    measure = coalesce(
        char_length(text), when(is_timestamp, floor_divide(number, SECOND)), number
    )
    by_column = _value_counts(stored).groupBy(
        lit(stored.columns)[col_index].alias("column_name")
    )
    return by_column.agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(measure.isNull(), row_count)).alias("null_rows"),
        count(measure).alias("distinct_values"),
        F.min(measure).alias("low"),
        F.max(measure).alias("high"),
        F.sum(
            when(measure > max_length, row_count).when(max_length.isNotNull(), 0)
        ).alias("over_limit"),
    )


def _value_counts(stored: DataFrame) -> DataFrame:
    """Count the rows per column and value. Every column gets a null row, even if its count is 0."""
    stack_args = (
        expr
        for col_index, field in enumerate(stored.schema)
        for expr in _encode_cell(col_index, field)
    )
    cells = stack(lit(len(stored.columns)), *stack_args).alias(
        "place", "text", "number"
    )
    counts = stored.select(cells).groupBy("place", "text", "number").count()
    col_indexes = stored.sparkSession.range(len(stored.columns), numPartitions=1)
    zero_counts = col_indexes.select(
        col("id").cast("int").alias("place"), lit(0).alias("count")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def _encode_cell(col_index: int, field: StructField) -> tuple[Column, Column, Column]:
    """Encode a cell as (column index, string value, numeric value), with the unused value null."""
    if field.dataType == STRING:
        return lit(col_index), col(field.name), lit(None).cast(LONG)
    number = (
        to_micros(field.name) if field.dataType == TIMESTAMP_NTZ else col(field.name)
    )
    return lit(col_index), lit(None).cast(STRING), number.cast(LONG)


def reconcile(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only changes, and their duplicates, per event day."""
    table_changes = filter_complete_changes(stored).withColumn("is_stored", lit(True))
    topic_changes = filter_complete_changes(decode(records)).withColumn(
        "is_stored", lit(False)
    )
    change_counts = (
        table_changes.unionByName(topic_changes)
        .groupBy(*CHANGE_FIELDS)
        .agg(
            count_if("is_stored").alias("rows"),
            count_if(~col("is_stored")).alias("sent"),
        )
    )
    table_count = col("rows")
    topic_count = col("sent")
    return change_counts.groupBy(day_of("timestamp").alias("day")).agg(
        count_if((table_count > 0) & (topic_count > 0)).alias("in_both"),
        count_if(table_count == 0).alias("topic_only"),
        count_if(topic_count == 0).alias("table_only"),
        (F.sum(table_count) - count_if(table_count > 0)).alias("extra_stored"),
        (F.sum(topic_count) - count_if(topic_count > 0)).alias("extra_sent"),
    )


def find_missing_revisions(stored: DataFrame) -> DataFrame:
    """Find parent revisions that are referenced by edits but missing from the table, for backfill.

    Parents that precede a page's first stored revision are not treated as gaps.
    """
    is_parent = col("is_parent")
    revisions = (
        filter_complete_edits(stored)
        .withColumn("is_parent", explode(lit([False, True])))
        .groupBy(
            "pageId",
            when(is_parent, col("old_revisionId"))
            .otherwise(col("revisionId"))
            .alias("revision"),
        )
        .agg(
            bool_or(~is_parent).alias("known"),
            F.min("revisionId").alias("needed_by"),
            F.min("timestamp").alias("noticed_at"),
        )
    )
    is_stored = col("known")
    revision = col("revision")
    ordered = with_running_aggregates(
        revisions,
        ["pageId"],
        ["revision"],
        known_before=max_before(when(is_stored, revision)),
    )
    return ordered.filter(
        ~is_stored & (revision > 0) & col("known_before").isNotNull()
    ).select(
        "pageId",
        revision.alias("missing_revisionId"),
        "known_before",
        "needed_by",
        "noticed_at",
    )


def name_aliases(stored: DataFrame) -> DataFrame:
    """Find usernames stored for the same revision, as happens when an account is renamed.

    These rows look like distinct edits and are double-counted in every report. Each `alias` is
    paired only with its revision's lexicographically smallest username, which avoids a row
    explosion when one revision has many usernames.
    """
    edits = save(distinct_edits(stored), "edits").rows
    revision_keys = edits.drop("username").columns
    multi_name_revisions = (
        edits.groupBy(*revision_keys)
        .agg(count("*").alias("names"), F.min("username").alias("least_name"))
        .filter(col("names") > 1)
    )
    return (
        lookup_join(
            edits, save(multi_name_revisions, "contested_revisions"), revision_keys
        )
        .filter(col("username") != col("least_name"))
        .groupBy(col("least_name").alias("username"), col("username").alias("alias"))
        .agg(count("*").alias("edits"), F.max("timestamp").alias("last_edit"))
    )


def detect_volume_anomalies(stored: DataFrame, factor: int = 4) -> DataFrame:
    """Compare each hour's change count with the median for that hour over the previous seven days.

    An hour is flagged as a `drop` or `spike` if it deviates by more than a factor of `factor`.
    The first week has no baseline and is excluded.
    """
    hourly_volume = fill_missing_hours(
        save(hourly_counts(stored), "hourly_counts").rows
    )
    prior_week_window = (
        Window.partitionBy(pmod("hour_number", lit(HOURS_PER_DAY)))
        .orderBy("hour_number")
        .rowsBetween(-DAYS_PER_WEEK, -1)
    )
    change_count = col("changes")
    baseline = sort_array("earlier")[DAYS_PER_WEEK // 2]
    status = (
        when(change_count * factor < baseline, "drop")
        .when(change_count > greatest(baseline, lit(1)) * factor, "spike")
        .otherwise("normal")
    )
    return (
        hourly_volume.withColumn(
            "earlier", collect_list(change_count).over(prior_week_window)
        )
        .filter(size("earlier") == DAYS_PER_WEEK)
        .select(
            from_micros(col("hour_number") * HOUR).alias("hour"),
            change_count,
            baseline.alias("baseline"),
            status.alias("status"),
        )
    )


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored table."""
    return profile_columns(read_table(spark, data_dir, "stored_changes"))


def reconcile_topic_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table against the retained topic records by day."""
    stored = read_table(spark, data_dir, "stored_changes")
    return reconcile(stored, read_table(spark, data_dir, "topic_records"))


def revision_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions missing from the stored page histories."""
    return find_missing_revisions(read_table(spark, data_dir, "stored_changes"))


def renamed_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the usernames in the stored table that belong to the same account."""
    return name_aliases(read_table(spark, data_dir, "stored_changes"))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops and spikes in the stored table's hourly change volume."""
    return detect_volume_anomalies(read_table(spark, data_dir, "stored_changes"))
