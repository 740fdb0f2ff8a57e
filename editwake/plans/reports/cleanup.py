"""Reports on revert rates and time to revert for damaging edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from editwake.functions.times import HOUR, MINUTE, day_of, to_micros
from editwake.operators.changes import (
    filter_complete_edits,
    find_revert_pairs,
    get_revertible_edits,
)
from editwake.operators.joins import lookup_join
from editwake.operators.labels import verdicts
from editwake.sources.tables import read_table
from editwake.workspace import save


def compute_revert_rates(stored_changes: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labeled revisions, and those reverted by the next edit, per day and label.

    Reverts within a minute and within an hour are also counted. Unreverted damaging revisions
    are patrollers' false negatives; reverted non-damaging revisions are their false positives.
    """
    edits = save(
        filter_complete_edits(stored_changes).drop("title", "change_type").distinct(),
        "edits",
    ).rows
    labeled_edits = save(
        lookup_join(edits, verdicts(labels), ["revisionId"]), "judged"
    ).rows
    candidate_reverts = edits.drop("revisionId", "oldsize").distinct()
    revert_delay = col("wait")
    reverted_edits = find_revert_pairs(
        candidate_reverts, get_revertible_edits(labeled_edits, "timestamp", "damaging")
    ).select(
        "pageId",
        *(
            col(f"undone_{name}").alias(name)
            for name in ("revisionId", "timestamp", "damaging")
        ),
        (to_micros("timestamp") - to_micros("undone_timestamp")).alias("wait"),
    )
    revisions = (
        labeled_edits.unionByName(reverted_edits, allowMissingColumns=True)
        .groupBy(day_of("timestamp").alias("day"), "damaging", "pageId", "revisionId")
        .agg(F.min(when(revert_delay >= 0, revert_delay)).alias("wait"))
    )
    return revisions.groupBy("day", "damaging").agg(
        count("*").alias("revisions"),
        count(revert_delay).alias("undone"),
        count_if(revert_delay <= MINUTE).alias("within_minute"),
        count_if(revert_delay <= HOUR).alias("within_hour"),
    )


def damage_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many known damaging edits in `stored_changes` were reverted, and how quickly."""
    stored_changes = read_table(spark, data_dir, "stored_changes")
    return compute_revert_rates(
        stored_changes, read_table(spark, data_dir, "revision_labels")
    )
