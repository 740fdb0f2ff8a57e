"""Detect bots from edit behaviour, as stored rows lack the feed's bot flag and names are unreliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
    md5,
    stddev_pop,
    substring,
)

from editwake.functions.times import MINUTE, truncate_time
from editwake.models.classifier import report_metrics, train, with_scores
from editwake.operators.changes import distinct_edits, size_change
from editwake.sources.tables import read_table
from editwake.workspace import new_folder, save

FEATURES = ("volume", "page_share", "minute_share", "typical_size", "size_spread")

# Hold out 25% of accounts for evaluation: those whose username MD5 starts with one of these digits.
_HELD_OUT_DIGITS = ("0", "1", "2", "3")


def compute_account_features(stored_changes: DataFrame, min_edits: int) -> DataFrame:
    """Compute each account's edit count and its page, timing and edit size features."""
    edit_count = count("*")
    log_size = log1p(F.abs(size_change()))
    return (
        distinct_edits(stored_changes)
        .groupBy("username")
        .agg(
            edit_count.alias("edits"),
            log(edit_count).alias("volume"),
            (count_distinct("pageId") / edit_count).alias("page_share"),
            (count_distinct(truncate_time("timestamp", MINUTE)) / edit_count).alias(
                "minute_share"
            ),
            avg(log_size).alias("typical_size"),
            stddev_pop(log_size).alias("size_spread"),
        )
        .filter(col("edits") >= min_edits)
    )


def score_accounts(
    stored_changes: DataFrame, labels: DataFrame, output_dir: str, min_edits: int = 5
) -> DataFrame:
    """Train on the labels outside the holdout set and score all accounts with enough edits.

    The model and its holdout metrics are saved to `model` and `quality` under `output_dir`.
    """
    is_held_out = substring(md5("username"), 1, 1).isin(*_HELD_OUT_DIGITS)
    labelled = compute_account_features(stored_changes, min_edits).join(
        labels, "username", "left"
    )
    accounts = save(labelled.withColumn("held_out", is_held_out), "accounts").rows
    examples = accounts.filter(~col("held_out")).withColumn("examples", lit(1))
    model = train(examples, FEATURES, "is_bot", f"{output_dir}/model")
    scored = with_scores(accounts, model).drop(*FEATURES)
    report_metrics(scored.filter("held_out"), "is_bot", f"{output_dir}/quality")
    return scored


def bot_account_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a bot probability for the accounts in `stored_changes`."""
    stored_changes = read_table(spark, data_dir, "stored_changes")
    labels = read_table(spark, data_dir, "account_labels")
    return score_accounts(stored_changes, labels, new_folder(spark, "bots"))
