"""Predict damaging edits with a model trained on earlier labelled edits.

Features are derived from the edit alone, which prevents leakage from future data and lets the same
model serve both batch and streaming scoring.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    log2,
    signum,
    try_divide,
)

from editwake.functions.names import is_anonymous
from editwake.functions.times import utc_literal
from editwake.models.classifier import report_metrics, train, with_scores
from editwake.operators.changes import is_complete, size_change
from editwake.operators.joins import lookup_join
from editwake.operators.labels import verdicts
from editwake.operators.messages import decode
from editwake.schemas import RECORD_POSITION_COLUMNS
from editwake.sources.tables import read_table, stream_table
from editwake.streaming.runs import StreamRun
from editwake.workspace import SizedFrame, new_folder, save

FEATURES = ("anonymous", "size_step", "size_kept")


def _is_edit() -> Column:
    return is_complete() & (col("change_type") == "edit")


def with_features(edits: DataFrame) -> DataFrame:
    """Add an anonymous flag, the signed log2 size change and the new/old size ratio in tenths."""
    size_bucket = signum(size_change()) * floor(log2(F.abs(size_change()) + 1))
    size_ratio_tenths = try_divide(col("newsize") * 10.0, col("oldsize"))
    return edits.withColumns(
        {
            "anonymous": is_anonymous(col("username")),
            "size_step": size_bucket.cast("int").cast("string"),
            "size_kept": floor(least(size_ratio_tenths, lit(20))).cast("string"),
        }
    )


def train_damage_model(
    stored_changes: DataFrame, revision_labels: SizedFrame, until: datetime, path: str
) -> PipelineModel:
    """Train on edits before `until`, using labels from `verdicts`, and save the model to `path`."""
    edits = stored_changes.filter(_is_edit() & (col("timestamp") < utc_literal(until)))
    revisions = with_features(edits).select("revisionId", *FEATURES).distinct()
    examples = (
        lookup_join(revisions, revision_labels, ["revisionId"], keyed_like=edits)
        .groupBy(*FEATURES, "damaging")
        .agg(count("*").alias("examples"))
    )
    return train(save(examples, "examples").rows, FEATURES, "damaging", path)


def score_later_edits(
    stored_changes: DataFrame, labels: DataFrame, until: datetime, output_dir: str
) -> DataFrame:
    """Train on the edits before `until` and score each revision at or after it.

    The model and its test-period metrics are saved to `model` and `quality` under `output_dir`.
    """
    revision_labels = verdicts(labels)
    model = train_damage_model(
        stored_changes, revision_labels, until, f"{output_dir}/model"
    )
    edits = stored_changes.filter(_is_edit() & (col("timestamp") >= utc_literal(until)))
    revisions = (
        with_scores(with_features(edits), model)
        .groupBy("pageId", "revisionId")
        .agg(F.max("score").alias("score"))
    )
    labelled = lookup_join(
        revisions, revision_labels, ["revisionId"], "left", keyed_like=edits
    )
    scored = save(
        labelled.select("pageId", "revisionId", "damaging", "score"), "scored_edits"
    ).rows
    report_metrics(scored, "damaging", f"{output_dir}/quality")
    return scored


def score_stream(
    records: DataFrame,
    model_path: str,
    trained_until: datetime,
    path: str,
    run: StreamRun,
) -> DataFrame:
    """Append a score for every streamed edit to the Parquet table at `path` and return the table.

    `unseen` flags edits made at or after the training cutoff, `trained_until`.
    """
    edits = with_features(decode(records).filter(_is_edit()))
    scores = with_scores(edits, PipelineModel.load(model_path)).select(
        *RECORD_POSITION_COLUMNS,
        "revisionId",
        (col("timestamp") >= utc_literal(trained_until)).alias("unseen"),
        "score",
    )
    run.into_folder(scores, path)
    return records.sparkSession.read.schema(scores.schema).parquet(path)


def damaging_edit_model(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2024, 9, 23)
) -> DataFrame:
    """Train on the edits in `stored_changes` before `until` and score the later ones."""
    stored_changes = read_table(spark, data_dir, "stored_changes")
    labels = read_table(spark, data_dir, "revision_labels")
    return score_later_edits(stored_changes, labels, until, new_folder(spark, "damage"))


def stream_damage_scoring(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2024, 9, 30)
) -> DataFrame:
    """Stream the retained topic records and score edits with a model trained on `stored_changes`."""
    output_dir = new_folder(spark, "damage")
    stored_changes = read_table(spark, data_dir, "stored_changes")
    revision_labels = verdicts(read_table(spark, data_dir, "revision_labels"))
    train_damage_model(stored_changes, revision_labels, until, f"{output_dir}/model")
    records = stream_table(spark, data_dir, "topic_records")
    return score_stream(
        records,
        f"{output_dir}/model",
        until,
        f"{output_dir}/scores",
        StreamRun.once(spark),
    )
