"""Jobs give the same result if the executors lose their shuffle files and cached partitions."""

import pytest

from editwake.definitions import load_sql_statement
from editwake.plans.network import editors, revisions
from editwake.plans.upkeep import refill
from editwake.sources.tables import stream_table
from editwake.streaming import bursts, cleaning, sessions
from editwake.streaming.runs import StreamRun
from tests.support.compare import query_with_views, assert_matches


@pytest.mark.parametrize(
    "job, statement",
    [
        (refill.merge_topic_into_table, "merge_topic_into_table"),
        (editors.editor_components, "editor_components"),
        (editors.editor_rank, "editor_rank"),
        (revisions.revision_chains, "revision_chains"),
        (bursts.stream_burst_alerts, "stream_burst_alerts"),
        (sessions.stream_editor_sessions, "stream_editor_sessions"),
    ],
)
def test_multi_step_jobs_recover_from_executor_data_loss(
    spark, awkward_dir, losses, job, statement
):
    package = job.__module__.rpartition(".")[0]
    assert assert_matches(
        job(spark, awkward_dir), awkward_dir, load_sql_statement(package, statement)
    )
    assert losses


def test_stateful_batch_is_recomputed_between_writes(
    spark, sample_dir, tmp_path, losses
):
    records_df = stream_table(spark, sample_dir, "topic_records")
    archive_table, _, clean_table = cleaning.fan_out(
        records_df, str(tmp_path), StreamRun.once(spark)
    )
    expected_sql = """
        SELECT (SELECT count(*) FROM topic_records), count(*)
        FROM topic_changes WHERE length(username) <= 25 AND length(change_type) <= 10"""
    assert [
        (archive_table.read().count(), clean_table.read().count())
    ] == query_with_views(sample_dir, expected_sql)
    assert len(losses) == 3 and all(losses)
