"""Tests for audits and reports using handwritten input rows."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from editwake.plans.audits.commits import hourly_lag
from editwake.plans.audits.polls import find_rcid_gaps, get_rcid_timestamps
from editwake.plans.audits.table import name_aliases
from editwake.plans.reports.cleanup import compute_revert_rates
from editwake.plans.reports.logs import resolve_pages
from editwake.plans.reports.pages import title_periods
from editwake.schemas import (
    CONSUMER_COMMIT_SCHEMA,
    LOG_ENTRY_SCHEMA,
    REVISION_LABEL_SCHEMA,
    TOPIC_NAME,
    TOPIC_RECORD_SCHEMA,
)
from tests.support.compare import collect_tuples
from tests.support.costs import rows_shuffled
from tests.support.rows import (
    NOON,
    after,
    body,
    change,
    entry,
    make_df,
    record,
    make_responses_df,
    make_stored_df,
)
from tests.support.session import force_large_table_paths


def test_stalled_consumer_on_idle_partition_reports_lag_every_hour(spark):
    records = [
        record("", 10),
        record("", 14),
        record("", 0, partition=1, timestamp=after(hours=2)),
    ]
    commit = dict(
        epoch_id=0, topic=TOPIC_NAME, partition=0, next_offset=12, committed_at=NOON
    )
    lag_df = hourly_lag(
        make_df(spark, records, TOPIC_RECORD_SCHEMA),
        make_df(spark, [commit], CONSUMER_COMMIT_SCHEMA),
    )
    assert sorted(
        collect_tuples(lag_df.select("partition", "hour", "records", "lag"))
    ) == [
        (0, NOON, 2, 3),
        (0, after(hours=1), 0, 3),
        (0, after(hours=2), 0, 3),
        (1, after(hours=2), 1, 1),
    ]


def test_rcid_gaps_fall_back_to_nearest_valid_timestamps(spark):
    later_entry = entry(change(timestamp=after(hours=1)), rcid=9)
    responses_df = make_responses_df(
        spark, [body(later_entry, entry(rcid=5, timestamp="soon"), entry(rcid=1))]
    )
    assert sorted(
        collect_tuples(find_rcid_gaps(get_rcid_timestamps(responses_df)))
    ) == [
        (2, 4, 3, NOON, after(hours=1)),
        (6, 8, 3, NOON, after(hours=1)),
    ]


def test_resolve_pages_returns_all_four_outcomes(spark):
    def make_log_entry(
        logid: int, action: str, title: str, hours: int, **extra_fields
    ) -> dict:
        action_fields = {"log_type": action, "log_action": action}
        return dict(
            logid=logid,
            title=title,
            timestamp=after(hours=hours),
            **action_fields,
            **extra_fields,
        )

    log_entries = [
        make_log_entry(1, "protect", "Heron", -1),
        make_log_entry(2, "move", "Heron", 1, pageId=7, target_title="Egret"),
        make_log_entry(3, "protect", "Heron", 1),
        make_log_entry(4, "delete", "Egret", 1),
        make_log_entry(5, "delete", "Egret", 2),
    ]
    result_df = resolve_pages(
        make_df(spark, log_entries, LOG_ENTRY_SCHEMA), make_stored_df(spark, [change()])
    )
    assert sorted(
        collect_tuples(result_df.select("logid", "outcome", "pageId", "seen_at"))
    ) == [
        (1, "unknown", None, None),
        (3, "moved", None, NOON),
        (4, "resolved", 7, after(hours=1)),
        (5, "deleted", None, after(hours=1)),
    ]


def undo_rates_of_one_verdict(stored):
    label = {
        "revisionId": change()["revisionId"],
        "damaging": True,
        "reviewed_at": NOON,
    }
    return compute_revert_rates(
        stored, make_df(stored.sparkSession, [label], REVISION_LABEL_SCHEMA)
    )


@pytest.mark.parametrize(
    "job", [title_periods, name_aliases, undo_rates_of_one_verdict]
)
def test_edits_are_deduplicated_before_joins(spark, job):
    edits_df = make_stored_df(
        spark, [change(), change(username="Bo"), change(title="Egret")]
    )
    duplicates_df = edits_df.withColumn("uid", explode(sequence(lit(1), lit(400_000))))
    with force_large_table_paths(spark):
        assert 0 < rows_shuffled(spark, lambda: job(duplicates_df).collect()) < 1_000
