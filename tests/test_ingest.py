"""Test ingest job guarantees: restarts, idempotency, failure handling and side outputs."""

import json
import time
from dataclasses import replace

import pytest
from editwake.plans.ingest import quarantine, tap
from editwake.schemas import (
    CONSUMER_COMMIT_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    struct,
)
from editwake.streaming.runs import StreamRun
from tests.support.compare import collect_tuples
from tests.support.rows import (
    NOON,
    after,
    entry,
    make_df,
    append_parquet_file,
    message,
    record,
    make_records_df,
    make_stored_df,
)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def send(tmp_path):
    """Return a function that appends one topic record per page ID, using the ID as its offset."""
    return lambda *page_ids: append_parquet_file(
        tmp_path / "topic", [record(message(pageId=n), n) for n in page_ids]
    )


def make_commits_df(spark, *commits):
    columns = ("epoch_id", "partition", "next_offset")
    rows = [dict(zip(columns, commit), topic="recent_changes") for commit in commits]
    return make_df(spark, rows, CONSUMER_COMMIT_SCHEMA)


def test_rejected_records_preserve_raw_bytes(spark, tmp_path):
    records_df = make_records_df(spark, [message(), b"\xff{"])
    accepted_df, rejected_df = quarantine.validate_records(records_df, str(tmp_path))
    assert collect_tuples(accepted_df.select("offset", "title", "timestamp")) == [
        (0, "Heron", NOON)
    ]
    assert collect_tuples(rejected_df.select("offset", "value", "reason")) == [
        (1, b"\xff{", "corrupt")
    ]
