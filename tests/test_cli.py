"""Tests for the CLI. URLs are placeholders and no network requests are made."""

import re
import shlex
from pathlib import Path

import pytest

from editwake import cli
from editwake.cli.jobs import discover_jobs
from editwake.schemas import (
    FEED_REQUEST_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    STORED_CHANGE_SCHEMA,
)
from editwake.sinks.batch_tables import UpsertTable
from editwake.sources.tables import read_files
from tests.support.compare import sorted_column_values
from tests.support.rows import (
    NOON,
    body,
    change,
    entry,
    append_parquet_file,
    message,
    record,
    make_response,
    write_tables,
)


@pytest.fixture
def wiki(monkeypatch):
    """Stub the HTTP transport to return two changes for every request."""
    response_body = body(entry(pageid=1), entry(pageid=2))
    monkeypatch.setattr(
        cli.ingest, "http_transport", lambda user_agent: lambda *_: (200, response_body)
    )


def test_poll_resumes_from_checkpoint(spark, tmp_path, wiki):
    path_args = f"--landing {tmp_path}/landing --progress {tmp_path}/poller"
    for _ in range(2):
        cli.main(
            f"poll --url https://wiki.example/api {path_args} --seconds 0.1".split()
        )
    poll_ids = sorted_column_values(
        read_files(spark, f"{tmp_path}/landing", FEED_RESPONSE_SCHEMA), "poll_id"
    )
    assert len(poll_ids) >= 2 and poll_ids == list(range(len(poll_ids)))


def test_catch_up_reports_request_count(spark, tmp_path, wiki, capsys):
    append_parquet_file(
        tmp_path,
        [make_response(body(entry(rcid=9), entry(rcid=1)))],
        FEED_RESPONSE_SCHEMA,
    )
    cli.main(f"catch_up --url https://wiki.example/api --landing {tmp_path}".split())
    assert "sent 1 requests" in capsys.readouterr().out


def test_follow_supports_horizon_and_stored_options(spark, tmp_path):
    append_parquet_file(tmp_path / "stored", [change(uid="a")], STORED_CHANGE_SCHEMA)
    append_parquet_file(
        tmp_path / "topic", [record(message()), record(message(username="Bo"), 1)]
    )
    for table, options, expected_usernames in (
        ("editors", ["--horizon", "7 days"], ["Ann", "Bo"]),
        ("newcomers", ["--stored", f"{tmp_path}/stored"], ["Bo"]),
    ):
        target_path = f"{tmp_path}/{table}"
        path_args = f"--topic {tmp_path}/topic --into {target_path} --progress {target_path}-progress"
        cli.main([*f"follow {table} {path_args} --drain".split(), *options])
        assert (
            sorted_column_values(
                UpsertTable(spark, target_path, ["username"]).read(), "username"
            )
            == expected_usernames
        )


def test_compact_merge_republish_backfill_reload(spark, tmp_path):
    append_parquet_file(
        tmp_path / "stored",
        [change(pageId=1, uid=uid) for uid in "ab"],
        STORED_CHANGE_SCHEMA,
    )
    append_parquet_file(tmp_path / "topic", [record(message(pageId=2))])
    table_path = f"{tmp_path}/table"
    date_args = "--first-day 2024-09-25 --last-day 2024-09-25"

    def run_and_get_page_ids(command: str, target_path: str = table_path) -> list[int]:
        cli.main(f"{command} --into {target_path}".split())
        return sorted_column_values(spark.read.parquet(target_path), "pageId")

    assert run_and_get_page_ids(f"compact --stored {tmp_path}/stored") == [1]
    assert run_and_get_page_ids(f"merge --topic {tmp_path}/topic") == [1, 2]
    cli.main(f"republish --stored {table_path} --topic {tmp_path}/again".split())
    assert run_and_get_page_ids(
        f"backfill --topic {tmp_path}/again", f"{tmp_path}/copy"
    ) == [1, 2]
    assert run_and_get_page_ids(f"reload --topic {tmp_path}/topic {date_args}") == [2]


def test_erase_preserves_existing_columns(spark, tmp_path):
    append_parquet_file(tmp_path / "stored", [change(uid="a")], STORED_CHANGE_SCHEMA)
    append_parquet_file(
        tmp_path / "landing",
        [make_response(body(entry(userhidden="")))],
        FEED_RESPONSE_SCHEMA,
    )
    target_arg = f"--into {tmp_path}/table"
    cli.main(f"compact --stored {tmp_path}/stored {target_arg}".split())
    cli.main(
        f"erase --landing {tmp_path}/landing --retired {tmp_path}/retired {target_arg}".split()
    )
    (row,) = spark.read.parquet(f"{tmp_path}/table").collect()
    assert (row.username, row.title, row.copies) == (None, "Heron", 1)


def test_batch_job_writes_output(spark, awkward_dir, tmp_path):
    cli.main(
        ["stored_column_profile", "--data", awkward_dir, "--out", f"{tmp_path}/profile"]
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 10


def test_batch_job_accepts_options(spark, tmp_path):
    timestamps = ["2024-09-24T12:00:00Z", "2024-09-25T12:00:00Z"]
    records = [
        record(message(time=timestamp), offset)
        for offset, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, topic_records=records)
    cli.main(
        f"reload_days --data {data_dir} --first-day 2024-09-25 --out {tmp_path}/out".split()
    )
    assert sorted_column_values(spark.read.parquet(f"{tmp_path}/out"), "timestamp") == [
        NOON
    ]


def test_readme_lists_all_jobs_and_example_commands_parse():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [name for name in discover_jobs() if f"`{name}`" not in readme]
    commands = re.findall(
        r"^python -m editwake (.*)", readme.replace("\\\n", ""), re.MULTILINE
    )
    parser = cli.build_parser()
    assert commands and all(
        parser.parse_args(shlex.split(c, comments=True)) for c in commands
    )
